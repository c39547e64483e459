"""The corpus steps on odd rows, and the text operators on workers that lack this package."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
from orderlens.llm import lines, rules

WORDS = np.array([a + b for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("ban", "dor", "fel", "gim", "hup")])
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def prose(seed: int, count: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, count))


def write_tables(spark, folder: str) -> str:
    """Made-up documents with NULLs, copies, a repeated row, a very long text and columns named like the operators' own."""
    line, item = prose(900, 25), prose(901, 40)
    # made-up insults mark the toxic documents
    rows = [(i, prose(i, 60) + (" zzgrob vrukk" if i % 5 == 0 else ""), "en", "s", 1) for i in range(200)]
    rows += [(300, f"{line}\n{prose(300, 50)}", None, None, None), (301, f"{line} more\n{prose(301, 50)}", "en", "s", 1),
             (302, prose(1, 60), "en", "s", 1), (303, f"{prose(303, 30)} {item}", "en", "s", 1), (304, None, "en", "s", 1),
             (305, prose(305, 30_000), "en", "s", 1), (None, prose(306, 20), "en", "s", 1), (7, prose(7, 60), "en", "s", 1)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, lang string, source string, n_chars long, keys string, content int")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_lines_of_repeated_rows_and_empty_tables(spark):
    text = f"{prose(1, 20)}\n{prose(2, 20)}"
    rows = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (2, prose(1, 20), "x"), (3, prose(3, 50_000), "x")], "doc_id long, text string, keys string")
    assert {tuple(row) for row in lines.repeated_lines(rows).collect()} == {(2, 0)}
    assert lines.repeated_lines(rows.limit(0)).count() == 0


def test_trusted_share_matches_plain_counts(spark):
    rows = spark.createDataFrame([(i, prose(i, 30), "x") for i in range(40)] + [(3, prose(3, 30), "x"), (None, "a b", "x")], "doc_id long, text string, bucket string")
    trusted = rows.where("doc_id % 4 = 1").select("doc_id")
    counts = [rules.bucket_counts(part).sum() for part in (rules.chosen(rows, trusted.union(trusted)), rows.where("doc_id % 4 = 1"), rows)]
    assert counts[0] == counts[1] < counts[2] and rules.judge(rows.limit(0), trusted).count() == 0


SCRIPT = """
import sys, tempfile
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", tempfile.mkdtemp()).config("spark.sql.warehouse.dir", tempfile.mkdtemp()).getOrCreate())
sys.path.insert(0, sys.argv[1])  # known to this process only
from orderlens.llm import jobs
for name in sys.argv[3:]:
    assert getattr(jobs, name)(spark, sys.argv[2]).count() >= 0
"""
