"""Parquet tables that each batch brings up to date.

A table is a folder of snapshots; readers take the latest complete one.  A
merge writes one new snapshot: the rows of the last one that the batch does
not replace, and the batch.  So a stopped merge changes nothing and can be run
again, and merging a batch twice gives the same rows.  Older snapshots are no
longer read and may be removed once no reader uses them.  Merges of one table
run one after another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import file_system


def snapshots(spark: SparkSession, path: str, inside: str = "") -> list[str]:
    """Names of the snapshots that hold the file ``inside``, oldest first."""
    fs, pattern = file_system(spark, f"{path}/snapshot-*{inside}")
    found = [status.getPath() for status in fs.globStatus(pattern) or []]
    return sorted((p.getParent() if inside else p).getName() for p in found)


def next_snapshot(spark: SparkSession, path: str) -> str:
    """Folder for the next snapshot at ``path``."""
    last = snapshots(spark, path)
    return f"{path}/snapshot-{int(last[-1].split('-')[1]) + 1 if last else 1:09d}"


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of the table at ``path``; none before its first snapshot."""
    complete = snapshots(spark, path, "/_SUCCESS")
    if not complete:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{complete[-1]}")


def replace_latest(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as the table's next snapshot."""
    rows.write.parquet(next_snapshot(rows.sparkSession, path))


def merge_into(spark: SparkSession, updates: DataFrame, path: str, keys: list[str]) -> None:
    """Upsert ``updates`` into the table at ``path`` (created on first use).

    Within the batch one row per key is kept; that row replaces any
    existing row with an equal key (NULL keys compare equal).  All batches
    have the same columns.
    """
    new = updates.dropDuplicates(keys)
    old = read_latest(spark, path, updates.schema)
    replaced = updates.select(*[F.col(key).alias(f"_new_{key}") for key in keys]).distinct()
    same_key = reduce(lambda a, b: a & b, [old[key].eqNullSafe(replaced[f"_new_{key}"]) for key in keys])
    replace_latest(old.join(replaced, same_key, "left_anti").unionByName(new), path)
