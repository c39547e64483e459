"""SimHash fingerprints and near-duplicate groups of documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.graph import components
from orderlens.llm.store import saved

BITS = 64
SEED = 42
#: Above this many distinct fingerprints, a block's members are linked through shared neighbours.
CROWDED = 4000


def majority(hashes: np.ndarray) -> int:
    """The 64 bits that are set in more than half of ``hashes``."""
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        rows = hashes[part:part + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's lower-cased word shingles, as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle \
        else [b" ".join(words)] * bool(words)
    return majority(np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64))


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` of every row of ``docs``; a text without words has fingerprint 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values, pa.int64())], ["doc_id", "fp"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def _ball(radius: int) -> np.ndarray:
    """Every 64-bit pattern with at most ``radius`` bits set, fewest bits first."""
    return np.array([sum(1 << bit for bit in bits) for size in range(radius + 1)
                     for bits in combinations(range(BITS), size)], np.uint64)


def _linked_by_neighbours(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs that connect all fingerprints within ``distance`` bits, without comparing them.

    Two fingerprints are that close exactly if some point lies within half
    the distance (rounded up) of one and the other half of the other.  Each
    fingerprint lists the points around it, and every point links those that
    reach it to one that is near: a fixed number of rows per fingerprint.
    """
    far, near = _ball((distance + 1) // 2), len(_ball(distance // 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fp in batch["fp"].to_numpy():
                points = (np.int64(fp).view(np.uint64) ^ far).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(points), pa.array(np.full(len(far), fp)), pa.array(np.arange(len(far)) < near)],
                    ["point", "fp", "near"])

    points = prints.mapInArrow(run, "point long, fp long, near boolean")
    centres = points.where("near").groupBy("point").agg(F.min("fp").alias("centre"))
    return points.join(centres.hint("merge"), "point").where("fp <> centre").select(
        F.col("fp").alias("a"), F.col("centre").alias("b")).distinct()


def near_pairs(prints: DataFrame, distance: int = 3, blocks: int = 6) -> DataFrame:
    """Links ``(a, b)`` whose components are those of all fingerprints within ``distance`` bits.

    ``prints`` holds distinct values ``fp``.  Of ``blocks`` equal parts, a
    close pair agrees on all but ``distance`` at least, so every choice of
    that many parts is a join key, and pairs sharing one are verified by
    their Hamming distance.  Members of a key with more than ``CROWDED``
    fingerprints are linked by :func:`_linked_by_neighbours` instead, which
    is as exact and does not grow with the square of the group.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    keys = prints.select("fp", F.explode(F.array(*[
        F.xxhash64(F.lit(part), F.col("fp").bitwiseAND(F.lit(mask).cast("long")))
        for part, mask in enumerate(signed)])).alias("key"))
    keys = keys.withColumn("members", F.count("*").over(Window.partitionBy("key"))).where("members > 1")
    few = keys.where(F.col("members") <= CROWDED).drop("members")
    pairs = (few.join(few.withColumnRenamed("fp", "other"), "key")
             .where((F.col("fp") < F.col("other"))
                    & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= distance))
             .select(F.col("fp").alias("a"), F.col("other").alias("b")))
    busy = keys.where(F.col("members") > CROWDED).select("fp").distinct()
    return pairs.union(_linked_by_neighbours(busy, distance))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Each document's fingerprint and group of near duplicates.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` reachable over fingerprints that differ in at
    most ``distance`` bits, one row per row of ``docs``.  NULL and blank
    texts have fingerprint zero and are linked like any other; rows with a
    NULL ``doc_id`` keep it and never name a group unless all of it lacks
    ids.  Other columns of ``docs`` are not read.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    firsts = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = components(near_pairs(firsts.select("fp"), distance)).withColumnRenamed("node", "fp")
    members = firsts.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    names = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = saved(members.join(names, "component").select("fp", "component_id"), "fingerprint-groups")
    return prints.join(labels, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), BITS // 4, "0")).alias("fingerprint"), "component_id")
