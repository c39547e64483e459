"""Quality rules: counts that a text must meet, then a likelihood ratio against trusted text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.marks import RUN_COLUMNS, bitmap, counted, marked
from orderlens.llm.text import Words, hash_spans, hash_windows, mix, split_lines, split_words, text_bytes, text_groups

BUCKETS = 1 << 16
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether an equal one comes earlier, and whether there is any other equal one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    other[order[1:]] = same
    other[order[:-1]] |= same
    return earlier, other


def rule_counts(data: np.ndarray, offsets: np.ndarray, words: Words, window: int = 5) -> np.ndarray:
    """:data:`COUNTS` per text, one column each."""
    texts = len(offsets) - 1
    solid = np.zeros(len(data) + 1, np.int64)
    np.add.at(solid, words.start, 1)
    np.add.at(solid, words.end, -1)
    inside = np.cumsum(solid)[:-1] > 0
    within = lambda mask: np.diff(np.r_[0, np.cumsum(mask)][offsets])

    start, end, line_text = split_lines(data, offsets)
    codes = (data + np.uint64(1)) * (data != 10)
    wordy = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    keys = mix(hash_spans(codes, start, end) + line_text.astype(np.uint64))[wordy]
    dup_lines = np.bincount(line_text[wordy][_seen_before(keys)[0]], minlength=texts)

    text = words.text
    whole = np.flatnonzero(words.whole_windows(window))
    runs = hash_windows(words.hash, window)[whole] if len(whole) else np.empty(0, np.uint64)
    found = whole[_seen_before(mix(runs + text[whole].astype(np.uint64)))[1]]
    repeated = np.zeros(len(text), bool)
    for step in range(window):
        repeated[found + step] = True
    return np.c_[np.diff(words.offsets), within(inside & (data & 0xC0 != 0x80)), within(_SYMBOL[data]), dup_lines,
                 np.bincount(text[repeated], minlength=texts)]


def buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all single words and word pairs, and the text of each."""
    pairs = np.flatnonzero(words.whole_windows(2))
    hashes = np.r_[words.hash, hash_windows(words.hash, 2)[pairs] if len(pairs) else words.hash[:0]]
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.r_[words.text, words.text[pairs]]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket's words and word pairs occur in ``texts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for group in text_groups(batch):
                total += np.bincount(buckets(split_words(*text_bytes(group["text"])))[0], minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "count"])

    sums = texts.select("text").mapInArrow(run, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count")).toPandas()
    counts = np.zeros(BUCKETS)
    counts[sums["bucket"]] = sums["count"]
    return counts


def chosen(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents whose id is in ``ids``.

    A bitmap of the ids, of one size whatever their number, goes to the
    documents first, so that texts of few others are shuffled for the join.
    """
    def hashes(column: pa.Array) -> np.ndarray:
        return mix(column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)).astype(np.uint32)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield hashes(batch["doc_id"])

    ids = ids.select(F.col("doc_id").cast("long")).where("doc_id is not null")
    marks = bitmap(ids.mapInArrow(lambda batches: counted(listed(batches), 1), RUN_COLUMNS), 1)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marked(marks, hashes(batch["doc_id"]))))

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return rows.mapInArrow(likely, "doc_id long, text string").join(ids.hint("merge"), "doc_id", "left_semi")


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Per bucket, the log of its share in trusted text over its share in all of ``docs``.

    ``trusted`` holds the ``doc_id`` values whose documents form the target.
    """
    counts = 1 + np.array([bucket_counts(chosen(docs, trusted)), bucket_counts(docs.select(F.col("text").cast("string")))])
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[0]) - np.log(shares[1])


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = -0.2, min_words: int = 10,
          max_repeated_percent: int = 20) -> DataFrame:
    """Counts and verdict for every document.

    Returns ``doc_id``, :data:`COUNTS`, ``base_failed`` (fewer than
    ``min_words`` words, or more than ``max_repeated_percent`` of them in
    repeated five-word windows), ``mean_log_ratio`` (the likelihood ratio of
    all words and word pairs, per item) and ``kept`` (not failed, and the
    ratio reaches ``threshold``).  A NULL text has no words, so it fails.
    Repeated rows are judged and counted each, other columns have no effect,
    and an empty table gives an empty result.
    """
    ratios = log_ratios(docs, trusted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch):
                data, offsets = text_bytes(group["text"])
                words = split_words(data, offsets)
                bucket, text = buckets(words)
                total = np.bincount(text, ratios[bucket], minlength=len(group))
                mean = total / np.maximum(np.bincount(text, minlength=len(group)), 1)
                columns = map(pa.array, [*rule_counts(data, offsets, words).T, mean])
                yield pa.RecordBatch.from_arrays([group["doc_id"], *columns], ["doc_id", *COUNTS, "mean_log_ratio"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = rows.mapInArrow(run, f"doc_id long, {', '.join(f'{name} long' for name in COUNTS)}, mean_log_ratio double")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("mean_log_ratio") >= threshold))
