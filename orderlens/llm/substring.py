"""Removal of word sequences that repeat across documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.store import saved
from orderlens.llm.text import hash_windows, mix, sliding_min, split_words, text_bytes, text_groups


class Repeats:
    """The windows of ``length`` words in some texts, with the anchor of each.

    A window's anchor is the smallest hash of ``seed`` consecutive words in
    it, so equal windows have equal anchors, and neighbours mostly share one.
    """

    def __init__(self, texts: pa.Array, length: int, seed: int):
        words = split_words(*text_bytes(texts))
        self.offsets = words.offsets
        self.start = np.flatnonzero(words.whole_windows(length))
        self.text = words.text[self.start]
        self.window = hash_windows(words.hash, length)[self.start] if len(self.start) else words.hash[:0]
        anchors = sliding_min(hash_windows(words.hash, seed), length - seed + 1)
        self.anchor = anchors[self.start] if len(self.start) else words.hash[:0]

    def among(self, values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
        """For each window, whether its entry in ``values`` is in its own text's list."""
        sizes = pc.fill_null(lists.value_lengths(), 0).to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(len(lists)), sizes)
        wanted = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        return np.isin(mix(values + self.text.astype(np.uint64)), mix(wanted + text.astype(np.uint64)))


def remove_repeats(docs: DataFrame, length: int = 50, seed: int = 20) -> DataFrame:
    """Drop every passage of ``length`` or more words that an earlier document also has.

    Returns ``doc_id``, ``text`` (the kept words joined by one space),
    ``n_words`` and ``n_removed`` for every row of ``docs``.  A word goes if
    a window of ``length`` words over it also starts in a document with a
    smaller ``doc_id``.  Copies inside one document stay, NULL texts are
    empty, and rows with a NULL ``doc_id`` neither lose words nor cost others.

    Documents meet on the winnowed anchors that several of them hold.  From
    such a seed each extends both ways over the windows that the anchor
    represents, and keeps those that an earlier document has as well; windows
    that overlap join into the maximal repeat.  Windows are compared by hash
    in groups, never document by document, so a passage that a third of all
    documents share costs no more per copy than any other.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch):
                found = Repeats(group["text"], length, seed)
                new = np.r_[True, (np.diff(found.text) != 0) | (found.anchor[1:] != found.anchor[:-1])][:len(found.text)]
                yield pa.RecordBatch.from_arrays(
                    [group["doc_id"].take(pa.array(found.text[new])), pa.array(found.anchor[new].view(np.int64))],
                    ["doc_id", "anchor"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch):
                found = Repeats(group["text"], length, seed)
                near = found.among(found.anchor, group["anchors"])
                text, window = found.text[near], found.window[near]
                once = np.unique(mix(window + text.astype(np.uint64)), return_index=True)[1]
                yield pa.RecordBatch.from_arrays(
                    [group["doc_id"].take(pa.array(text[once])), pa.array(window[once].view(np.int64))],
                    ["doc_id", "window"])

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch):
                found = Repeats(group["text"], length, seed)
                start = found.start[found.among(found.window, group["windows"])]
                edges = np.zeros(found.offsets[-1] + 1, np.int64)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + length, -1)
                keep = np.cumsum(edges)[:-1] == 0
                texts, sizes = [], np.diff(found.offsets)
                for text, a, b in zip(group["text"], found.offsets, found.offsets[1:]):
                    texts.append(b" ".join(compress((text.as_py() or "").encode().split(), keep[a:b])).decode())
                gone = np.diff(np.r_[0, np.cumsum(~keep)][found.offsets])
                yield pa.RecordBatch.from_arrays(
                    [group["doc_id"], pa.array(texts, pa.string()), pa.array(sizes), pa.array(gone)],
                    ["doc_id", "text", "n_words", "n_removed"])

    seeds = saved(rows.where("doc_id is not null").mapInArrow(anchors, "doc_id long, anchor long"), "anchors")
    shared = seeds.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    hits = seeds.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    spread = saved(rows.join(hits, "doc_id").mapInArrow(windows, "doc_id long, window long"), "repeated-windows")
    firsts = spread.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    later = (spread.join(firsts, "window").where("doc_id > low")
             .groupBy("doc_id").agg(F.collect_set("window").alias("windows")))
    return rows.join(later, "doc_id", "left").mapInArrow(kept, "doc_id long, text string, n_words long, n_removed long")
