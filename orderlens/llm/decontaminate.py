"""Search of documents for passages of benchmark items, tolerating replaced words."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Passages of a benchmark that are held in memory at once, about 1 kB each.
PASSAGES_PER_BLOCK = 100_000


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _windows(rows: DataFrame, window: int, replaced: int) -> DataFrame:
    """Every window of ``words`` at its position ``at``, once per mask with the mask's hash ``seed``.

    The ``replaced + 1`` masks take every so many-th position of the window
    each and ignore the others, so if no more words than ``replaced``
    differ, the words under one mask at least are all equal.
    """
    spaced = rows.where(F.size("words") >= window).withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.size("words") - window)))
    seeds = [F.xxhash64(F.lit(mask), *[F.get("words", F.col("at") + i) for i in range(mask, window, replaced + 1)])
             for mask in range(replaced + 1)]
    return spaced.withColumn("seed", F.explode(F.array(*seeds)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 13, replaced: int = 2) -> DataFrame:
    """Pairs of documents and benchmark items that share a passage.

    A passage is ``window`` words, compared without case and punctuation, of
    which at most ``replaced`` differ.  Returns ``doc_id``, ``item_id``,
    ``first_word`` and ``last_word`` (the part of the document that such
    passages span) and ``matched``, the most equal words in one passage.

    Items and documents below ``window`` words and NULL texts match nothing;
    repeated rows give their pair once.  The benchmark's passages are
    broadcast in blocks of bounded size, with one pass over the documents per
    block, so a document is never shuffled.
    """
    items = benchmark.select(F.col("item_id"), _words(F.col("text").cast("string")).alias("words"))
    passages = items.agg(F.sum(F.greatest(F.size("words") - window + 1, F.lit(0)))).first()[0] or 0
    blocks = 1 + passages // PASSAGES_PER_BLOCK
    known = _windows(items, window, replaced).select(
        "seed", "item_id", F.slice("words", F.col("at") + 1, window).alias("passage")).distinct()
    texts = _windows(docs.select("doc_id", _words(F.col("text").cast("string")).alias("words")), window, replaced)
    equal = reduce(add, [F.when(F.get("words", F.col("at") + i) == F.get("passage", F.lit(i)), 1).otherwise(0)
                         for i in range(window)])
    found = [texts.join(F.broadcast(known.where(F.pmod(F.xxhash64("passage"), F.lit(blocks)) == block)), "seed")
             .select("doc_id", "item_id", "at", equal.alias("matched")).where(F.col("matched") >= window - replaced)
             for block in range(blocks)]
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(
        F.min("at").alias("first_word"), (F.max("at") + window - 1).alias("last_word"), F.max("matched").alias("matched"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 13, replaced: int = 2) -> DataFrame:
    """The rows of ``docs`` that share no passage with any benchmark item."""
    leaked = find_leaks(docs, benchmark, window, replaced).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
