"""Collocations: phrases whose words occur together far more often than apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.marks import LOW_BITS, RUN_COLUMNS, bitmap, by_branch, counted, marked
from orderlens.llm.store import saved
from orderlens.llm.text import hash_windows, mix, split_words, text_bytes, text_groups

#: ASCII capitals become small, and marks that end a piece of text become line feeds.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
#: This many upper bits of a phrase's id are those of its first word.
_WORD_BITS = 6
_RANK_SALTS = 64


class Pieces:
    """The words of some texts, lower-cased and cut into pieces at punctuation and line ends."""

    def __init__(self, texts: pa.Array, languages: list[str | None]):
        data, offsets = text_bytes(texts)
        # a line feed between texts, so that the last word of one never touches the next
        whole = b"\n".join(data[a:b].tobytes() for a, b in zip(offsets, offsets[1:])).translate(_FOLD)
        codes = np.frombuffer(whole, np.uint8)
        self._bytes, self.languages = whole, languages
        self._found = split_words(codes, np.array([0, len(codes)]))
        self.hash = self._found.hash
        start = self._found.start
        self._piece = np.cumsum(codes == 10)[start] if len(start) else start
        self.text = np.searchsorted(offsets[1:] + np.arange(len(offsets) - 1), start, "right")
        names = {name: np.uint64(xxhash.xxh64_intdigest(name or "und")) for name in set(languages)}
        self._language = np.array([names[name] for name in languages], np.uint64)

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and id of every phrase of ``size`` words in one piece.

        An id's upper bits are those of its first word, so that phrases with
        one beginning lie together; a common first word still has 16 branches.
        """
        last = len(self.hash) - size + 1
        if last <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint32)
        first = np.flatnonzero(self._piece[:last] == self._piece[size - 1:])
        whole = mix(hash_windows(self.hash, size)[first] + self._language[self.text[first]])
        branch = self.hash[first] >> np.uint64(64 - _WORD_BITS) << np.uint64(32 - _WORD_BITS)
        return first, (whole >> np.uint64(32 + _WORD_BITS) | branch).astype(np.uint32)

    def words(self) -> list[bytes]:
        """All words; only ASCII space parts them, so other spaces and control characters belong to words."""
        return self._bytes.split()


def _frequent_marks(texts: DataFrame, sizes: tuple[int, ...], marks: np.ndarray | None, least: int) -> np.ndarray:
    """Bitmap that marks all phrases of ``sizes`` words with ``least`` occurrences, and few others.

    ``marks`` does the same for phrases of one word less: where a phrase has
    a part that is too rare, it is too, and isn't counted.
    """
    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for group in text_groups(batch):
                pieces = Pieces(group["text"], group["lang"].to_pylist())
                for size in sizes:
                    first, found = pieces.phrases(size)
                    yield found if marks is None else found[_possible(pieces, first, size, min(sizes) - 1, marks)]

    return bitmap(texts.mapInArrow(lambda batches: counted(ids(batches), least), RUN_COLUMNS), least)


def _possible(pieces: Pieces, first: np.ndarray, size: int, part: int, marks: np.ndarray) -> np.ndarray:
    """Whether every run of ``part`` words within each phrase is marked."""
    at, ids = pieces.phrases(part)
    known = np.zeros(len(pieces.hash), bool)
    known[at] = marked(marks, ids)
    possible = known[first]
    for step in range(1, size - part + 1):
        possible &= known[first + step]
    return possible


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (words) and ``count`` of all phrases with ``least`` occurrences, overlaps included.

    The row with ``size`` 0 counts all words of a language.

    Three passes of hashed counts find phrases that may be frequent: words,
    then pairs of such words, then longer phrases of such pairs.  A last pass
    counts exactly those, by their text.  In every pass tasks send sorted runs
    of counts, which are merged branch by branch.  So rare phrases, which are
    nearly all there are, are never shuffled as text, and no count rests on a
    hash.
    """
    texts = docs.select(F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    marks = [_frequent_marks(texts, (1,), None, least)]
    marks.append(_frequent_marks(texts, (2,), marks[0], least))
    marks.append(_frequent_marks(texts, tuple(range(3, longest + 1)), marks[1], least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branches: dict[tuple[int, str], dict[bytes, int]] = {}
        held = 0

        def add(branch: int, lang: str, phrase: bytes, times: int) -> int:
            """Count a phrase; returns 1 if it is new."""
            counts = branches.setdefault((branch, lang), {})
            before = counts.get(phrase)
            counts[phrase] = (before or 0) + times
            return before is None

        def runs() -> pa.RecordBatch:
            rows = [(*key, b"\n".join(order := sorted(counts)), np.array([counts[phrase] for phrase in order], np.int64).tobytes())
                    for key, counts in branches.items()]
            columns = zip(*rows) if rows else [()] * 4
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                columns, (pa.int32(), pa.string(), pa.string(), pa.binary()))], ["branch", "lang", "phrases", "counts"])

        for batch in batches:
            for group in text_groups(batch):
                pieces = Pieces(group["text"], group["lang"].to_pylist())
                words, languages = pieces.words(), pieces.languages
                for text, number in enumerate(np.bincount(pieces.text, minlength=len(group)).tolist()):
                    held += add(0, languages[text], b"", number)
                for size in range(1, longest + 1):
                    first, ids = pieces.phrases(size)
                    wanted = np.flatnonzero(marked(marks[min(size, 3) - 1], ids))
                    first, branch = first[wanted], (ids[wanted] >> np.uint32(LOW_BITS)).tolist()
                    for at, text, part in zip(first.tolist(), pieces.text[first].tolist(), branch):
                        held += add(part, languages[text], b" ".join(words[at:at + size]) if size > 1 else words[at], 1)
                if held > 1_000_000:
                    yield runs()
                    branches.clear()
                    held = 0
        yield runs()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, {}

        def frequent() -> pa.RecordBatch:
            rows = [(lang, phrase, number) for (lang, phrase), number in total.items() if number >= least or not phrase]
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows) if rows else [()] * 3, (pa.string(), pa.string(), pa.int64()))], ["lang", "phrase", "count"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["branch"] != current:
                    yield frequent()
                    current, total = row["branch"], {}
                for phrase, number in zip(row["phrases"].split("\n"), np.frombuffer(row["counts"], np.int64).tolist()):
                    key = row["lang"], phrase
                    total[key] = total.get(key, 0) + number
        yield frequent()

    runs = texts.mapInArrow(count, "branch int, lang string, phrases string, counts binary")
    return by_branch(runs).mapInArrow(merge, "lang string, phrase string, count long").withColumn(
        "size", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))))


def _exact(column: Column) -> Column:
    return column.cast("decimal(20,0)")


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, best: int = 2000,
                 covered_percent: int = 80) -> DataFrame:
    """The ``best`` phrases of two to ``longest`` words per language, by how much they stick together.

    For each phrase with ``least`` occurrences ``a``, every cut into two
    parts gives their occurrences ``l`` and ``r`` and the score
    ``floor(2000000 * a / (l + r))``; the lowest counts.  A phrase is left out
    if a longer frequent one that contains it occurs ``covered_percent`` as
    often or more.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (all words of the language) and ``score``.

    Case of ASCII letters doesn't count, and phrases don't cross punctuation
    or line ends.  A NULL ``lang`` is ``und``, a NULL text is empty, repeated
    rows count each time, and an empty table gives an empty result.
    """
    counts = saved(frequent_phrases(docs, longest, least), "frequent-phrases")
    part = counts.where("size > 0").select("lang", "phrase", "count")
    words = F.split("phrase", " ")
    some = counts.where("size > 1").withColumnRenamed("count", "a")

    cuts = some.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.withColumn("left", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ")).withColumn(
        "right", F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " "))
    cuts = (cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
            .join(part.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"]))
    # whole-number division, as a rounded quotient could reach the next whole number
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = some.where("size > 2").select("lang", "size", words.alias("words"), F.col("a").alias("longer"),
                                          F.explode(F.expr("sequence(2, size - 1)")).alias("length"))
    inner = inner.withColumn("at", F.explode(F.expr("sequence(1, size - length + 1)"))).groupBy(
        "lang", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("phrase")).agg(
        F.max("longer").alias("longer"))
    own = (scored.join(inner, ["lang", "phrase"], "left")
           .where(F.coalesce(_exact(F.col("longer")) * 100 < _exact(F.col("a")) * covered_percent, F.lit(True)))
           .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # the best of each part first, so that no task sorts all phrases of a large language
    ahead = own.withColumn("salt", F.pmod(F.hash("phrase"), F.lit(_RANK_SALTS))).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("rank") <= best)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(
        F.col("rank") <= best)
    totals = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
