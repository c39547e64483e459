"""Removal of lines that repeat, exactly or nearly, anywhere in the corpus."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.graph import components
from orderlens.llm.marks import RUN_COLUMNS, bitmap, bitmaps, counted, marked
from orderlens.llm.store import saved
from orderlens.llm.text import find_words, hash_spans, hash_windows, hash_words, mix, split_lines, text_bytes, text_groups

_DIGITS = bytes.maketrans(b"123456789", b"000000000")
_MARKS = string.punctuation.encode()
SIZES = (1, 2, 3)
#: Runs of words are ranked by how many of these numbers of lines they reach.
STEPS = (2, 4, 16, 64, 256, 1024, 4096)
_PARITIES = 4
#: A pair of lines that shares a key is passed over if the keys just before it, this many of each line, have one in common.
BEFORE = 4
_known_runs: dict[tuple[int, float], tuple[int, ...]] = {}


def normalise(text: str | None) -> bytes:
    """Lower-cased text without ASCII punctuation, every digit a 0; line feeds stay."""
    return (text or "").lower().encode().translate(_DIGITS, _MARKS)


@dataclass
class _Lines:
    """Lines with a word of several texts: range of words, text, number there and normalised bytes of each."""

    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray
    text: np.ndarray
    number: np.ndarray
    raw: pa.Array

    @property
    def content(self) -> np.ndarray:
        return hash_spans(self.hashes, self.first, self.last)


def _word_lines(texts: pa.Array) -> _Lines:
    data, offsets = text_bytes(pa.array([normalise(text.as_py()) for text in texts], pa.large_binary()))
    words, ends = find_words(data, offsets)
    start, end, text = split_lines(data, offsets)
    first, last = np.searchsorted(words, start), np.searchsorted(words, end)
    number = np.arange(len(start)) - np.searchsorted(text, text)
    some = last > first
    # a line and its line feed reach to the next one
    raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(np.r_[start, len(data)]), pa.py_buffer(data)])
    return _Lines(hash_words(data, words, ends), first[some], last[some], text[some], number[some], raw.filter(pa.array(some)))


def _parities(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """256 bits per line: whether an odd number of its words fall to each, so an edit changes two at most."""
    bits = np.uint64(1) << (hashes >> np.uint64(56) & np.uint64(63))
    part = hashes >> np.uint64(62)
    return [(np.bitwise_xor.reduceat(np.where(part == number, bits, np.uint64(0)), first) if len(first) else bits[:0]).view(np.int64)
            for number in range(_PARITIES)]


def runs_wanted(words: int, similarity: float) -> tuple[int, ...]:
    """How many runs of each of :data:`SIZES` a line must list to share one with every similar line as long or longer, or shorter.

    An edit touches at most ``size`` runs of ``size`` words, which leaves
    the two lines a number of common runs.  If both list their first runs in
    one order, and leave out fewer than that number, they share one.  The
    longer line's length decides the size: the longest that leaves any.
    """
    longer = np.arange(words, int(words / similarity) + 2)
    edits = ((1 - similarity) * longer + 1e-9).astype(int)
    some = (edits > 0) & (longer - edits <= words)
    longer, edits = longer[some], edits[some]
    size_left = np.max([np.where(longer - size + 1 > size * edits, size, 0) for size in SIZES], axis=0)
    return tuple(int(np.max((words - longer + size * edits + 1)[size_left == size], initial=0)) for size in SIZES)


def _wanted(sizes: np.ndarray, similarity: float) -> np.ndarray:
    """:func:`runs_wanted` of lines by their numbers of words, a row for each of :data:`SIZES`."""
    lengths, which = np.unique(sizes, return_inverse=True)
    for n in lengths.tolist():
        if (n, similarity) not in _known_runs:
            _known_runs[n, similarity] = runs_wanted(n, similarity)
    return np.array([_known_runs[n, similarity] for n in lengths.tolist()], np.int64).reshape(-1, len(SIZES))[which].T


def _runs(hashes: np.ndarray, first: np.ndarray, last: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and line of every run of ``size`` words within a line; a line's second equal run differs from its first, and so on."""
    count = np.maximum(last - first - size + 1, 0)
    line = np.repeat(np.arange(len(first)), count)
    at = np.arange(len(line)) + np.repeat(first - np.cumsum(count) + count, count)
    runs = hash_windows(hashes, size)[at] if len(at) else hashes[:0]
    # few lines repeat a run, and sorting single numbers finds them fast
    sorted_runs = np.sort(line.astype(np.uint64) << np.uint64(32) | runs >> np.uint64(32))
    repeats = np.zeros(len(first), bool)
    repeats[(sorted_runs[1:][sorted_runs[1:] == sorted_runs[:-1]] >> np.uint64(32)).astype(np.int64)] = True
    some = np.flatnonzero(repeats[line])
    some = some[np.lexsort((runs[some], line[some]))]
    new = np.r_[True, (runs[some[1:]] != runs[some[:-1]]) | (line[some[1:]] != line[some[:-1]])][:len(some)]
    number = np.arange(len(some)) - np.maximum.accumulate(np.where(new, np.arange(len(some)), 0))
    runs[some] = np.where(new, runs[some], mix(runs[some] + number.astype(np.uint64)))
    return runs, line


def _ranked(runs: np.ndarray, marks: Sequence[np.ndarray]) -> np.ndarray:
    """Hashes with their upper bits replaced by how common the run is, so that rare ones are smallest."""
    ids = runs.astype(np.uint32)
    return sum((marked(step, ids).astype(np.uint64) for step in marks), np.zeros(len(runs), np.uint64)) << np.uint64(60) | runs >> np.uint64(4)


def line_keys(hashes: np.ndarray, first: np.ndarray, last: np.ndarray, similarity: float,
              marks: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of lines, their rarest runs of words, and the line of each, in the order of lines and then of rarity.

    Each line lists as many runs as it takes to share one with every similar
    line.  Those that no other line has take up places but are left out.
    """
    keys, lines = [], []
    for size, wanted in zip(SIZES, _wanted(last - first, similarity)):
        some = np.flatnonzero(wanted)
        runs, line = _runs(hashes, first[some], last[some], size)
        line = some[line]
        shared = marked(marks[0], runs.astype(np.uint32))
        places = wanted - np.bincount(line[~shared], minlength=len(first))
        shared &= places[line] > 0
        runs, line = _ranked(runs[shared], marks), line[shared]
        order = np.lexsort((runs, line))
        runs, line = runs[order], line[order]
        listed = np.arange(len(line)) - np.searchsorted(line, line) < places[line]
        keys.append(runs[listed])
        lines.append(line[listed])
    keys, lines = np.concatenate(keys), np.concatenate(lines)
    order = np.lexsort((keys, lines))
    return keys[order], lines[order]


def _word_counts(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many words of each line fall to each of 256 numbers, so an edit changes two counts by one at most."""
    line = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    return np.bincount(line << 8 | (hashes >> np.uint64(56)).astype(np.int64), minlength=len(ends) - 1 << 8).reshape(-1, 256)


def _few_edits(one: np.ndarray, one_ends: np.ndarray, two: np.ndarray, two_ends: np.ndarray) -> np.ndarray:
    """An upper bound of the edit distance of each pair of lines, from the words that differ in place.

    Words are compared in place from the start of both lines up to some
    point and from their ends after it, whichever point is best.
    """
    sizes = np.diff(one_ends), np.diff(two_ends)
    both = np.minimum(*sizes)
    begin = np.cumsum(both) - both
    at = np.arange(both.sum()) - np.repeat(begin, both)
    front = one[np.repeat(one_ends[:-1], both) + at] != two[np.repeat(two_ends[:-1], both) + at]
    back = one[np.repeat(one_ends[1:] - both, both) + at] != two[np.repeat(two_ends[1:] - both, both) + at]
    gain = np.cumsum(front.astype(np.int64) - back)
    best = np.minimum.reduceat(gain, begin) - np.r_[0, gain][begin]
    return np.add.reduceat(back, begin, dtype=np.int64) + np.minimum(best, 0) + np.abs(sizes[0] - sizes[1])


def edit_distance(a: Sequence, b: Sequence, limit: int) -> int:
    """Fewest insertions, removals and replacements from ``a`` to ``b``, or ``limit + 1`` if more.

    For each number of edits it keeps how far along ``a`` every diagonal
    gets, so the work grows with the distance and not with both lengths.
    """
    if len(set(a).difference(b)) > limit:
        return limit + 1
    # an edit makes two new pairs of neighbours at most
    if (Counter(zip(b, b[1:])) - Counter(zip(a, a[1:]))).total() > 2 * limit:
        return limit + 1
    reach = {0: -1}
    for edits in range(limit + 1):
        further = {}
        for diagonal in range(-edits, edits + 1):
            at = max(reach.get(diagonal, -2) + 1, reach.get(diagonal - 1, -2), reach.get(diagonal + 1, -2) + 1)
            if at < 0 or at > len(a) or at + diagonal > len(b) or at + diagonal < 0:
                continue
            while at < len(a) and at + diagonal < len(b) and a[at] == b[at + diagonal]:
                at += 1
            further[diagonal] = at
        if further.get(len(b) - len(a), -1) >= len(a):
            return edits
        reach = further
    return limit + 1


def repeated_lines(docs: DataFrame, similarity: float = 0.8, keys: int | None = 8) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of every line of which an earlier one stays.

    Lines are compared without case, punctuation and the values of digits.
    Two different lines are linked if the share of the longer one's words
    that no edit touches reaches ``similarity`` (above 0); shorter lines,
    where no edit is allowed, can only be equal.  Of each connected group the
    first occurrence by ``doc_id`` and line stays.  Lines without a word
    always stay, as do all lines of rows with a NULL ``doc_id``.  Rows that
    repeat a ``doc_id`` and a text count as one document; columns other than
    these two have no effect, and an empty table gives an empty result.

    Similar lines always share a key (:func:`line_keys`).  First the lines
    of each key are compared with two of them, others for each of a line's
    ``keys`` rarest keys and two further ones (None: all keys), which joins
    most of every group.  Then
    all lines of a key that are still in different groups are compared.  So
    no link between groups is lost, and a large group of near copies is not
    compared pair by pair.  Lines that share a long passage share many keys,
    but hardly ever meet at more than the first (:data:`BEFORE`).
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def edits(words: int) -> int:
        return int((1 - similarity) * words + 1e-9)

    def all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for group in text_groups(batch):
                found = _word_lines(group["text"])
                once = np.sort(np.unique(found.content, return_index=True)[1])
                first, last = found.first[once], found.last[once]
                for size, wanted in zip(SIZES, _wanted(last - first, similarity)):
                    yield _runs(found.hashes, first[wanted > 0], last[wanted > 0], size)[0].astype(np.uint32)

    share = docs.sparkSession.sparkContext.broadcast
    marks = share(bitmaps(rows.mapInArrow(lambda batches: counted(all_runs(batches), STEPS[-1]), RUN_COLUMNS), STEPS))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch):
                found = _word_lines(group["text"])
                keys, line = line_keys(found.hashes, found.first, found.last, similarity, marks.value)
                ends = np.searchsorted(line, np.arange(len(found.first) + 1)).astype(np.int32)
                alone = ends[1:] == ends[:-1]
                # only lines that may have a similar one are ever compared
                columns = [pa.array(column, mask=alone) for column in _parities(found.hashes, found.first)]
                words = found.raw.take(pa.array(np.arange(len(alone)), mask=alone)).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [group["doc_id"].take(pa.array(found.text)), pa.array(found.number), pa.array(found.content.view(np.int64)),
                     pa.array(found.last - found.first), *columns, pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64))), words],
                    ["doc_id", "line", "content", "size", *parities, "keys", "words"])

    parities = [f"parities_{number}" for number in range(_PARITIES)]
    lines = saved(rows.mapInArrow(describe, "doc_id long, line long, content long, size long, "
                                  + "".join(f"{name} long, " for name in parities) + "keys array<long>, words binary"), "lines")

    def candidates(met: DataFrame, new: Column = F.lit(True)) -> DataFrame:
        """Pairs of the lines ``one`` and ``two`` that may be similar by their lengths and words, and are ``new``."""
        limit = F.floor((1 - similarity) * F.greatest("one.size", "two.size") + 1e-9)
        changed = sum(F.bit_count(F.col(f"one.{name}").bitwiseXOR(F.col(f"two.{name}"))) for name in parities)
        longer = F.abs(F.col("one.size") - F.col("two.size"))
        # a word more in one line takes an edit that changes one word, not two
        return met.where(
            (F.col("one.content") != F.col("two.content")) & (longer <= limit) & (changed <= 2 * limit - longer) & new).select(
            F.least("one.content", "two.content").alias("a"), F.greatest("one.content", "two.content").alias("b")).distinct()

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch, "words_a"):
                lines = []
                for end in "ab":
                    data, offsets = text_bytes(group[f"words_{end}"])
                    start, stop = find_words(data, offsets)
                    lines += [hash_words(data, start, stop), np.searchsorted(start, offsets)]
                one, one_ends, two, two_ends = lines
                limits = [edits(words) for words in np.maximum(np.diff(one_ends), np.diff(two_ends)).tolist()]
                keep = _few_edits(*lines) <= np.array(limits)
                longer = np.abs(np.diff(one_ends) - np.diff(two_ends))
                unlike = np.abs(_word_counts(one, one_ends) - _word_counts(two, two_ends)).sum(1) > 2 * np.array(limits) - longer
                for i in np.flatnonzero(~keep & ~unlike).tolist():
                    pair = one[one_ends[i]:one_ends[i + 1]].tolist(), two[two_ends[i]:two_ends[i + 1]].tolist()
                    keep[i] = edit_distance(*pair, limits[i]) <= limits[i]
                yield group.select(["a", "b"]).filter(pa.array(keep))

    def links(pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` that are similar."""
        pairs = saved(pairs, "line-pairs")
        one, two = (different.select(F.col("content").alias(end), F.col("words").alias(f"words_{end}")) for end in "ab")
        # few bytes, but much work: every task takes a part
        parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return saved(pairs.join(one, "a").join(two, "b").repartition(parts).mapInArrow(similar, "a long, b long"), "line-links")

    described = F.struct("content", "size", *parities)
    different = _meeting(saved(lines.where(F.size("keys") > 0).select("content", "keys", "words", described.alias("one")).dropDuplicates(["content"]), "line-keys"))

    # every key has an order of its own, so that a line meets many others and not one that comes first everywhere
    # long lines full of the same words differ in their rarest keys, but mostly share the first and last one by hash
    hashed = F.transform("keys", lambda key: F.shiftleft(key, 4))
    first_keys = F.col("keys") if keys is None else F.concat(F.slice("keys", 1, keys), F.array(F.array_min(hashed), F.array_max(hashed)))
    keyed = different.select(F.explode(first_keys).alias("key"), "one")
    order, of_key = F.xxhash64("key", "one.content"), Window.partitionBy("key")
    ends = F.array(F.min_by("one", order).over(of_key), F.max_by("one", order).over(of_key))
    near = links(candidates(keyed.select("one", ends.alias("ends")).select("one", F.explode("ends").alias("two"))))

    groups = saved(components(near), "line-groups")
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    grouped = different.join(groups.join(sizes, "component").withColumnRenamed("node", "content"), "content", "left").select(
        "one", "keys", F.coalesce("members", F.lit(1)).alias("members"), F.coalesce("component", "content").alias("component"))
    rest = links(candidates(_meetings(grouped), ~F.col("again")))
    groups = _merged(groups, rest).withColumnRenamed("node", "content")

    known = lines.groupBy("content").agg(F.count("*").alias("copies"))
    members = saved(known.join(groups, "content", "left").where("copies > 1 or component is not null").select(
        "content", F.coalesce("component", "content").alias("component")), "line-groups")
    repeats = lines.select("doc_id", "line", "content").join(members, "content")
    stays = repeats.groupBy("component").agg(F.min(F.struct("doc_id", "line")).alias("stays"))
    return repeats.join(stays, "component").where("doc_id <> stays.doc_id or line <> stays.line").select("doc_id", "line")


def _meetings(lines: DataFrame) -> DataFrame:
    """Lines ``one`` and ``two`` of different groups for each key that both list, and whether they have surely met ``again``.

    ``keys`` have the same order in every line, so lines that share one of
    the keys just before another have met there.
    """
    before = [f"before_{number}" for number in range(1, BEFORE + 1)]
    keyed = lines.select("one", "members", "component", F.inline(F.transform("keys", lambda key, at: F.struct(
        key.alias("key"), *(F.get("keys", at - number).alias(name) for number, name in enumerate(before, 1))))))
    # a key's largest group is only compared with the others
    group, of_key = F.struct("members", "component"), Window.partitionBy("key")
    keyed = keyed.select("*", F.max(group).over(of_key).alias("largest"), F.min(group).over(of_key).alias("smallest")).where(
        "largest <> smallest").select("key", "one", "component", F.col("largest.component").alias("top"), F.array(*before).alias("before"))
    ones = keyed.where("component <> top").withColumnRenamed("component", "of").withColumnRenamed("before", "before_one")
    twos = keyed.select("key", F.col("one").alias("two"), F.col("component").alias("other"), F.col("before").alias("before_two"))
    again = F.coalesce(F.arrays_overlap("before_one", "before_two"), F.lit(False))
    return ones.join(twos, "key").where("of < other or other = top").select("one", "two", again.alias("again"))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node`` and ``component``) joined where ``links`` lead from one to another or to further nodes."""
    for end in "ab":
        links = links.join(groups.withColumnRenamed("node", end), end, "left").withColumn(
            end, F.coalesce("component", end)).drop("component")
    joined = saved(components(links), "line-groups").withColumnRenamed("component", "whole")
    known = groups.join(joined.withColumnRenamed("node", "component"), "component", "left").select(
        "node", F.coalesce("whole", "component").alias("component"))
    return known.union(joined.join(groups, "node", "left_anti").select("node", "whole"))


def _meeting(lines: DataFrame) -> DataFrame:
    """``lines``, all different, without the ``keys`` that only one of them lists."""
    def ids(keys: pa.Array) -> np.ndarray:
        return keys.to_numpy().astype(np.uint32)

    marks = lines.sparkSession.sparkContext.broadcast(bitmap(lines.select("keys").mapInArrow(
        lambda batches: counted((ids(batch["keys"].flatten()) for batch in batches), 2), RUN_COLUMNS), 2))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["keys"].flatten()
            some = marked(marks.value, ids(keys))
            ends = np.r_[0, np.cumsum(some)][np.r_[0, np.cumsum(batch["keys"].value_lengths().to_numpy())]].astype(np.int32)
            left = pa.ListArray.from_arrays(ends, keys.filter(pa.array(some)))
            yield batch.set_column(batch.schema.get_field_index("keys"), "keys", left).filter(pa.array(ends[1:] > ends[:-1]))

    return saved(lines.mapInArrow(keep, lines.schema), "line-keys")


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8, keys: int | None = 8) -> DataFrame:
    """``docs`` with the lines of :func:`repeated_lines` taken out of ``text``; all else is unchanged."""
    gone = repeated_lines(docs, similarity, keys).groupBy(F.col("doc_id").alias("_of")).agg(
        F.collect_set(F.col("line").cast("int")).alias("_gone"))

    def join_kept(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
        return F.array_join(F.transform(kept, lambda i: lines[i]), "\n")

    # The outer transform binds the split text, which would be split anew for every line otherwise.
    text = F.when(F.col("_gone").isNull(), docs["text"]).otherwise(
        F.transform(F.array(F.split(docs["text"], "\n", -1)), join_kept)[0])
    columns = [text.alias(name) if name == "text" else docs[name] for name in docs.columns]
    return docs.join(gone, docs["doc_id"] == gone["_of"], "left").select(*columns)
