"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.store import saved
from orderlens.llm.text import text_groups

CAPACITY = 2048
END_OF_DOCUMENT = b"\0\0\0\0"
CACHED_WORDS = 700_000
# A bucket of equal-length pieces that are numbered together.
PIECES_PER_BUCKET = 100_000


def _byte_letters() -> str:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(byte if byte in printable else next(others)) for byte in range(256))


class WordCodes(dict):
    """Token ids of words as little-endian 32-bit bytes, looked up once per word.

    The tokenizer must split text at white space, so that the ids of a text
    are those of its words in order.  If it also lower-cases, and encodes runs
    of letters byte by byte, such words go straight to its vocabulary model,
    which is several times faster; probes at the start decide that.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer, self._model, self._letters = tokenizer, tokenizer.model, _byte_letters()
        probes = ["Word", "idée,", "ÉTÉ.", "naïvetés", "Straße,.", "слово"]
        self._direct = all(self._letters_only(word.encode()) == self._any(word.encode()) for word in probes)

    def _any(self, word: bytes) -> bytes:
        ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return np.array(ids, np.uint32).tobytes()

    def _letters_only(self, word: bytes) -> bytes | None:
        """Ids of a run of letters with commas or full stops after it; ``None`` for other words."""
        core = word.rstrip(b",.")
        if core.isalpha():
            stem = core.lower()
            if stem != word:
                return self[stem] + (self[word[len(core):]] if len(core) < len(word) else b"")
            return array("I", [token.id for token in self._model.tokenize(word.decode())]).tobytes()
        text = core.decode().lower()
        if not text.isalpha() or "\u03c2" in text or "\u0307" in text or not is_normalized("NFC", text):
            return None
        letters = charmap_decode(text.encode(), "strict", self._letters)[0]
        ids = array("I", [token.id for token in self._model.tokenize(letters)]).tobytes()
        return ids if len(core) == len(word) else ids + self[word[len(core):]]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        ids = self._letters_only(word) if getattr(self, "_direct", True) else None
        self[word] = ids = self._any(word) if ids is None else ids
        return ids


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Token pieces of every document: its ids, then id 0, cut after every ``capacity`` ids.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``,
    and the ids as 32-bit little-endian ``ids`` if asked for.  A NULL text is
    empty and gives the single id 0.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes(Tokenizer.from_str(definition))
        for batch in batches:
            for group in text_groups(batch):
                rows = []
                for doc_id, text in zip(group["doc_id"].to_pylist(), group["text"]):
                    words = (text.as_py() or "").encode().split()
                    data = b"".join(map(codes.__getitem__, words)) + END_OF_DOCUMENT
                    for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                        ids = data[at:at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(ids) // 4, zlib.crc32(ids), ids)[:5 + with_ids])
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    names = [part.split()[0] for part in schema.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


class Slot(NamedTuple):
    """Where ``count`` pieces of one length go, from the ``rank``-th on: one in each sequence from ``sequence`` on."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def plan(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[Slot]:
    """Place ``counts[length]`` pieces of every length into as few sequences as the method finds.

    At most two pieces above a third of the capacity fit together, so those
    are matched first: the longest with the longest that still fits beside
    it.  Shorter ones follow, longest first, each into the sequence with the
    smallest gap that takes it.  Equal sequences are handled as one range, so
    work and result depend on the number of lengths, not of documents.
    """
    left = {length: count for length, count in counts.items() if count}
    placed = dict.fromkeys(left, 0)
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    slots, sequences = [], 0

    def place(length: int, first: int, count: int, offset: int, times: int = 1) -> None:
        for k in range(times):
            slots.append(Slot(length, placed[length], count, first, offset + k * length))
            placed[length] += count
        left[length] -= times * count

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        for partner in large:
            if partner > length or partner + length > capacity:
                continue
            if count := min(left[length], left[partner]) if partner < length else left[length] // 2:
                place(length, sequences, count, 0)
                place(partner, sequences, count, length)
                gaps[capacity - length - partner].append((sequences, count))
                sequences += count
        if count := left[length]:
            place(length, sequences, count, 0)
            gaps[capacity - length].append((sequences, count))
            sequences += count

    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        for gap in range(length, capacity):
            while left[length] and gaps[gap]:
                first, count = gaps[gap].pop()
                times = gap // length
                full = min(count, left[length] // times)
                if full:
                    place(length, first, full, capacity - gap, times)
                    gaps[gap - times * length].append((first, full))
                if full < count:
                    if rest := left[length]:
                        place(length, first + full, 1, capacity - gap, rest)
                        gaps[gap - rest * length].append((first + full, 1))
                    if count > full + bool(rest):
                        gaps[gap].append((first + full + bool(rest), count - full - bool(rest)))
        times = capacity // length
        full, rest = divmod(left[length], times)
        for count, each in ((full, times), (1, rest)):
            if count and each:
                place(length, sequences, count, 0, each)
                gaps[capacity - each * length].append((sequences, count))
                sequences += count
    return slots


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The rows of ``cut`` (from :func:`pieces`) with ``sequence_id`` and ``offset``.

    Only the number of pieces of each length, ``capacity`` numbers at most,
    reaches the driver.  Pieces of one length are numbered in buckets, so a
    common length is spread over tasks; each finds its place by its number.
    """
    cut = saved(cut, "token-pieces")
    counts = {row["length"]: row["count"] for row in cut.groupBy("length").count().collect()}
    slots = np.array(sorted(plan(counts, capacity)), np.int64).reshape(-1, 5)
    buckets = 1 + sum(counts.values()) // PIECES_PER_BUCKET
    spread = cut.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = spread.groupBy("length", "bucket").count().select(
        "length", "bucket", (F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
                             - F.col("count")).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece"))
    ranked = spread.withColumn("number", number).join(before, ["length", "bucket"]).select(
        *cut.columns, (F.col("before") + F.col("number") - 1).alias("rank"))
    keys = slots[:, 0] << 48 | slots[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch["rank"].to_numpy()
            slot = slots[np.searchsorted(keys, batch["length"].to_numpy() << 48 | rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(slot[:, 3] + rank - slot[:, 1]), pa.array(slot[:, 4])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    return ranked.mapInArrow(run, cut.schema.simpleString()[7:-1].replace(":", " ") + ", sequence_id long, offset long")
