"""Which ids occur often, found by counting all of them in sorted runs.

Tasks count 32-bit ids in a trie and send them branch by branch as compact
runs.  Merged, they leave a bitmap of fixed size that marks every id with
enough occurrences, and few others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: The upper bits of an id name its branch.
BRANCH_BITS, LOW_BITS = 10, 22
#: A bitmap has 2 ** 27 bits (16 MB) at every input size.
MARK_BITS = 27
RUN_COLUMNS = "branch int, directory binary, low binary, counts binary"
_RUN = pa.schema([("branch", pa.int32()), ("directory", pa.binary()), ("low", pa.binary()), ("counts", pa.binary())])


def marked(marks: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each of ``ids`` is marked, in a bitmap of any power of two."""
    at = ids >> np.uint32(33 - (8 * len(marks)).bit_length())
    return marks[at >> np.uint32(3)] >> (at & np.uint32(7)).astype(np.uint8) & 1 > 0


def _branches(ids: np.ndarray) -> np.ndarray:
    """Where each branch begins and ends among sorted ``ids``."""
    return np.searchsorted(ids, np.arange((1 << BRANCH_BITS) + 1, dtype=np.uint64) << np.uint64(LOW_BITS))


class IdTrie:
    """Counts of ids: a shallow trie of branches, each a container of ids.

    Ids gather unsorted.  When there are more than ``capacity``, the
    containers burst into sorted order, the largest branches are spilled
    whole as runs of distinct ids, and counting goes on with the small ones.
    """

    def __init__(self, capacity: int = 1 << 24):
        self.capacity, self._ids, self._size = capacity, [], 0

    def add(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        """Take in ``ids``; returns the distinct ids and counts of spilled branches, if any."""
        self._ids.append(ids)
        self._size += len(ids)
        return self.spill(self.capacity // 2) if self._size > self.capacity else None

    def spill(self, least: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Take out the largest branches until ``least`` ids are gone (by default all)."""
        ids = np.sort(np.concatenate([np.empty(0, np.uint32), *self._ids]))
        sizes = np.diff(_branches(ids))
        largest = np.argsort(-sizes, kind="stable")
        out = np.ones(len(sizes), bool)
        if least is not None:
            out[largest[1 + np.searchsorted(np.cumsum(sizes[largest]), least):]] = False
        gone = np.repeat(out, sizes)
        self._ids = [ids[~gone]]
        self._size = len(self._ids[0])
        return np.unique(ids[gone], return_counts=True)


def _runs(ids: np.ndarray, counts: np.ndarray, least: int) -> pa.RecordBatch:
    """One row per branch: its sorted ids in two bytes each under a directory of their upper bits, and their counts."""
    starts, rows = _branches(ids), []
    for branch in np.flatnonzero(np.diff(starts)).tolist():
        low = ids[starts[branch]:starts[branch + 1]] & np.uint32(2 ** LOW_BITS - 1)
        directory = np.bincount(low >> np.uint32(16), minlength=1 << (LOW_BITS - 16)).astype(np.uint32)
        # more than enough is enough: the sum only has to show whether it reaches least
        number = np.minimum(counts[starts[branch]:starts[branch + 1]], least).astype(np.min_scalar_type(least))
        rows.append((branch, directory.tobytes(), low.astype(np.uint16).tobytes(), number.tobytes()))
    return pa.RecordBatch.from_pylist([dict(zip(_RUN.names, row)) for row in rows], _RUN)


def counted(ids: Iterable[np.ndarray], least: int) -> Iterator[pa.RecordBatch]:
    """Runs (see :data:`RUN_COLUMNS`) of all ``ids`` of a task."""
    trie = IdTrie()
    for some in ids:
        if run := trie.add(some):
            yield _runs(*run, least)
    yield _runs(*trie.spill(), least)


def by_branch(runs: DataFrame) -> DataFrame:
    return runs.repartition("branch").sortWithinPartitions("branch")


def bitmap(runs: DataFrame, least: int) -> np.ndarray:
    """Bitmap for :func:`marked` of the ids that occur ``least`` times in all ``runs``."""
    return bitmaps(runs, (least,))[0]


def bitmaps(runs: DataFrame, steps: tuple[int, ...]) -> list[np.ndarray]:
    """A bitmap for each of ``steps``, ascending numbers of occurrences up to that which ``runs`` were counted to.

    The second and later ones have an eighth of the bits, as few ids occur so often.
    """
    bits = [MARK_BITS, *(MARK_BITS - 3 for _ in steps[1:])]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, found, current = np.zeros(1 << LOW_BITS, np.uint32), None, None
        upper = np.arange(1 << (LOW_BITS - 16), dtype=np.uint32) << np.uint32(16)

        def page() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"branch": pa.array([current], pa.int32()),
                                               "bits": [zlib.compress(b"".join(np.packbits(marks, bitorder="little").tobytes() for marks in found), 1)]})

        for batch in batches:
            for row in batch.to_pylist():
                if row["branch"] != current:
                    if current is not None:
                        yield page()
                    total[:], current = 0, row["branch"]
                    found = [np.zeros(1 << (size - BRANCH_BITS), bool) for size in bits]
                at = np.repeat(upper, np.frombuffer(row["directory"], np.uint32)) + np.frombuffer(row["low"], np.uint16)
                total[at] += np.frombuffer(row["counts"], np.min_scalar_type(steps[-1]))
                for marks, least, size in zip(found, steps, bits):
                    at = at[total[at] >= least]
                    marks[at >> np.uint32(32 - size)] = True
        if current is not None:
            yield page()

    pages = by_branch(runs).mapInArrow(merge, "branch int, bits binary").toArrow()
    found = [np.zeros((1 << BRANCH_BITS, 1 << (size - BRANCH_BITS - 3)), np.uint8) for size in bits]
    ends = np.cumsum([marks.shape[1] for marks in found])[:-1]
    for branch, page in zip(pages["branch"].to_pylist(), pages["bits"]):
        for marks, part in zip(found, np.split(np.frombuffer(zlib.decompress(page.as_buffer()), np.uint8), ends)):
            marks[branch] = part
    return [marks.reshape(-1) for marks in found]
