"""A quality classifier: regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.store import saved
from orderlens.llm.text import held_out, split_words, text_bytes, text_groups

STATISTICS = ("log_words", "log_word_bytes", "capitals", "symbols", "marks", "digits", "echoes", "log_line_words")
_KINDS = np.zeros(256, np.int64)
_KINDS[65:91] = 1
_KINDS[list(b"#*$%&|<>{}[]\\^~_=+@/")] = 2
_KINDS[list(b"!?.,;:")] = 3
_KINDS[48:58] = 4


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text: logarithms of sizes, square roots of shares.

    Shares of all bytes in words: ASCII capitals, symbols, punctuation marks
    and digits; and the share of words that repeat the word before.
    """
    data, offsets = text_bytes(texts)
    words = split_words(data, offsets)
    n_words = np.diff(words.offsets)
    sizes = np.add.reduceat(np.r_[words.end - words.start, 0], words.offsets[:-1]) * (n_words > 0)
    text = np.repeat(np.arange(len(n_words)), np.diff(offsets))
    kinds = _KINDS[data]
    counts = np.bincount(text[kinds > 0] * 5 + kinds[kinds > 0], minlength=5 * len(n_words)).reshape(-1, 5)
    same = np.r_[False, words.hash[1:] == words.hash[:-1]][:len(words.hash)]
    same[words.offsets[:-1][n_words > 0]] = False
    echoes = np.bincount(words.text[same], minlength=len(n_words))
    lines = np.bincount(text[data == 10], minlength=len(n_words)) + 1
    shares = np.c_[counts[:, 1:], echoes] / np.c_[np.maximum(sizes, 1), np.maximum(n_words, 1)][:, [0, 0, 0, 0, 1]]
    return np.c_[np.log1p(n_words), np.log1p(sizes / np.maximum(n_words, 1)), np.sqrt(shares), np.log1p(n_words / lines)]


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and :data:`STATISTICS` of every row of ``docs``; a NULL text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch):
                columns = map(pa.array, statistics(group["text"]).T)
                yield pa.RecordBatch.from_arrays([group["doc_id"], *columns], ["doc_id", *STATISTICS])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS))


@dataclass
class QualityModel:
    """Per class the log prior, mean and inverse Cholesky factor; ``classes`` are the labels 0 and 1."""

    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 from the difference of the classes' log densities."""
        logs = []
        for prior, mean, factor in zip(self.priors, self.means, self.factors):
            distance = (((rows - mean) @ factor.T) ** 2).sum(axis=1)
            logs.append(prior + np.log(np.diag(factor)).sum() - distance / 2)
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def train(measured: DataFrame, labels: DataFrame, shrinkage: float = 0.1, floor: float = 1e-3) -> QualityModel | None:
    """Fit both classes' Gaussians to all rows of ``measured`` labelled by ``labels.quality``.

    Means and covariances come from sums that the cluster computes.  Each
    covariance is drawn towards the diagonal of the pooled one by
    ``shrinkage`` and gets ``floor`` on its diagonal, so a statistic that
    never varies in one class stays usable.  ``None`` without labels of
    both classes.
    """
    size = len(STATISTICS)
    products = [(i, j) for i in range(size) for j in range(i, size)]
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
    sums = measured.join(known, "doc_id").groupBy("quality").agg(
        F.count("*").alias("n"), *[F.sum(name) for name in STATISTICS],
        *[F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in products]).orderBy("quality").collect()
    if len(sums) < 2:
        return None
    counts = np.array([row["n"] for row in sums], float)
    means = np.array([row[2:2 + size] for row in sums]) / counts[:, None]
    covariances = np.zeros((2, size, size))
    for k, row in enumerate(sums):
        for (i, j), value in zip(products, row[2 + size:]):
            covariances[k, i, j] = covariances[k, j, i] = value / counts[k] - means[k, i] * means[k, j]
    pooled = np.diag(np.diag(np.average(covariances, axis=0, weights=counts)))
    shrunk = (1 - shrinkage) * covariances + shrinkage * pooled + floor * np.eye(size)
    return QualityModel(np.log(counts / counts.sum()), means, np.linalg.inv(np.linalg.cholesky(shrunk)))


def score_held_out(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learnt from the labels outside one fifth of the ids.

    Returns ``doc_id``, ``held_out`` (the id belongs to that fifth), ``score``
    from 0 to 1 and ``predicted`` (1 from ``threshold`` on).  Without labels
    of both classes every score is 0.5.
    """
    measured = saved(measure(docs), "document-statistics")
    model = train(measured, labels.where(~held_out(F.col("doc_id"), 0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch[name].to_numpy() for name in STATISTICS])
            scores = model.score(rows) if model else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return measured.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id"), 0).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
