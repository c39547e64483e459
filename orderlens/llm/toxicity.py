"""A linear toxicity classifier over character n-grams, scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import hash_windows, held_out, mix

SIZES = (3, 4, 5)
PIECE = 1 << 20


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of a text's lower-cased character n-grams; white space runs count as one space.

    Long texts come in overlapping pieces, so memory stays bounded; an
    n-gram may then come out more than once.
    """
    text = f" {' '.join((text or '').lower().split())} "
    for start in range(0, len(text), PIECE):
        piece = text[start:start + PIECE + SIZES[-1] - 1]
        codes = mix(np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64))
        for size in SIZES:
            yield hash_windows(codes, size) + np.uint64(size)


@dataclass
class ToxicityModel:
    """Weights of the selected n-grams (``features`` sorted), and the score of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def __post_init__(self) -> None:
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self.features & np.uint64(len(self._maybe) - 1)] = True

    def present(self, text: str | None) -> np.ndarray:
        """Positions in ``features`` of the n-grams that occur in ``text``."""
        found = [hashes[self._maybe[hashes & np.uint64(len(self._maybe) - 1)]] for hashes in ngrams(text)]
        hashes = np.unique(np.concatenate(found))
        at = np.searchsorted(self.features, hashes)
        at, hashes = at[at < len(self.features)], hashes[at < len(self.features)]
        return at[self.features[at] == hashes]

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic."""
        return float(1 / (1 + np.exp(-self.intercept - self.weights[self.present(text)].sum())))


def fit_logistic(rows: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 300) -> np.ndarray:
    """Weights (the last is the intercept) of an L2-penalised logistic regression.

    Accelerated gradient steps of a length that the curvature's bound
    allows, so the fit converges for any input.  The last column of ``rows``
    is 1; everything has its type, so no copy of it is made.
    """
    labels, vector = labels.astype(rows.dtype), np.ones(rows.shape[1], rows.dtype)
    for _ in range(20):
        vector = rows.T @ (rows @ vector)
        vector /= np.linalg.norm(vector)
    step = float(1 / (0.3 * np.linalg.norm(rows @ vector) ** 2 / len(rows) + penalty))
    weights = previous = np.zeros(rows.shape[1], rows.dtype)
    for k in range(steps):
        ahead = weights + k / (k + 3) * (weights - previous)
        error = 1 / (1 + np.exp(-np.clip(rows @ ahead, -30, 30))) - labels
        shrink = penalty * ahead
        shrink[-1] = 0
        previous, weights = weights, ahead - step * (rows.T @ error / len(rows) + shrink)
    return weights


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_features: int = 2000,
          min_count: int = 4, penalty: float = 1e-3) -> ToxicityModel:
    """Fit the classifier to ``docs`` (``doc_id``, ``text``) labelled by ``labels`` (``doc_id``, ``toxic``).

    At most ``max_rows`` labelled documents are used, half of each class if
    there are enough, chosen by a hash of their id.  Their n-grams are counted
    per class on the cluster.  The ``max_features`` whose naive Bayes
    log-count ratio stands out most enter a logistic regression, each scaled
    by its ratio.  The intercept restores the class shares of all labels.
    NULL labels and ids are ignored; without labels of both classes every
    text scores the share of toxic labels (0.5 without any).
    """
    known = (labels.where("toxic in (0, 1) and doc_id is not null")
             .select("doc_id", F.col("toxic").cast("long").alias("toxic")).distinct())
    totals = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), {0: -20.0, 1: 20.0}.get(*totals, 0) if totals else 0.0)
    sample = None
    for toxic in (0, 1):
        part = (known.where(F.col("toxic") == toxic)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2))
        sample = part if sample is None else sample.union(part)
    sample = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                hashes = np.unique(np.concatenate(list(ngrams(text.as_py()))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(np.full(len(hashes), toxic))], ["ngram", "toxic"])

    counts = (sample.mapInArrow(count, "ngram long, toxic long").groupBy("ngram")
              .agg(F.sum("toxic").cast("double").alias("p"), F.sum(1 - F.col("toxic")).cast("double").alias("q"))
              .where(F.col("p") + F.col("q") >= min_count))
    used = [min(totals[toxic], max_rows // 2) for toxic in (0, 1)]
    ratio = F.log((F.col("p") + 1) / (used[1] + 2)) - F.log((F.col("q") + 1) / (used[0] + 2))
    error = F.sqrt(1 / (F.col("p") + 1) + 1 / (F.col("q") + 1))
    chosen = (counts.select("ngram", ratio.alias("ratio"), (F.abs(ratio) / error).alias("weight"))
              .orderBy(F.desc("weight"), "ngram").limit(max_features).toPandas())
    features = chosen["ngram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(features)
    model = ToxicityModel(features[order], chosen["ratio"].to_numpy(float)[order], 0.0)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.present(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch["toxic"]], ["at", "toxic"])

    rows = sample.mapInArrow(mark, "at array<int>, toxic long").toArrow()
    table, toxic = np.zeros((len(rows), len(features) + 1), np.float32), rows["toxic"].to_numpy().astype(float)
    at = rows["at"].combine_chunks()
    table[np.repeat(np.arange(len(rows)), at.value_lengths().to_numpy(zero_copy_only=False)), at.flatten().to_numpy()] = 1
    table *= np.append(model.weights, 0).astype(np.float32)
    table[:, -1] = 1
    weights = fit_logistic(table, toxic, penalty).astype(float)
    shift = np.log(totals[1] / totals[0]) - np.log(used[1] / used[0])
    return ToxicityModel(model.features, model.weights * weights[:-1], float(weights[-1] + shift))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of being toxic, of every row; a NULL text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([model.score(text.as_py()) for text in batch["text"]], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], values], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores below ``threshold``."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(text.as_py()) < threshold for text in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def score_held_out(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside one fifth of the ids.

    Returns ``doc_id``, ``held_out`` (the id belongs to that fifth), ``score``
    from 0 to 1 and ``predicted`` (1 from 0.5 on).
    """
    model = train(docs, labels.where(~held_out(F.col("doc_id"), 0)))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
