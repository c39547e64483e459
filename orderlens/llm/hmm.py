"""A hidden Markov language model, trained by Baum-Welch over the whole corpus.

Frequent words are symbols of their own.  All others share symbols by their
ending; such a word's probability is its class's, which depends on the latent
state, times its share of the class's counts, which does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.store import saved
from orderlens.llm.text import Words, held_out, split_words, text_bytes, text_groups

CLASSES = 256
PRIOR = 0.5
#: Texts are worked on in segments of so many symbols at once; in training, each also sees its neighbours' nearest ones.
SEGMENT, CONTEXT = 256, 32
#: Longer texts are scored by one matrix per segment instead of symbol by symbol.
LONG = 8 * SEGMENT


def _classes(data: np.ndarray, words: Words) -> np.ndarray:
    """Class of each word: a hash of its last two bytes, in lower case."""
    last = data[words.end - 1] | 32
    before = np.where(words.end - words.start > 1, data[words.end - 2] | 32, 0)
    return (last.astype(np.int64) * 31 + before * 7) % CLASSES


@dataclass
class Lexicon:
    """Counts of the training tokens that texts are encoded with.

    ``words`` holds the frequent words' hashes in order and ``counts`` their
    counts; ``class_tokens`` and ``class_words`` count the tokens and distinct
    words of each class of other words.
    """

    words: np.ndarray
    counts: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    texts: int

    @property
    def end(self) -> int:
        """Symbol of a text's end; frequent words and then classes come before it."""
        return len(self.words) + CLASSES

    @property
    def tokens(self) -> int:
        return int(self.counts.sum() + self.class_tokens.sum()) + self.texts

    @property
    def distinct(self) -> int:
        return len(self.words) + int(self.class_words.sum()) + (self.texts > 0)

    def shares(self) -> np.ndarray:
        """Smoothed share of each symbol in the training tokens."""
        counts = np.r_[self.counts, self.class_tokens, self.texts] + PRIOR
        return counts / counts.sum()


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash of the lower-cased word), ``kind`` (its class) and ``count`` over all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch):
                data, offsets = text_bytes(group["text"])
                words = split_words(data, offsets, lower=True)
                hashes, first, counts = np.unique(words.hash, return_index=True, return_counts=True)
                kinds = _classes(data, words)[first]
                yield pa.RecordBatch.from_arrays(
                    list(map(pa.array, (hashes.view(np.int64), kinds, counts))), ["word", "kind", "count"])

    return (docs.select(F.col("text").cast("string")).mapInArrow(run, "word long, kind long, count long")
            .groupBy("word").agg(F.first("kind").alias("kind"), F.sum("count").alias("count")))


def frequent_words(tokens: int) -> int:
    """How many words get emissions of their own, growing with the corpus as its vocabulary does, but slower."""
    return int(300 * tokens ** (1 / 3))


def lexicon(vocabulary: DataFrame, texts: int) -> Lexicon:
    """The most frequent words of ``vocabulary``, and totals of the others by class."""
    totals = vocabulary.groupBy("kind").agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).toPandas()
    top = vocabulary.orderBy(F.desc("count"), "word").limit(frequent_words(int(totals["tokens"].sum()))).toPandas()
    tokens, words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    tokens[totals["kind"]], words[totals["kind"]] = totals["tokens"], totals["words"]
    np.subtract.at(tokens, top["kind"], top["count"])
    np.subtract.at(words, top["kind"], 1)
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Lexicon(hashes[order], top["count"].to_numpy(np.int64)[order], tokens, words, texts)


def encode(docs: DataFrame, lexicon: Lexicon, flag: Column) -> DataFrame:
    """Each text as 32-bit ``symbols``, with the hashes of its other words as ``rare``.

    ``frequent`` counts its frequent words, and ``frequent_log`` sums the
    logarithms of their smoothed counts.
    """
    logs = np.log10(lexicon.counts + PRIOR)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch):
                data, offsets = text_bytes(group["text"])
                words = split_words(data, offsets, lower=True)
                at = np.minimum(np.searchsorted(lexicon.words, words.hash), max(len(lexicon.words) - 1, 0))
                known = lexicon.words[at] == words.hash if len(lexicon.words) else np.zeros(len(at), bool)
                symbols = np.where(known, at, len(lexicon.words) + _classes(data, words)).astype(np.uint32)
                texts, text = len(group), words.text
                rare = np.r_[0, np.cumsum(np.bincount(text[~known], minlength=texts))].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    group["doc_id"], group["held_out"],
                    pa.array([symbols[a:b].tobytes() for a, b in zip(words.offsets, words.offsets[1:])], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(rare), pa.array(words.hash[~known].view(np.int64))),
                    pa.array(np.bincount(text[known], minlength=texts)),
                    pa.array(np.bincount(text[known], logs[at[known]], minlength=texts).astype(float))],
                    ["doc_id", "held_out", "symbols", "rare", "frequent", "frequent_log"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), flag.alias("held_out"))
    return rows.mapInArrow(run, "doc_id long, held_out boolean, symbols binary, rare array<long>, "
                                "frequent long, frequent_log double")


@dataclass
class HiddenMarkovModel:
    """Start, transition and emission probabilities; ``emit`` has a row per symbol and a column per state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def initial(cls, shares: np.ndarray, states: int, seed: int = 0) -> HiddenMarkovModel:
        """Lasting states whose emissions vary at random around the corpus's shares."""
        emit = shares[:, None] * np.random.default_rng(seed).uniform(0.5, 1.5, (len(shares), states))
        move = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(axis=0))

    def _forward(self, symbols: np.ndarray, start: np.ndarray, size: np.ndarray,
                 before: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Scaled forward recursion over sequences sorted by falling ``size``, one step of all at a time.

        ``before`` holds each sequence's state probabilities at its first
        symbol.  Yields the emissions, state probabilities and scale of the
        sequences that reach the step.
        """
        active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
        for step, count in enumerate(active):
            emit = self.emit[symbols[start[:count] + step]]
            state = emit * (state[:count] @ self.move if step else before[:count])
            scale = state.sum(axis=1)
            state = state / scale[:, None]
            yield emit, state, scale

    def log_likelihood(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Exact natural log probability of each sequence ``symbols[offsets[i]:offsets[i + 1]]``."""
        size = np.diff(offsets)
        short = np.flatnonzero(size <= LONG)
        order = short[np.argsort(-size[short], kind="stable")]
        total = np.zeros(len(order))
        for _, _, scale in self._forward(symbols, offsets[:-1][order], size[order], np.tile(self.start, (len(order), 1))):
            total[:len(scale)] += np.log(scale)
        out = np.empty(len(size))
        out[order] = total
        for text in np.flatnonzero(size > LONG):
            out[text] = self._long_log_likelihood(symbols[offsets[text]:offsets[text + 1]])
        return out

    def _long_log_likelihood(self, symbols: np.ndarray) -> float:
        """The same for one long sequence: all segments' transition matrices at once, then their product in order."""
        states = len(self.start)
        state = self.start * self.emit[symbols[0]]
        total, rest = np.log(state.sum()), symbols[1:]
        state = state / state.sum()
        whole = len(rest) // SEGMENT
        segments = rest[:whole * SEGMENT].reshape(whole, SEGMENT)
        across, logs = np.tile(np.eye(states), (whole, 1, 1)), np.zeros(whole)
        for step in range(SEGMENT):
            across = (across.reshape(-1, states) @ self.move).reshape(across.shape) * self.emit[segments[:, step]][:, None]
            scale = across.sum(axis=(1, 2))
            across, logs = across / scale[:, None, None], logs + np.log(scale)
        for matrix in across:
            state = state @ matrix
            total += np.log(state.sum())
            state = state / state.sum()
        for symbol in rest[whole * SEGMENT:]:
            state = state @ self.move * self.emit[symbol]
            total += np.log(state.sum())
            state = state / state.sum()
        return total + logs.sum()

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Expected starts, transitions and emissions, and the log probability of all sequences.

        Long sequences are cut into segments that are worked on side by side.
        Each takes in the :data:`CONTEXT` symbols before and after it, so the
        states at its ends are those of the running text; every symbol and
        transition still counts once, and starts only where a text starts.
        """
        length = np.diff(offsets)
        parts = -(-length // SEGMENT)
        at = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * SEGMENT
        length, text = np.repeat(length, parts), np.repeat(offsets[:-1], parts)
        low = np.maximum(at - CONTEXT, 0)
        size = np.minimum(at + SEGMENT + CONTEXT, length) - low
        order = np.argsort(-size, kind="stable")
        start, size = (text + low)[order], size[order]
        # steps of a segment that are its own
        own, end = (at - low)[order], (np.minimum(at + SEGMENT, length) - low)[order]
        usual = np.linalg.matrix_power(self.move, 1024)[0]
        steps = list(self._forward(symbols, start, size, np.where((low[order] == 0)[:, None], self.start, usual)))
        moves, weights = np.zeros_like(self.move), np.zeros((len(symbols), len(self.start)))
        later, log = np.ones((0, len(self.start))), 0.0
        for step in range(len(steps) - 1, -1, -1):
            emit, state, scale = steps[step]
            back = np.ones_like(state)
            if len(later):
                counts = (own[:len(later)] <= step + 1) & (step + 1 < end[:len(later)])
                moves += state[:len(later)].T @ (later * counts[:, None])
                back[:len(later)] = later @ self.move.T
            counts = (own[:len(state)] <= step) & (step < end[:len(state)])
            weights[(start[:len(state)] + step)[counts]] = (state * back)[counts]
            log += np.log(scale[counts]).sum()
            later = emit * back / scale[:, None]
        emissions = np.stack([np.bincount(symbols, weights[:, k], len(self.emit)) for k in range(len(self.start))], axis=1)
        return weights[offsets[:-1]].sum(axis=0), moves * self.move, emissions, log


def _sequences(batch: pa.RecordBatch, end: int, size: int = 1_000_000) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Symbols of the batch's texts, each closed by ``end``, in groups of about ``size`` bytes."""
    for group in text_groups(batch, "symbols", size):
        texts = [np.frombuffer(text.as_py() + np.uint32(end).tobytes(), np.uint32) for text in group["symbols"]]
        yield np.concatenate(texts).astype(np.int64), np.r_[0, np.cumsum(list(map(len, texts)))], group


def train(encoded: DataFrame, lexicon: Lexicon, states: int = 8, rounds: int = 20, gain: float = 0.02,
          smoothing: float = 100.0) -> HiddenMarkovModel:
    """Baum-Welch: in each round all texts' expected counts are summed on the cluster and give the next model.

    One text in twenty only tests the models.  Training ends when a round
    raises their log probability by less than ``gain`` per token, or after
    ``rounds``.  A table of one row per symbol, whose number the lexicon
    bounds, reaches the driver.  ``smoothing`` tokens spread by the corpus's
    shares are added to each state's emissions.
    """
    shares, end = lexicon.shares(), lexicon.end
    model, best, reached = HiddenMarkovModel.initial(shares, states), None, -np.inf
    names = [f"s{k}" for k in range(states)]
    texts = encoded.select("symbols", (F.pmod(F.xxhash64("doc_id"), F.lit(20)) == 0).alias("tests"))
    for _ in range(rounds):
        def run(batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((end + 3 + states, states))
            for batch in batches:
                for rows in (batch.filter(batch["tests"]), batch.filter(pc.invert(batch["tests"]))):
                    for symbols, offsets, group in _sequences(rows, end):
                        first, moves, emissions, log = model.expected_counts(symbols, offsets)
                        if group["tests"][0].as_py():
                            total[-1, :2] += log, len(symbols)
                        else:
                            total[:-1] += np.vstack([emissions, first[None], moves])
            some = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, total[some].T)], ["place", *names])

        sums = (texts.mapInArrow(run, "place long, " + ", ".join(f"{name} double" for name in names))
                .groupBy("place").agg(*[F.sum(name).alias(name) for name in names]).toPandas())
        total = np.zeros((end + 3 + states, states))
        total[sums["place"]] = sums[names]
        log, tested = total[-1, :2]
        if tested:
            if log / tested < reached + gain:
                return model if log / tested > reached else best
            best, reached = model, log / tested
        emit = total[:end + 1] + smoothing * shares[:, None]
        start, move = total[end + 1] + 1, total[end + 2:-1] + 1
        model = HiddenMarkovModel(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def score_held_out(docs: DataFrame, states: int = 8, rounds: int = 20) -> DataFrame:
    """Log10 probability of every text under a model learnt from four fifths of the ids.

    Tokens are the words with A-Z in lower case and one end per text; a NULL
    text has only its end.  Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (every token by its smoothed training count alone) and ``score`` (the
    hidden Markov model).  Counts of words beyond the most frequent ones
    (:func:`frequent_words`) are looked up by a join.  Rows that repeat an id
    or have none are scored one by one, the latter as training texts; an
    empty table gives an empty result.
    """
    flag = held_out(F.col("doc_id"), 1)
    training = docs.where(~flag)
    vocabulary = saved(count_words(training), "word-counts")
    lexicon_ = lexicon(vocabulary, training.count())
    encoded = saved(encode(docs, lexicon_, flag).withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    model = train(encoded.where("not held_out"), lexicon_, states, rounds)
    end = lexicon_.end
    within = np.log10(lexicon_.class_tokens + PRIOR * (lexicon_.class_words + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for symbols, offsets, group in _sequences(batch, end, 16_000_000):
                kind = symbols - len(lexicon_.words)
                rare = (kind >= 0) & (kind < CLASSES)
                shares = np.add.reduceat(np.where(rare, within[np.where(rare, kind, 0)], 0), offsets[:-1])
                logs = model.log_likelihood(symbols, offsets) / np.log(10) - shares
                yield pa.RecordBatch.from_arrays(
                    [*(group[name] for name in kept), pa.array(np.diff(offsets)), pa.array(logs)],
                    [*kept, "n_tokens", "states_log"])

    kept = ["row", "doc_id", "held_out", "frequent", "frequent_log"]
    scored = encoded.select(*kept, "symbols").mapInArrow(
        run, "row long, doc_id long, held_out boolean, frequent long, frequent_log double, n_tokens long, states_log double")
    count = F.coalesce("count", F.lit(0))
    rare = (encoded.select("row", F.explode("rare").alias("word")).join(vocabulary.select("word", "count"), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(count + PRIOR)).alias("rare_log"), F.sum((count > 0).cast("long")).alias("rare_known")))
    tokens, texts = lexicon_.tokens, lexicon_.texts
    each = float(np.log10(tokens + PRIOR * (lexicon_.distinct + 1)))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("frequent") + F.coalesce("rare_known", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_log") + rare_log + float(np.log10(texts + PRIOR)) - F.col("n_tokens") * each).alias("base_score"),
        (F.col("states_log") + rare_log).alias("score"))
