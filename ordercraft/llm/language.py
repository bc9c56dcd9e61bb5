"""Language identification with a bidirectional recurrent network over bytes.

Two gated recurrent layers read a text forwards and backwards and label every
byte position with a language; a document's probabilities are the mean over
its positions.  The network is small enough to train in numpy, by
backpropagation through time, on a bounded sample of labelled excerpts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.text import text_pieces
from ordercraft.sources.tables import read_table

# The training sample: so many excerpts of each language, of so many characters.
EXCERPTS = 256
EXCERPT_CHARS = 512
HIDDEN = 8
# Texts are read in windows of so many bytes, each from a fresh state.
WINDOW = 128
# Windows read side by side; bounds the memory of a task.
BATCH = 2048
UNDETERMINED = "und"


def _squash(x: np.ndarray, scratch: np.ndarray) -> None:
    """x / (1 + |x|) in place: the shape of tanh at a fraction of its cost."""
    np.abs(x, out=scratch)
    scratch += 1
    x /= scratch


def _gate(x: np.ndarray, scratch: np.ndarray) -> None:
    """Squash to between 0 and 1, in place."""
    _squash(x, scratch)
    x += 1
    x *= 0.5


def _gate_slope(gate: np.ndarray) -> np.ndarray:
    return 0.5 * (1 - np.abs(2 * gate - 1)) ** 2


class Layer:
    """One reading direction: update and reset gates and a candidate state."""

    def __init__(self, rng: np.random.Generator, hidden: int):
        self.weights = {}
        for gate in "zrn":
            self.weights[f"in_{gate}"] = rng.normal(0, 0.3, (256, hidden)).astype(np.float32)
            self.weights[f"state_{gate}"] = rng.normal(0, hidden ** -0.5, (hidden, hidden)).astype(np.float32)
        self.hidden = hidden

    def forward(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each of ``steps`` (time x batch); ``keep`` collects
        what :meth:`backward` needs."""
        w = self.weights
        state = np.zeros((steps.shape[1], self.hidden), dtype=np.float32)
        states = np.empty((*steps.shape, self.hidden), dtype=np.float32)
        scratch = np.empty_like(state)
        for t, byte in enumerate(steps):
            z = w["in_z"].take(byte, axis=0)
            z += np.matmul(state, w["state_z"], out=scratch)
            _gate(z, scratch)
            r = w["in_r"].take(byte, axis=0)
            r += np.matmul(state, w["state_r"], out=scratch)
            _gate(r, scratch)
            recalled = state @ w["state_n"]
            n = w["in_n"].take(byte, axis=0)
            n += np.multiply(r, recalled, out=scratch)
            _squash(n, scratch)
            if keep is not None:
                keep.append((byte, state, z, r, recalled, n))
            state = np.subtract(state, n, out=states[t])
            state *= z
            state += n
        return states

    def backward(self, kept: list, upstream: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of all weights, from those of the states."""
        w, grads = self.weights, {k: np.zeros_like(v) for k, v in self.weights.items()}
        carried, inputs = np.zeros_like(upstream[0]), []
        for t in range(len(kept) - 1, -1, -1):
            byte, state, z, r, recalled, n = kept[t]
            carried = carried + upstream[t]
            at_n = carried * (1 - z) * (1 - np.abs(n)) ** 2
            at_z = carried * (state - n) * _gate_slope(z)
            at_r = at_n * recalled * _gate_slope(r)
            carried = carried * z + (at_n * r) @ w["state_n"].T + at_z @ w["state_z"].T + at_r @ w["state_r"].T
            inputs.append(np.concatenate([at_z, at_r, at_n], axis=1))
            for gate, recurrent in (("z", at_z), ("r", at_r), ("n", at_n * r)):
                grads[f"state_{gate}"] += state.T @ recurrent
        bytes_ = np.concatenate([k[0] for k in reversed(kept)])
        order = np.argsort(bytes_, kind="stable")
        seen, first = np.unique(bytes_[order], return_index=True)
        sums = np.add.reduceat(np.concatenate(inputs)[order], first, axis=0)
        for gate, part in zip("zrn", np.split(sums, 3, axis=1)):
            grads[f"in_{gate}"][seen] = part
        return grads


class LanguageModel:
    """The trained network: two layers and a softmax over ``languages``."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.layers = [Layer(rng, hidden), Layer(rng, hidden)]
        self.out = {"out": rng.normal(0, 0.1, (2 * hidden, len(languages))).astype(np.float32),
                    "bias": np.zeros(len(languages), dtype=np.float32)}

    def _positions(self, steps: np.ndarray, kept: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """States and language probabilities at every position."""
        ahead = self.layers[0].forward(steps, kept and kept[0])
        back = self.layers[1].forward(steps[::-1], kept and kept[1])[::-1]
        states = np.concatenate([ahead, back], axis=2)
        scores = states.reshape(-1, states.shape[2]) @ self.out["out"]
        scores += self.out["bias"]
        # States lie between -1 and 1, so scores stay far from overflow.
        np.exp(scores, out=scores)
        scores /= (scores @ np.ones(scores.shape[1], dtype=np.float32))[:, None]
        return states, scores.reshape(*steps.shape, -1)

    def train(self, excerpts: list[tuple[int, bytes]], steps: int = 200, batch: int = 128, window: int = 48,
              rate: float = 0.02, seed: int = 0) -> None:
        """Fit by Adam on random windows of ``excerpts`` (language, bytes)."""
        rng = np.random.default_rng(seed)
        params = [self.layers[0].weights, self.layers[1].weights, self.out]
        moments = [{k: [np.zeros_like(v), np.zeros_like(v)] for k, v in p.items()} for p in params]
        by_language = [[x for lang, x in excerpts if lang == k] for k in range(len(self.languages))]
        for step in range(1, steps + 1):
            label = np.arange(batch) % len(self.languages)
            rows = []
            for k in label:
                text = by_language[k][rng.integers(len(by_language[k]))]
                at = rng.integers(max(1, len(text) - window + 1))
                rows.append(text[at:at + window].ljust(window))
            bytes_ = np.frombuffer(b"".join(rows), np.uint8).reshape(batch, window).T
            kept: tuple[list, list] = ([], [])
            states, slope = self._positions(bytes_, kept)
            slope[:, np.arange(batch), label] -= 1
            slope /= slope.shape[0] * slope.shape[1]
            at_states = slope @ self.out["out"].T
            half = self.layers[0].hidden
            grads = [self.layers[0].backward(kept[0], at_states[:, :, :half]),
                     self.layers[1].backward(kept[1], at_states[::-1, :, half:]),
                     {"out": np.tensordot(states, slope, ([0, 1], [0, 1])), "bias": slope.sum(axis=(0, 1))}]
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for p, g, m in zip(params, grads, moments):
                for k in p:
                    first, second = m[k]
                    first += 0.1 * (g[k] - first)
                    second += 0.01 * (g[k] * g[k] - second)
                    p[k] -= pace * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)

    def pooled(self, texts: list[bytes | None]) -> np.ndarray:
        """Mean language probabilities over every byte of each text; a text
        without bytes gets equal ones."""
        lengths = np.array([len(t) if t else 0 for t in texts], dtype=np.int64)
        windows = -(-lengths // WINDOW)
        owner = np.repeat(np.arange(len(texts)), windows)
        total = np.zeros((len(texts), len(self.languages)))
        place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        filled = np.minimum(lengths[owner] - place * WINDOW, WINDOW)
        line = np.frombuffer(b"".join(t.ljust(-(-len(t) // WINDOW) * WINDOW) for t in texts if t), np.uint8)
        line = line.reshape(-1, WINDOW)
        for at in range(0, len(line), BATCH):
            _, found = self._positions(np.ascontiguousarray(line[at:at + BATCH].T))
            found *= (np.arange(WINDOW)[:, None] < filled[None, at:at + BATCH])[:, :, None]
            np.add.at(total, owner[at:at + BATCH], found.sum(axis=0))
        return np.where(lengths[:, None] > 0, total / np.maximum(lengths, 1)[:, None], 1 / len(self.languages))


def fit_language_model(labelled: DataFrame, text: str = "text", language: str = "lang", excerpts: int = EXCERPTS,
                       excerpt_chars: int = EXCERPT_CHARS) -> LanguageModel:
    """Train on at most ``excerpts`` excerpts of each non-null language, taken
    at a place that the text's hash decides.  Rows without a label or text are
    ignored; with none left, every text is undetermined."""
    h = F.xxhash64(text)
    at = (F.pmod(h, F.greatest(F.length(text) - excerpt_chars, F.lit(1))) + 1).cast("int")
    sample = labelled.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}")) \
        .select(F.col(language).alias("lang"), F.pmod(h, F.lit(excerpts)).alias("place"), h.alias("h"),
                F.substring(text, at, F.lit(excerpt_chars)).alias("excerpt")) \
        .groupBy("lang", "place").agg(F.min_by("excerpt", "h").alias("excerpt")) \
        .orderBy("lang", "place").collect()
    languages = sorted({r["lang"] for r in sample})
    model = LanguageModel(languages)
    if languages:
        model.train([(languages.index(r["lang"]), r["excerpt"].encode()) for r in sample])
    return model


def language_column(text: Column, model: LanguageModel) -> Column:
    """The most probable language of ``text`` and its pooled probability, as a
    struct of ``lang`` and ``score``; ``und`` and 0 for a text that is null or
    has no letter."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.concatenate([model.pooled(piece) for piece in text_pieces(texts)] or [model.pooled([])])
            yield pa.StructArray.from_arrays([pa.array([model.languages[k] for k in found.argmax(axis=1)], pa.string()),
                                              pa.array(found.max(axis=1))], names=["lang", "score"])

    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return none
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), identify(text)).otherwise(none)


def identify_language_job(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = read_table(spark, source, "documents").select("doc_id", "text", "lang") \
        .withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = fit_language_model(documents.where("not held_out"))
    return documents.select("doc_id", "held_out", language_column(F.col("text"), model).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
