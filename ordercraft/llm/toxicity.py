"""Toxicity scores from a support vector machine on a subsequence string kernel.

The kernel compares two words by the letter triples they share as
subsequences; every letter that a triple spans costs a factor ``DECAY``, so
inserted or missing letters lower the match only a little.  A Nyström map
over landmark words turns the kernel into a short feature vector on which a
linear machine is trained.  A sentence is as toxic as its worst word, and so
is a document.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.text import utf8_values
from ordercraft.sources.tables import read_table

# The training sample: so many texts of each label, none longer than this.
SAMPLE_TEXTS = 1500
SAMPLE_CHARS = 4000
LANDMARKS = 96
DECAY = 0.6
# A triple of letters may span at most this many.
SPAN = 7
# Longer words are read in overlapping pieces of this length.
PIECE = 20
# Letters a-z, then ten classes of other characters, then the end of a word.
LETTERS = 37
THRESHOLD = 0.3
# Scored words that a task remembers before it starts afresh.
REMEMBERED = 200_000

_CODES = np.array([c - 97 if 97 <= c < 123 else 26 + c % 10 for c in range(1 << 16)], dtype=np.int64)
# Letters written apart, as in "s p a c e d".
_SPACED = re.compile(r"(?<!\S)(?:\w[ ._*-]){2,}\w(?!\S)")
_STEPS = [(a, b, DECAY ** (b + 1)) for b in range(2, SPAN) for a in range(1, b)]


def words_of(text: str) -> set[str]:
    """Distinct lower-cased words, with letters written apart put together."""
    text = text.lower()
    return {w for w in text.split()}.union(re.sub(r"\W", "", m[0]) for m in _SPACED.finditer(text))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all pieces of ``words``, padded, and each piece's word."""
    pieces = [(i, w[at:at + PIECE]) for i, w in enumerate(words) for at in range(0, max(1, len(w) - SPAN), PIECE - SPAN)]
    codes = np.full((len(pieces), PIECE), LETTERS - 1)
    points = np.frombuffer("".join(p.ljust(PIECE, "\0") for _, p in pieces).encode("utf-32-le", "replace"), np.uint32)
    points = points.reshape(-1, PIECE)
    return np.where(points == 0, codes, _CODES[points & 0xFFFF]), np.array([i for i, _ in pieces], dtype=np.int64)


def _triples(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Numbers of the letter triples of each row, with their weight."""
    for a, b, weight in _STEPS:
        n = codes.shape[1] - b
        yield (codes[:, :n] * LETTERS + codes[:, a:a + n]) * LETTERS + codes[:, b:b + n], weight


def subsequence_kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of every word (rows) with every landmark (columns)."""
    table = np.zeros((LETTERS ** 3, len(landmarks)), dtype=np.float32)
    codes, owner = _letters(landmarks)
    for triple, weight in _triples(codes):
        np.add.at(table, (triple, owner[:, None]), weight)
    ends = np.arange(LETTERS ** 3) % LETTERS == LETTERS - 1
    table[ends] = 0
    codes, owner = _letters(words)
    values = np.zeros((len(words), len(landmarks)), dtype=np.float32)
    for at in range(0, len(codes), 2048):
        part = sum(weight * table[triple].sum(axis=1) for triple, weight in _triples(codes[at:at + 2048]))
        np.maximum.at(values, owner[at:at + 2048], part)
    return values


class ToxicityModel:
    """The trained machine, folded into one weight per letter triple."""

    def __init__(self, weights: np.ndarray, slope: float, offset: float):
        self.weights, self.slope, self.offset = weights, slope, offset
        self.known: dict[str, float] = {}

    def margins(self, words: list[str]) -> np.ndarray:
        """Decision value of each word: the weighted kernel with the landmarks."""
        codes, owner = _letters(words)
        sums = np.zeros(len(codes), dtype=np.float32)
        for triple, weight in _triples(codes):
            sums += weight * self.weights[triple].sum(axis=1)
        best = np.full(len(words), -np.inf, dtype=np.float32)
        np.maximum.at(best, owner, sums)
        return best

    def scores(self, texts: list[str | None]) -> list[float]:
        """Probability of each text to be toxic; a text without words gets
        that of a harmless word."""
        words = [words_of(t) if t else set() for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        for at in range(0, len(new), 4096):
            part = new[at:at + 4096]
            self.known.update(zip(part, self.margins(part).tolist()))
        worst = [max(map(self.known.__getitem__, w), default=0.0) for w in words]
        return [1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * max(v, 0.0) + self.offset)))) for v in worst]


def _squared_hinge(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights (last: bias) of a linear machine, by Newton's method; both
    classes weigh the same."""
    x = np.c_[x, np.ones(len(x))]
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        a, s = x[inside], share[inside]
        new = np.linalg.solve((a * s[:, None]).T @ a + penalty * np.eye(len(w)), a.T @ (s * y[inside]))
        if np.allclose(new, w, atol=1e-7):
            break
        w = new
    return w


def train(texts: list[tuple[str, int]], landmarks: int = LANDMARKS) -> ToxicityModel:
    """Train on labelled texts.

    A toxic text says only that some sentence in it is toxic.  So each text
    is represented by its worst word, first by how much more often words occur
    in toxic texts, then by the machine trained so far, until that is stable.
    """
    words = [(sorted(words_of(t)), label) for t, label in texts]
    n = Counter(label for _, label in words)
    seen = {k: Counter(w for ws, label in words if label == k for w in ws) for k in (0, 1)}
    if not n[0] or not n[1]:
        return ToxicityModel(np.zeros(LETTERS ** 3, dtype=np.float32), 0.0, math.log((n[1] + 0.5) / (n[0] + 0.5)))
    odds = {w: math.log((seen[1][w] + 0.1) / (n[1] + 0.2)) - math.log((seen[0][w] + 0.1) / (n[0] + 0.2))
            for w in seen[0] | seen[1]}
    gain = {w: odds[w] * math.sqrt(seen[1][w]) for w in odds}
    marks = sorted(sorted(seen[1], key=lambda w: (-gain[w], w))[:landmarks // 2]
                   + sorted(seen[0], key=lambda w: (-seen[0][w], w))[:landmarks // 2])
    marks = list(dict.fromkeys(marks))
    values, vectors = np.linalg.eigh(subsequence_kernel(marks, marks).astype(float))
    strong = values > 1e-4 * values.max()
    project = vectors[:, strong] / np.sqrt(values[strong])

    # Words seen in one text only say nothing on the toxic side.
    vocabulary = sorted(w for w in odds if seen[0][w] + seen[1][w] > 1)
    number = {w: i for i, w in enumerate(vocabulary)}
    features = subsequence_kernel(vocabulary, marks) @ project
    rows = [([number[w] for w in ws if w in number], 1 if label else -1) for ws, label in words]
    rows = [(np.array(ws), label) for ws, label in rows if ws]
    y = np.array([label for _, label in rows])
    value = np.array([gain[w] for w in vocabulary])
    for _ in range(4):
        worst = np.array([ws[value[ws].argmax()] for ws, _ in rows])
        w = _squared_hinge(features[worst], y)
        value = features @ w[:-1]

    table = np.zeros(LETTERS ** 3, dtype=np.float32)
    codes, owner = _letters(marks)
    alpha = (project @ w[:-1]).astype(np.float32)
    for triple, weight in _triples(codes):
        np.add.at(table, triple, weight * alpha[owner][:, None])
    table[np.arange(LETTERS ** 3) % LETTERS == LETTERS - 1] = 0
    model = ToxicityModel(table, 1.0, 0.0)
    highest = np.array([max(0.0, model.margins(ws).max()) if ws else 0.0 for ws, _ in words])
    model.slope, model.offset = _calibrated(highest, np.array([label for _, label in words], dtype=float))
    return model


def _calibrated(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the margins."""
    x, w = np.c_[margin, np.ones(len(margin))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (label - p) - 1e-3 * w)
        w = w + np.clip(step, -2, 2)
    return float(max(w[0], 0.0)), float(w[1])


def fit_toxicity_model(labelled: DataFrame, text: str = "text", label: str = "toxic",
                       sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Train on at most ``sample_texts`` texts of each label (0 and 1), chosen
    by hash among those of up to ``sample_chars`` characters.  Rows without a
    text or label are ignored."""
    h = F.xxhash64(text)
    sample = labelled.where(F.col(label).isin(0, 1) & (F.length(text) <= sample_chars)) \
        .groupBy(F.col(label).cast("int").alias("label"), F.pmod(h, F.lit(sample_texts)).alias("place")) \
        .agg(F.min_by(text, h).alias("text")).orderBy("label", "place").collect()
    return train([(r["text"], r["label"]) for r in sample])


def toxicity_column(text: Column, model: ToxicityModel) -> Column:
    """Score (0 to 1) of every whole text."""

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.scores([t and t.decode() for t in utf8_values(texts)]), pa.float64())

    return toxicity(text)


def score_toxicity_job(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    documents = read_table(spark, source, "documents").select("doc_id", "text") \
        .withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    labels = read_table(spark, source, "labels").select("doc_id", "toxic")
    model = fit_toxicity_model(documents.where("not held_out").join(labels, "doc_id"))
    return documents.select("doc_id", "held_out", toxicity_column(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
