"""Benchmark passages in training text, found with an FM-index per shard.

Each block of documents is a shard with a full-text index of its own.  All
benchmark phrases are searched backwards in it at once through wavelet-tree
ranks, their places are read from sampled suffix positions, and overlapping
places merge into the spans to remove.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.text import LOWER_ALNUM, alnum_words, stored, text_pieces
from ordercraft.sources.tables import read_table

PHRASE_WORDS = 10
# Words of one index; longer text goes into several, which overlap.
INDEX_WORDS = 1_000_000
# Every so many words the index keeps a suffix's position.
SAMPLE = 16
# Benchmark text searched in one pass; a larger benchmark takes more passes.
PASS_BYTES = 32 * 1024 * 1024

_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", _SPANS), ("items", pa.list_(pa.string()))])
_FOUND_DDL = "struct<n_words: bigint, spans: array<struct<first: int, last: int>>, items: array<string>>"


class WaveletTree:
    """Counts a symbol's occurrences before a position of a sequence."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.zeros = []
        for level in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            bit = (symbols >> level) & 1
            self.zeros.append((level, np.r_[0, np.cumsum(1 - bit, dtype=np.int32)]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])
        self.first = self._walk(np.arange(n_symbols), np.zeros(n_symbols, dtype=np.int64))

    def _walk(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, zeros in self.zeros:
            before = zeros[at]
            at = np.where((symbol >> level) & 1, zeros[-1] + at - before, before)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._walk(symbol, at) - self.first[symbol]


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in sorted order.  Symbol 0 ends a run of
    words: each 0 counts as smaller than any word and as different from the
    others, so suffixes compare only up to the end of their run."""
    breaks = symbols == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, symbols + breaks.sum()).astype(np.int64)
    step, n = 1, len(symbols)
    while True:
        ahead = np.zeros(n, dtype=np.int64)
        ahead[:n - step] = rank[step:] + 1
        key = rank * (max(n, int(rank.max()) + 1) + 1) + ahead
        order = np.argsort(key, kind="stable")
        new = np.r_[0, np.cumsum(np.diff(key[order]) != 0)]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class ShardIndex:
    """FM-index of runs of words; ``symbols`` must end with 0."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        order = suffix_order(symbols)
        self.before = symbols[order - 1]
        self.starts = np.r_[0, np.cumsum(np.bincount(symbols, minlength=n_symbols))]
        self.tree = WaveletTree(self.before, n_symbols)
        # A run's first word is always sampled, so no walk leaves its run.
        self.sampled = (order % SAMPLE == 0) | (self.before == 0)
        self.positions = order[self.sampled]
        self.sample_number = np.cumsum(self.sampled) - 1

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of equally long ``phrases`` (one per row): the number of
        the phrase and the position of its first word."""
        which, symbol = np.arange(len(phrases)), phrases[:, -1]
        low, high = self.starts[symbol], self.starts[symbol + 1]
        for column in range(phrases.shape[1] - 2, -1, -1):
            alive = low < high
            which, low, high = which[alive], low[alive], high[alive]
            symbol = phrases[which, column]
            low = self.starts[symbol] + self.tree.rank(symbol, low)
            high = self.starts[symbol] + self.tree.rank(symbol, high)
        count = np.maximum(high - low, 0)
        row = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        return np.repeat(which, count), self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        found, open_rows, steps = np.empty(len(row), dtype=np.int64), np.arange(len(row)), 0
        while len(open_rows):
            done = self.sampled[row]
            found[open_rows[done]] = self.positions[self.sample_number[row[done]]] + steps
            open_rows, row = open_rows[~done], row[~done]
            symbol = self.before[row]
            row, steps = self.starts[symbol] + self.tree.rank(symbol, row), steps + 1
        return found


class Phrases:
    """The distinct phrases of some benchmark items: every window of
    ``phrase_words`` words, or the whole item where it is shorter."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], phrase_words: int):
        owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = alnum_words(text)
            for at in range(max(1, len(words) - phrase_words + 1) if words else 0):
                owners[tuple(words[at:at + phrase_words])].add(str(item))
        self.number = {w: i + 1 for i, w in enumerate(sorted({w for phrase in owners for w in phrase}))}
        self.by_length = []
        for length in sorted({len(p) for p in owners}):
            same = sorted(p for p in owners if len(p) == length)
            self.by_length.append((np.array([[self.number[w] for w in p] for p in same]),
                                   [sorted(owners[p]) for p in same]))
        self.shortest = min((p.shape[1] for p, _ in self.by_length), default=sys.maxsize)
        self.longest = max((p.shape[1] for p, _ in self.by_length), default=1)

    def scan(self, texts: list[bytes | None]) -> list[dict]:
        """For each text its number of words, the spans (first and last word)
        that occurrences cover, and the items they come from."""
        words = [alnum_words(t) for t in texts]
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        ends = np.cumsum(lengths + 1)
        flat = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.int64)
        for w, end in zip(words, ends):
            flat[end - 1 - len(w):end - 1] = np.fromiter(map(self.number.get, w, repeat(0)), np.int64, len(w))
        del words
        # A word outside the benchmark's vocabulary is in no phrase and ends a
        # run, and a run shorter than every phrase holds none: neither is indexed.
        breaks = np.flatnonzero(flat == 0)
        runs = np.diff(np.r_[-1, breaks])
        origin = np.flatnonzero(np.repeat(runs > self.shortest, runs))
        covered = np.zeros(len(flat) + 1, dtype=np.int32)
        items: dict[int, set[str]] = defaultdict(set)
        for at in range(0, len(origin), INDEX_WORDS):
            part = origin[at:at + INDEX_WORDS + self.longest - 1]
            index = ShardIndex(np.r_[flat[part], 0], len(self.number) + 1)
            for phrases, owners in self.by_length:
                phrase, place = index.search(phrases)
                first = part[place]
                np.add.at(covered, first, 1)
                np.add.at(covered, first + phrases.shape[1], -1)
                document = np.searchsorted(ends, first, side="right")
                for pair in np.unique(document * len(owners) + phrase):
                    items[int(pair) // len(owners)].update(owners[int(pair) % len(owners)])
        hit = np.r_[False, np.cumsum(covered)[:-1] > 0, False]
        edges = np.flatnonzero(hit[1:] != hit[:-1])
        spans: dict[int, list[dict]] = defaultdict(list)
        starts = ends - lengths - 1
        for first, after in zip(edges[::2], edges[1::2]):
            document = int(np.searchsorted(ends, first, side="right"))
            spans[document].append({"first": int(first - starts[document]), "last": int(after - starts[document]) - 1})
        return [{"n_words": int(n), "spans": spans.get(i, []), "items": sorted(items.get(i, ()))}
                for i, n in enumerate(lengths)]


def _merged(left: dict, right: dict) -> dict:
    spans: list[dict] = []
    for span in sorted(left["spans"] + right["spans"], key=lambda s: s["first"]):
        if spans and span["first"] <= spans[-1]["last"] + 1:
            spans[-1]["last"] = max(spans[-1]["last"], span["last"])
        else:
            spans.append(dict(span))
    return {"n_words": left["n_words"], "spans": spans, "items": sorted({*left["items"], *right["items"]})}


def _without_spans(text: bytes, spans: list[dict]) -> str:
    """The text without the words of ``spans`` and what stands between them."""
    gap = np.frombuffer(text.translate(LOWER_ALNUM), np.uint8) == ord(" ")
    starts = np.flatnonzero(~gap & np.r_[True, gap[:-1]])
    kept, at = [], 0
    for span in spans:
        kept.append(text[at:starts[span["first"]]])
        at = starts[span["last"] + 1] if span["last"] + 1 < len(starts) else len(text)
    return b"".join([*kept, text[at:]]).decode()


def _search(text: Column, earlier: Column, phrases: Phrases, cut: bool) -> Column:
    """What ``phrases`` and the ``earlier`` passes find in each text, and with
    ``cut`` the text that is left where something was found."""
    kind = pa.struct([*_FOUND, *([("cleaned", pa.string())] if cut else [])])

    @F.arrow_udf(_FOUND_DDL[:-1] + ", cleaned: string>" if cut else _FOUND_DDL)
    def benchmark_phrases(texts: pa.Array, before: pa.Array) -> pa.Array:
        found, before = [], before.to_pylist()
        for piece in text_pieces(texts):
            for value, here in zip(piece, phrases.scan(piece)):
                if before[len(found)]:
                    here = _merged(before[len(found)], here)
                if cut and here["spans"]:
                    here["cleaned"] = _without_spans(value, here["spans"])
                found.append(here)
        return pa.array(found, type=kind)

    # Filters on the result must not be pushed below it, or texts are searched twice.
    return benchmark_phrases.asNondeterministic()(text, earlier)


def _with_leaks(documents: DataFrame, benchmark: DataFrame, name: str, cut: bool, text: str = "text", item_id: str = "item_id",
                item_text: str = "text", phrase_words: int = PHRASE_WORDS, pass_bytes: int = PASS_BYTES) -> DataFrame:
    queries = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")) \
        .where("text is not null")
    total = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // pass_bytes) or 1
    found = documents
    for k in range(passes):
        part = queries.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        phrases = Phrases([(r["item"], r["text"].encode()) for r in part], phrase_words)
        earlier = F.col(name) if k else F.lit(None).cast(_FOUND_DDL)
        found = found.withColumn(name, _search(F.col(text), earlier, phrases, cut and k == passes - 1))
        if k < passes - 1:
            found = stored(found, "benchmark-pass")
    return found


def find_leaks(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add ``leaks`` to every document: its ``n_words``, the merged ``spans``
    of words that benchmark phrases cover, and the ``items`` they come from.

    Options: the columns ``text``, ``item_id`` and ``item_text``,
    ``phrase_words`` and ``pass_bytes``.  The benchmark is read in passes of
    about ``pass_bytes``, each a fixed query set that all documents are searched
    for where they stand, without a shuffle.  What a pass found is stored
    before the next one, so the driver holds one pass at a time.  Null or
    wordless texts and items hold nothing and match nothing; an item without an
    id is reported as ``None``; repeated items count once.  An existing column
    named ``leaks`` is replaced; other columns stay.
    """
    return _with_leaks(documents, benchmark, "leaks", cut=False, **options)


def remove_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", length: str | None = "n_chars",
                 **options) -> DataFrame:
    """The documents with every benchmark span cut out of their text.

    ``length``, if given, names the column that holds the text's length and
    is set anew where a text changed.  Documents of which no word is left are
    dropped; documents without a leak stay as they are.  Options are those of
    :func:`find_leaks`.
    """
    found = _with_leaks(documents, benchmark, "__leaks", cut=True, text=text, **options)
    hit = F.size("__leaks.spans") > 0
    whole = hit & (F.aggregate("__leaks.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
                   == F.col("__leaks.n_words"))
    cleaned = found.where(~whole).withColumn(text, F.when(hit, F.col("__leaks.cleaned")).otherwise(F.col(text)))
    if length:
        cleaned = cleaned.withColumn(length, F.when(hit, F.length(text).cast("long")).otherwise(F.col(length)))
    return cleaned.drop("__leaks")


def find_leaks_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document's words, words covered by benchmark phrases, and items."""
    found = find_leaks(read_table(spark, source, "documents").select("doc_id", "text"),
                       read_table(spark, source, "benchmark"))
    hits = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select("doc_id", F.col("leaks.n_words").alias("n_words"), hits.alias("n_hit"),
                        F.size("leaks.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("leaks.items"), ","), 256).alias("items_sha256"),
                        (hits > 0).alias("contaminated"))
