"""Word sequences that repeat themselves: loops left by broken crawlers,
templates and text generators.

A run is a stretch of words that repeats with a fixed period and that no
neighbouring word continues.  Every run contains a Lyndon root: a word
sequence that sorts before all of its own suffixes, either in the order of
the words or in the reversed order.  So the longest Lyndon sequence at each
position is a candidate period, and extending it in both directions as far as
the words repeat gives the run.  Both extensions are answered in constant time
by suffix trees of the text and of its reversal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.text import utf8_values

LEAST_WORDS = 24
LEAST_REPEATS = 3
# Tour entries per block of the range-minimum index.
BLOCK = 16


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of numbers >= 1, closed by a 0.

    Nodes are numbered as they arise, the root being 0.  ``begin`` and
    ``end`` delimit the symbols on the edge that leads to a node; a leaf's
    edge runs to the end of the sequence.
    """

    def __init__(self, symbols: list[int]):
        self.symbols = symbols = [*symbols, 0]
        size = len(symbols)
        self.begin, self.end, link = [0], [0], [0]
        self.children: list[dict[int, int] | None] = [{}]
        begin, end, children = self.begin, self.end, self.children
        node = edge = length = waiting = 0
        for at, symbol in enumerate(symbols):
            waiting += 1
            inner = 0  # the inner node made last, which still lacks its suffix link
            while waiting:
                if not length:
                    edge = at
                below = children[node].get(symbols[edge])
                if below is None:
                    children[node][symbols[edge]] = len(begin)
                    begin.append(at)
                    end.append(size)
                    link.append(0)
                    children.append(None)
                    if inner:
                        link[inner], inner = node, 0
                else:
                    span = min(end[below], at + 1) - begin[below]
                    if length >= span:
                        node, edge, length = below, edge + span, length - span
                        continue
                    if symbols[begin[below] + length] == symbol:
                        length += 1
                        if inner:
                            link[inner] = node
                        break
                    split = len(begin)
                    children[node][symbols[edge]] = split
                    begin += [begin[below], at]
                    end += [begin[below] + length, size]
                    link += [0, 0]
                    begin[below] += length
                    children += [{symbol: split + 1, symbols[begin[below]]: below}, None]
                    if inner:
                        link[inner] = split
                    inner = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1

    def suffixes(self, descending: bool = False) -> np.ndarray:
        """Start of every suffix in sorted order.  ``descending`` reverses the
        order of symbols, but the closing 0 still comes first."""
        size, begin, end, children = len(self.symbols), self.begin, self.end, self.children
        found, stack = [], [(0, 0)]
        while stack:
            node, depth = stack.pop()
            below = children[node]
            if below is None:
                found.append(begin[node] - depth)
                continue
            depth += end[node] - begin[node]
            order = sorted(below, reverse=not descending)
            if descending and order[0] == 0:
                order.append(order.pop(0))
            stack += [(below[s], depth) for s in order]
        return np.array(found, dtype=np.int64) if found else np.empty(0, np.int64)


class CommonPrefixes:
    """Length of the longest common prefix of any two suffixes.

    That is the depth of their lowest common ancestor in the suffix tree,
    the smallest depth on an Euler tour between the two leaves.  A table over
    blocks of the tour answers whole arrays of questions in constant time each.
    """

    def __init__(self, tree: SuffixTree):
        depths, first = [], np.zeros(len(tree.symbols), dtype=np.int64)
        begin, end, children = tree.begin, tree.end, tree.children
        stack = [(0, 0, False)]
        while stack:
            node, depth, seen = stack.pop()
            if seen:
                depths.append(depth)
            elif children[node] is None:
                start = begin[node] - depth
                first[start] = len(depths)
                depths.append(len(tree.symbols) - start)
            else:
                depth += end[node] - begin[node]
                depths.append(depth)
                for child in children[node].values():
                    stack += [(node, depth, True), (child, depth, False)]
        self.first = first
        blocks = np.full(-(-len(depths) // BLOCK) * BLOCK, len(tree.symbols), dtype=np.int64)
        blocks[:len(depths)] = depths
        blocks = blocks.reshape(-1, BLOCK)
        self.from_start = np.minimum.accumulate(blocks, axis=1).ravel()
        self.to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        self.depths, self.table = blocks.ravel(), [blocks.min(axis=1)]
        while 2 ** len(self.table) <= len(blocks):
            low, half = self.table[-1], 2 ** (len(self.table) - 1)
            self.table.append(np.minimum(low[:-half], low[half:]))

    def lengths(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For suffixes that start at ``one`` and ``other``, pair by pair (never equal)."""
        low, high = self.first[one], self.first[other]
        low, high = np.minimum(low, high), np.maximum(low, high)
        a, b = low // BLOCK, high // BLOCK
        found = np.minimum(self.to_end[low], self.from_start[high])
        between = b - a - 1
        level = np.frexp(np.maximum(between, 1))[1] - 1
        for k in np.unique(level[between > 0]):
            at = np.flatnonzero((level == k) & (between > 0))
            least = np.minimum(self.table[k][a[at] + 1], self.table[k][b[at] - 2 ** k])
            found[at] = np.minimum(found[at], least)
        inside = np.flatnonzero(a == b)
        if len(inside):
            steps = np.minimum(low[inside, None] + np.arange(BLOCK), high[inside, None])
            found[inside] = self.depths[steps].min(axis=1)
        return found


def _next_smaller(order: np.ndarray) -> np.ndarray:
    """For each suffix but the empty one, the next later suffix that sorts before it."""
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    rank, found, stack = rank.tolist(), [0] * len(order), []
    for at in range(len(order) - 1, -1, -1):
        while stack and rank[stack[-1]] > rank[at]:
            stack.pop()
        found[at] = stack[-1] if stack else 0
        stack.append(at)
    return np.array(found[:-1], dtype=np.int64)


def all_runs(symbols: list[int]) -> np.ndarray:
    """``start, length, period`` of every run of at least two periods in a
    sequence of numbers >= 1, in order of start and period."""
    size = len(symbols)
    if size < 2:
        return np.empty((0, 3), dtype=np.int64)
    tree = SuffixTree(symbols)
    ahead, behind = CommonPrefixes(tree), CommonPrefixes(SuffixTree(symbols[::-1]))
    found = []
    for descending in (False, True):
        after = _next_smaller(tree.suffixes(descending))
        start = np.arange(size)
        right = ahead.lengths(start, after)
        # Position i of the text is position size - 1 - i of the reversal; the
        # stretch before position 0 is the reversal's empty suffix.
        left = behind.lengths(size - start, size - after)
        period = after - start
        found.append(np.stack([start - left, left + period + right, period], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs[runs[:, 1] >= 2 * runs[:, 2]]


def _repetitive_parts(symbols: np.ndarray, least_words: int) -> Iterator[tuple[int, int]]:
    """The parts of a text that can hold a run of ``least_words`` words and
    three periods: every window of a third as many words inside such a run
    occurs at least twice in it, so all its windows are repeated ones."""
    window = max(1, least_words // 3)
    if len(symbols) < least_words:
        return
    windows = np.zeros(len(symbols) - window + 1, dtype=np.uint64)
    codes = (symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    codes ^= codes >> np.uint64(29)
    for at in range(window):
        windows = windows * np.uint64(0xD6E8FEB86659FD93) + codes[at:at + len(windows)]
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(windows) + 2, dtype=np.int8)
    repeated[order[1:][equal] + 1] = 1
    repeated[order[:-1][equal] + 1] = 1
    edges = np.flatnonzero(np.diff(repeated))
    for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if last - first + window - 1 >= least_words:
            yield first, last + window - 1


def word_runs(words: list[bytes], least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Runs of at least ``least_words`` words and ``least_repeats`` (three or
    more) periods, as rows of start, length and period."""
    index: dict[bytes, int] = {}
    symbols = np.fromiter(map(index.setdefault, words, count(1)), dtype=np.int64, count=len(words))
    found = [np.empty((0, 3), dtype=np.int64)]
    for a, b in _repetitive_parts(symbols, least_words):
        runs = all_runs(symbols[a:b].tolist())
        found.append(runs[runs[:, 1] >= np.maximum(least_words, least_repeats * runs[:, 2])] + [a, 0, 0])
    return np.concatenate(found)


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single spaces, with one period left of every run."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    if len(runs):
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def runs_column(text: Column, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> Column:
    """``runs`` (start, length and period in words, by start and period) and
    ``collapsed``, the text with one period left of every run and single spaces.

    Words are separated by white space and compared as written.  Null, empty
    and blank texts have no runs and collapse to an empty text.  The memory
    needed grows with the longest repetitive part of one text.
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, found, collapsed = [0], [], []
            for text in utf8_values(texts):
                words = (text or b"").split()
                runs = word_runs(words, least_words, least_repeats)
                sizes.append(sizes[-1] + len(runs))
                found.append(runs)
                collapsed.append(collapse(words, runs))
            columns = np.concatenate(found) if found else np.empty((0, 3), dtype=np.int64)
            rows = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns.T],
                                              names=["start", "length", "period"])
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), rows),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], names=["runs", "collapsed"])

    return find(text)


def strongest(runs: Column) -> Column:
    """The run that repeats its period most often; of equals, the first one."""
    return F.reduce(runs, F.get(runs, 0),
                    lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))


def periodic_runs(documents: DataFrame, text_column: str = "text", least_words: int = LEAST_WORDS,
                  least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Add ``periodic``, the result of :func:`runs_column`, to every row."""
    return documents.withColumn("periodic", runs_column(F.col(text_column), least_words, least_repeats))


def run_report(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: how many runs it has, the strongest one, and
    digests of all runs and of the collapsed text, to compare texts by.

    ``exponent_milli`` is the strongest run's length in thousandths of its
    period.  Without runs it is null, like ``start``, ``length`` and ``period``.
    """
    lines = F.transform("periodic.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(documents, text_column) \
        .select(F.col(id_column), F.size("periodic.runs").cast("long").alias("n_runs"),
                strongest(F.col("periodic.runs")).alias("top"),
                F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                F.sha2("periodic.collapsed", 256).alias("collapsed_sha256")) \
        .select(id_column, "n_runs", "top.start", "top.length", "top.period",
                F.expr("1000 * top.length div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
