"""Spelling variants: words of a corpus that are one edit away from a much
more frequent word.

Two words that differ by one inserted, deleted or replaced letter share their
first half or their last half.  The vocabulary is therefore grouped by halves,
last halves as reversed words, and each group is searched as one sorted list.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.text import LOWER, key_runs, stored, utf8_values, work_units
from ordercraft.session import ensure_checkpoint_dir

# Runs of Latin letters, accented ones included.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 5
LEAST_COUNT = 3
# A word counts as a variant of a neighbour that is so many times as frequent.
FACTOR = 2
# Words of a group compared with each other at once; larger groups are cut up.
TILE = 20_000


def vocabulary(documents: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS,
               least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of at least
    ``least_letters`` letters that occur ``least_count`` times.  Only A-Z is
    lower-cased.  Occurrences are counted inside each task before they travel."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in utf8_values(batch.column(0)):
                counts.update(WORD.findall(text.translate(LOWER).decode()) if text else ())
            words = [w for w in counts if len(w) >= least_letters]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())],
                                             names=["word", "n"])

    return documents.select(text_column).mapInArrow(tally, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class SortedWords:
    """A sorted word list that finds all pairs of words one edit apart.

    For each word, the rest of the list is scanned in order with the edit distances between the sought
    word and each prefix of the current one.  What a word shares with its
    predecessor keeps its distances, and only the three columns next to the
    diagonal can hold a distance of one.  When a prefix is already further
    away, all words that begin with it are skipped.
    """

    def __init__(self, words: list[str]):
        self.words = sorted(words)
        self.shared = [0, *(len(commonprefix(pair)) for pair in zip(self.words, self.words[1:]))]

    def pairs(self) -> Iterator[tuple[str, str]]:
        """Each pair once, the smaller word first."""
        for at, word in enumerate(self.words):
            for near in self._later(word, at + 1):
                yield word, near

    def _later(self, sought: str, at: int) -> Iterator[str]:
        padded, size = f"\0{sought}\0\0\0", len(sought)
        # Row d: distances between the first d letters and the sought word's first d - 1, d and d + 1.
        rows = [(2, 0, 1)]
        while at < len(self.words):
            word = self.words[at]
            del rows[self.shared[at] + 1:]
            for depth in range(len(rows) - 1, len(word)):
                letter, (less, same, more) = word[depth], rows[-1]
                if depth > size + 1:
                    break
                less = min(less + (padded[depth] != letter), same + 1)
                same = min(same + (padded[depth + 1] != letter), more + 1, less + 1)
                more = min(more + (padded[depth + 2] != letter), same + 1)
                rows.append((less, same, more))
                if min(rows[-1]) > 1:
                    break
            else:
                if abs(size - len(word)) <= 1 and rows[-1][size - len(word) + 1] == 1:
                    yield word
                at += 1
                continue
            dead = word[:len(rows) - 1]
            at = bisect_left(self.words, dead[:-1] + chr(ord(dead[-1]) + 1), at)


def near_pairs(words: DataFrame, tile: int = TILE) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words of ``words``
    (``word``, ``n``) that are one edit apart, in both directions.

    The shorter word's half is the grouping key, so a word takes part as the
    shorter and as the longer one, from its start and from its end.
    """
    halves = F.array_distinct(F.expr("array(int(length(word) div 2), int((length(word) - 1) div 2))"))
    halved = words.withColumn("half", F.explode(halves))
    keyed = halved.withColumn("tail", F.explode(F.array(F.lit(False), F.lit(True)))) \
        .withColumn("part", F.when(F.col("tail"), F.expr("right(word, half)")).otherwise(F.expr("left(word, half)")))
    units = work_units(keyed, ["half", "part", "tail"], "word", tile).select("unit", "tail", "word", "n") \
        .repartition("unit").sortWithinPartitions("unit")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_runs(batches, "unit"):
            turn = -1 if rows.column("tail")[0].as_py() else 1
            counts = dict(zip((w[::turn] for w in rows.column("word").to_pylist()), rows.column("n").to_pylist()))
            found = list(SortedWords(list(counts)).pairs())
            found += [(near, word) for word, near in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([word[::turn] for word, _ in found], pa.string()),
                 pa.array([near[::turn] for _, near in found], pa.string()),
                 pa.array([counts[near] for _, near in found], pa.int64())], names=["word", "near", "near_n"])

    return units.mapInArrow(search, "word string, near string, near_n long").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for words with a form.

    Each round doubles the distance covered; counts grow along a chain by a
    constant factor, so chains are short.
    """
    ensure_checkpoint_dir(forms.sparkSession)
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                          F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = ahead.drop("moved")
        if ahead.where("moved").isEmpty():
            return roots


def spelling_variants(documents: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT, factor: int = FACTOR) -> DataFrame:
    """One row per word of the :func:`vocabulary`: its count ``n``, the number
    ``n_near`` of words one edit away, and its ``form``.

    The form is the most frequent of those neighbours, of equals the smallest
    in code-point order, provided it occurs ``factor`` times as often as the
    word; ``form_n`` is its count.  ``root`` is the last word reached from form
    to form, the word itself if it has none.  Null and empty texts hold no
    words, repeated rows count again, and an empty table gives an empty one.
    """
    words = stored(vocabulary(documents, text_column, least_letters, least_count), "spelling-vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_pairs(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    frequent = -F.col("best.rank") >= factor * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.rank")).alias("form_n")), "spelling-forms")
    return found.join(_last_forms(found.where("form IS NOT NULL")), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
