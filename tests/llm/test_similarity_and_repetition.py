"""N-gram similarity groups, spelling variants and periodic runs against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from ordercraft.llm import periodic_runs, spelling


def groups_of(nodes, linked) -> dict:
    """Smallest node that each node reaches."""
    group = {n: n for n in nodes}

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {n: root(n) for n in nodes}


def edited(rng: random.Random, words: list[str], changes: int) -> list[str]:
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return words


@pytest.fixture(scope="module")
def near_copies(made_up):
    """Texts of 1 to 300 words with near copies on both sides of the threshold."""
    rng, texts = random.Random(7), {}
    for family in range(40):
        words = made_up(family, rng.choice([1, 3, 5, 7, 12, 30, 80, 300])).split()
        for _ in range(rng.randint(1, 8)):
            version = edited(rng, words, rng.randint(0, max(1, len(words) // 30)))
            texts[len(texts)] = " ".join(version[:rng.randint(len(version) * 4 // 5, len(version))])
    return texts | {1000: None, 1001: "", 1002: " \n", 1003: texts[0].upper()}


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_sorted_list_finds_all_neighbours():
    rng = random.Random(4)
    for _ in range(100):
        words = {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(60)}
        assert sorted(spelling.SortedWords(list(words)).pairs()) == sorted((a, b) for a in words for b in words if a < b and one_edit(a, b))


def test_spelling_variants_equal_a_comparison_of_all_words(spark, odd_documents, monkeypatch):
    """Misspelt words are made up: frequent words lose, gain or change a letter."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(4, 9))) for _ in range(150)]
    counts = Counter()
    for word in words:
        counts[word] += rng.choice([3, 10, 60])
        at = rng.randrange(len(word))
        counts[word[:at] + rng.choice(["", "x", word[at] + "y"]) + word[at + 1:]] += rng.choice([1, 3, 5, 20])
    text = " ".join(w.upper() if k % 2 and w.isascii() else w for w, n in counts.items() for k in range(n))
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in kept if v != w and one_edit(v, w)] for w in kept}
    best = {w: min(vs, key=lambda v: (-kept[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if kept[v] >= 2 * kept[w]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    rows = spark.createDataFrame([(text,), (None,), ("",), ("12 -",)], "text string")
    assert len(form) > 20 and {tuple(r) for r in spelling.spelling_variants(rows).collect()} == expected
    tiled = spelling.near_pairs(spelling.vocabulary(rows), tile=3).collect()
    assert {(r.word, r.near) for r in tiled} == {(w, v) for w in near for v in near[w]} and len(tiled) == sum(map(len, near.values()))
    assert {r.n_near for r in spelling.spelling_variants(odd_documents).collect()} >= {0}
    assert spelling.spelling_variants(odd_documents.limit(0)).count() == 0


def plain_runs(words: list, least: int, repeats: int) -> list[tuple[int, int, int]]:
    """Runs by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, repeats * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_comparison_at_every_distance():
    rng = random.Random(1)
    for _ in range(1500):
        symbols = [rng.randint(1, rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 40))]
        assert [tuple(r) for r in periodic_runs.all_runs(symbols).tolist()] == plain_runs(symbols, 1, 2)
    for _ in range(150):
        words = []
        while len(words) < 150:
            loop = [str(rng.randint(1, 30)) for _ in range(rng.randint(1, 12))]
            words += rng.choice([(loop * 8)[:rng.randint(1, 60)], loop])
        runs = periodic_runs.word_runs([w.encode() for w in words])
        assert [tuple(r) for r in runs.tolist()] == plain_runs(words, 24, 3)


def test_run_report(spark, odd_documents, made_up):
    head, loop = made_up(1, 10), made_up(2, 5)
    rows = spark.createDataFrame([(1, f"{head} " + f"{loop}\n" * 6 + loop.split()[0]), (2, made_up(3, 200))], "doc_id long, text string")
    found = {r.doc_id: r for r in periodic_runs.run_report(rows).collect()}
    assert tuple(found[1])[1:6] == (1, 10, 31, 5, 6200) and tuple(found[2])[1:6] == (0, None, None, None, None)
    texts = {r.doc_id: r.periodic.collapsed for r in periodic_runs.periodic_runs(rows).collect()}
    assert texts == {1: f"{head} {loop}", 2: made_up(3, 200)}
    assert periodic_runs.run_report(odd_documents).where("n_runs = 0").count() == odd_documents.count()
    assert periodic_runs.run_report(odd_documents.limit(0)).count() == 0
