"""Made-up documents shared by the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def made_text(seed: int, n: int, letters: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def made_up():
    return made_text


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts, equal rows, null ids, shared ids, null columns and clashing column names."""
    texts = [None, "", "  \n ", "!!! 123", "word", made_text(1, 30_000), made_text(2, 80), made_text(2, 80),
             made_text(2, 80) + " tail", made_text(3, 60) + "\n" + made_text(4, 60)]
    rows = [(i, t, None if i % 3 else "xx", None if i % 4 == 0 else f"s{i % 3}", None, "old") for i, t in enumerate(texts)]
    rows += [rows[5], rows[6], (4, made_text(11, 50), None, "s1", None, None), (None, made_text(12, 50), None, None, None, None),
             (None, made_text(13, 50), None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS leaks", "7 AS copies", "'t' AS target", "doc_id AS source_size")
