"""The corpus pipeline and its stages on odd rows and on labelled ones."""

from __future__ import annotations

import os

import corpus_pipeline
from ordercraft.llm import mixing, simhash


def test_stages_keep_columns_and_clean_documents(spark, odd_documents, small_dir):
    docs, last = odd_documents, corpus_pipeline.STAGES[-1][0]
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, small_dir)
        if name != last:
            assert kept.dtypes == docs.dtypes, name
            assert all(r.leaks == "x" and r.copies == 7 and r.target == "t" for r in kept.collect()), name
        assert stage(spark, docs.limit(0), small_dir).count() == 0
        docs = kept


def test_unlabelled_documents_stay(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).selectExpr("doc_id", "text", "CAST(null AS string) AS lang")
    assert corpus_pipeline.identify_language(spark, docs, small_dir).count() == docs.where("text rlike '(?i)[a-z]'").count() > 0


def test_different_texts_with_one_id_or_none_stay(odd_documents):
    kept = simhash.keep_first_of_groups(odd_documents)
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(found) == len(set(found)) and sum(i is None for i, _ in found) == 2
    assert len([t for i, t in found if i == 4]) == 2 and {i for i, _ in found if i in (6, 7, 8)} == {6}


def test_pipeline_runs_over_a_whole_table(spark, small_dir):
    found = corpus_pipeline.run(spark, small_dir)
    sizes = [r["count"] for r in found.groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 1
    assert set(spark.read.parquet(os.path.join(small_dir, "documents.parquet")).columns) <= set(found.columns)


def test_rates_solve_the_balancing_problem(spark):
    """Rates of one source that must shrink and one that must grow, by halving an interval."""
    sizes = {"a": [3, 50, 50, 120, 900], "b": [10, 20, 30, 400], "c": [5, 5, 40]}
    targets = {"a": 400.0, "b": 700.0, "c": 100.0}

    def words(name, rate):
        return sum(s * min(2.0, 2.0 if rate * s > 700 else 2.718281828459045 ** (rate * s)) for s in sizes[name])

    classes = spark.createDataFrame([(k, s, v.count(s)) for k, v in sizes.items() for s in set(v)], "s string, size long, n long")
    rows = spark.createDataFrame([(k, sum(v), targets[k], sum(v) / len(v), min(v), float(sum(x * x for x in v))) for k, v in sizes.items()],
                                 "s string, source_size long, target double, mean_size double, least_size long, square_size double")
    for r in mixing.balanced_rates(classes, rows.checkpoint()).collect():
        low, high = -2.0, 2.0
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if words(r.s, middle) < targets[r.s] else (low, middle)
        found = r["lambda"] / r.mean_size
        assert abs(words(r.s, found) - targets[r.s]) < 1e-5 and (r.s == "c" or abs(found - low) < 1e-6)


def test_sources_end_at_their_targets(spark, small_dir):
    taken, target = {}, {}
    for r in mixing.mix_sources_job(spark, small_dir).collect():
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= 3 for s in target)
