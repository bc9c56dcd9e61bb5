"""Every corpus operator on small rows the tests build: brute-force results,
round trips and odd rows (null, empty, very long and repeated texts)."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from ordercraft.llm import (chunk_dedup, decontamination, language, licenses, mixing, multiset_hash,
                            sharding, simhash, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def make_text(seed: int, n: int, letters: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Made-up documents: odd texts, repeated rows, null columns, a clashing column name."""
    texts = [None, "", "  \n ", "!!! 123", "word", make_text(1, 30_000), make_text(2, 80), make_text(2, 80),
             make_text(2, 80) + " tail", make_text(3, 60) + "\n" + make_text(4, 60)]
    rows = [(i, t, None if i % 3 else "xx", None if i % 4 == 0 else f"s{i % 3}", None, "old") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[5:7], SCHEMA)


@pytest.fixture(scope="module")
def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_differ_by_one_row_and_hold_the_mixture(spark, odd_rows, no_rows):
    rows = spark.range(1000).selectExpr("id AS doc_id", "if(id % 3 = 0, null, concat('s', id % 7 div 3)) AS source")
    found = sharding.interleaved_shards(rows, shards=8, slices=16).collect()
    assert {n for n in Counter(r.shard for r in found).values()} == {125}
    per_source = Counter((r.source, r.shard) for r in found)
    for source, n in Counter(r.source for r in found).items():
        assert all(abs(per_source[source, k] - n / 8) < 2 for k in range(8))
    for k in range(8):
        assert sorted(r.slot for r in found if r.shard == k) == list(range(125))
    assert Counter(found) == Counter(sharding.interleaved_shards(rows.repartition(5), shards=8, slices=16).collect())
    odd = sharding.interleaved_shards(odd_rows, shards=5)
    assert odd.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    assert sorted(Counter(r.shard for r in odd.collect()).values()) == [2, 2, 2, 3, 3]
    assert sharding.interleaved_shards(no_rows).count() == 0


def test_mix_meets_capped_targets(spark, odd_rows, no_rows):
    rows = spark.range(3000).selectExpr("id AS doc_id", "1 + pmod(hash(id), 50) AS size",
                                        "CASE WHEN id < 2400 THEN 'a' WHEN id < 2600 THEN 'b' WHEN id < 2900 THEN 'c' END AS source")
    found = mixing.mix_copies(rows, "size").collect()
    size, taken, target = Counter(), Counter(), {}
    for r in found:
        size[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert r.copies in (0, 1, 2) and r.source_size > 0
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    # b, c and the null source (weights 2, 1 and 5) stop at twice their size; a takes the rest.
    assert [target[s] for s in ("b", "c", None)] == [2 * size[s] for s in ("b", "c", None)]
    assert all(abs(taken[s] - target[s]) <= 50 for s in target)
    assert Counter(found) == Counter(mixing.mix_copies(rows.repartition(7), "size").collect())
    odd = mixing.mix_copies(odd_rows.withColumn("words", mixing.word_count("text")), "words")
    assert odd.count() == odd_rows.count()
    assert mixing.mix_copies(no_rows.withColumn("words", mixing.word_count("text")), "words").count() == 0


def test_close_fingerprints_are_linked_exactly(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = set(centres)
    for c in centres[:3] * 60 + centres:
        prints.add(c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 7))))
    prints = sorted(prints)
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for i, p in enumerate(prints):
        for q in prints[:i]:
            if (p ^ q).bit_count() <= 4:
                group[root(p)] = root(q)
    signed = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print long")
    for tile in (8, 1024):
        found = {p: p for p in prints}

        def top(p):
            while found[p] != p:
                p = found[p]
            return p

        for a, b in simhash.close_links(signed, "print", 4, tile).collect():
            found[top(a % (1 << 64))] = top(b % (1 << 64))
        mine, true = defaultdict(set), defaultdict(set)
        for p in prints:
            mine[top(p)].add(p)
            true[root(p)].add(p)
        assert sorted(map(sorted, mine.values())) == sorted(map(sorted, true.values()))


def test_near_duplicates_on_odd_rows(odd_rows, no_rows):
    found = {r.doc_id: r for r in simhash.near_duplicates(odd_rows).collect()}
    assert {found[i].component_id for i in (0, 1, 2)} == {0} and found[0].fingerprint == 0
    assert found[6].component_id == found[7].component_id == found[8].component_id == 6
    kept = simhash.keep_first_of_groups(odd_rows)
    assert kept.columns == odd_rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found.values()})
    assert simhash.near_duplicates(no_rows).count() == 0


def test_index_finds_every_place_of_a_phrase():
    rng = np.random.default_rng(3)
    symbols = np.r_[rng.integers(0, 4, 3000), [1, 2, 3] * 40, 0]
    index = decontamination.ShardIndex(symbols, 4)
    phrases = np.array([[1, 2, 3], [3, 3, 3], [2, 1, 1]])
    which, place = index.search(phrases)
    expected = {(k, i) for k, p in enumerate(phrases) for i in range(len(symbols) - 2) if (symbols[i:i + 3] == p).all()}
    assert set(zip(which.tolist(), place.tolist())) == expected and len(which) == len(expected)


def test_benchmark_passages_are_found_and_removed(spark, odd_rows, no_rows):
    item = make_text(9, 25, "klmnop").split()
    benchmark = spark.createDataFrame([("a", " ".join(item)), ("b", "Rare-pair"), ("c", None), (None, "")],
                                      "item_id string, text string")
    rows = spark.createDataFrame([
        (1, "Intro text. " + " ".join(item[3:15]).upper() + "! And after.", None, None, None, ""),
        (2, " ".join(item[3:12]), None, None, None, ""), (3, "a rare PAIR, rare pair", None, None, None, ""),
        (4, " ".join(item), None, None, None, "")], SCHEMA)
    for limit in (10 ** 6, 20):
        found = {r.doc_id: r.leaks for r in decontamination.find_leaks(rows, benchmark, pass_bytes=limit).collect()}
        assert [tuple(s) for s in found[1].spans] == [(2, 13)] and found[1]["items"] == ["a"]
        assert not found[2].spans and [tuple(s) for s in found[3].spans] == [(1, 4)]
    cleaned = {r.doc_id: r for r in decontamination.remove_leaks(rows, benchmark).collect()}
    assert cleaned[1].text == "Intro text. And after." and cleaned[1].n_chars == 22
    assert cleaned[2].text == " ".join(item[3:12]) and 4 not in cleaned
    assert decontamination.remove_leaks(odd_rows, benchmark).count() == odd_rows.count()
    assert decontamination.remove_leaks(no_rows, benchmark).count() == 0
    assert decontamination.find_leaks(rows, benchmark.limit(0)).where("size(leaks.spans) > 0").count() == 0


def test_languages_of_held_out_texts(spark, odd_rows, no_rows):
    letters = {"aa": "abcdeio", "bb": "mnopuxy"}
    rows = spark.createDataFrame([(i, make_text(i, 40, letters[k]), k) for i in range(200) for k in letters],
                                 "doc_id long, text string, lang string")
    model = language.fit_language_model(rows.where("doc_id < 100"))
    found = rows.where("doc_id >= 100").select("lang", language.language_column(rows["text"], model).alias("f"))
    assert found.where("lang = f.lang AND f.score BETWEEN 0 AND 1").count() >= 196
    odd = odd_rows.select("doc_id", language.language_column(odd_rows["text"], model)["lang"].alias("l")).collect()
    assert {r.doc_id for r in odd if r.l == "und"} == {0, 1, 2, 3}
    nothing = language.fit_language_model(no_rows)
    assert {r[0] for r in odd_rows.select(language.language_column(odd_rows["text"], nothing)["lang"]).collect()} == {"und"}


def test_wrong_language_labels_are_corrected(spark):
    letters = {"aa": "abcdeio", "bb": "mnopuxy"}
    rows = [(i, make_text(i, 40, letters[k]), k) for i in range(200) for k in letters]
    rows += [(900, make_text(900, 40, letters["aa"]), "bb"), (901, make_text(901, 40, letters["bb"]), None), (902, "12 !", "aa")]
    found = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r.doc_id: r.lang for r in found.where("doc_id >= 900").collect()} == {900: "aa", 901: "bb"}


def test_network_gradients_match_differences():
    model = language.LanguageModel(["a", "b"], hidden=3)
    steps = np.random.default_rng(1).integers(0, 256, (5, 4)).astype(np.uint8)
    layer, kept = model.layers[0], []
    layer.weights = {k: v.astype(float) for k, v in layer.weights.items()}
    layer.forward(steps, kept)
    grads = layer.backward(kept, np.ones((5, 4, 3)))
    for name in ("state_z", "state_r", "state_n"):
        before = layer.weights[name][0, 1]
        sums = []
        for change in (1e-2, -1e-2):
            layer.weights[name][0, 1] = before + change
            sums.append(layer.forward(steps).sum(dtype=float))
        layer.weights[name][0, 1] = before
        assert (sums[0] - sums[1]) / 2e-2 == pytest.approx(grads[name][0, 1], abs=2e-2)


def test_toxicity_tolerates_inserted_letters(spark, odd_rows, no_rows):
    """The insult is invented for the test."""
    insult = "zorvak"
    texts = [(make_text(i, 30) + (f" {insult} " if i % 4 == 0 else " ") + make_text(-i, 10), int(i % 4 == 0))
             for i in range(600)]
    model = toxicity.train(texts)
    clean, plain, hidden, spaced = model.scores([make_text(999, 40), f"a {insult} b", "you zor-vak !", "z o r v a k"])
    assert clean < 0.3 <= min(plain, hidden, spaced)
    scores = [r[0] for r in odd_rows.select(toxicity.toxicity_column(odd_rows["text"], model)).collect()]
    assert len(scores) == 12 and all(0 <= s <= 1 for s in scores)
    assert no_rows.select(toxicity.toxicity_column(no_rows["text"], model)).count() == 0


def test_subsequence_kernel_against_enumeration():
    def triples(word):
        codes = toxicity._letters([word])[0][0][:len(word)]
        found = Counter()
        for i in range(len(word)):
            for k in range(i + 2, min(len(word), i + toxicity.SPAN)):
                for j in range(i + 1, k):
                    found[codes[i], codes[j], codes[k]] += toxicity.DECAY ** (k - i + 1)
        return found

    words = ["banana", "bandana", "xyz", "ab"]
    kernel = toxicity.subsequence_kernel(words, words)
    for i, a in enumerate(words):
        for j, b in enumerate(words):
            x, y = triples(a), triples(b)
            assert kernel[i, j] == pytest.approx(sum(x[t] * y[t] for t in x), rel=1e-4)


def test_license_notices(spark, odd_rows, no_rows):
    rows = spark.createDataFrame([(1, "Some text.\nReleased under the famous MIT License."), (2, "all rights reserved, All Rights Reserved"),
                                  (3, "under the mit"), (4, "Licensed under CC BY-NC 4.0.")], "doc_id long, text string")
    found = {r.doc_id: r.notices for r in licenses.scan_licenses(rows).collect()}
    assert found[1].licenses == ["mit"] and found[1].containment == 1.0
    assert found[2].places == [0, 3] and found[2].phrases == ["reserved"]
    assert not found[3].licenses and found[4].licenses == ["cc-by-nc-4.0"]
    assert licenses.scan_licenses(odd_rows).where("size(notices.licenses) > 0").count() == 0
    assert licenses.scan_licenses(no_rows).count() == 0


def test_wrapped_license_notices(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:")
    mit = ("# Permission is hereby granted,\n# free of charge, to any\n#\n# person obtaining a copy\n"
           "# of this software and associated files")
    apart = " ".join(w + " filler" * 6 + "\n" for w in bsd.split())
    rows = spark.createDataFrame([(1, bsd), (2, "x = 1\n" + mit), (3, apart)], "doc_id long, text string")
    found = {r.doc_id: r.notices for r in licenses.scan_licenses(rows).collect()}
    assert found[1].licenses == ["bsd"] and found[1].containment == 1.0
    assert found[2].licenses == ["mit"] and not found[3].licenses


def test_similar_licenses_are_told_apart():
    templates = licenses.Templates(licenses.TEMPLATES, {}, licenses.THRESHOLD)
    for text, labels in {"Licensed under CC BY 4.0": set(), "Released under the Apache License": set(),
                         "Licensed under the Mozilla Public License, Version 2.0": set(),
                         "This work is licensed under the GNU General Public License, version 2": set(),
                         "This work is licensed under the GNU General Public License v3": {"gpl-3.0"},
                         "Licensed under the Apache License, Version 2": {"apache-2.0"},
                         "Released under MIT License": {"mit"}, "under CC BY-NC 4.0": {"cc-by-nc-4.0"}}.items():
        assert templates.in_text(licenses.alnum_words(text.encode())).keys() == labels, text


def test_restricted_licenses_never_get_the_plain_label():
    templates = licenses.Templates(licenses.TEMPLATES, {}, licenses.THRESHOLD)
    notice = licenses._GPL_NOTICE
    scattered = " filler".join(f" {w}" + " filler" * 30 for w in "released under the mit license".split())
    for text, labels in {
            "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": {"cc-by-nc-4.0"},
            "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": {"cc-by-sa-4.0"},
            "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": set(),
            "licensed under a Creative Commons Attribution 4.0 International License": {"cc-by-4.0"},
            "This work is licensed under the GNU Lesser General Public License, version 3": {"lgpl-3.0"},
            "This work is licensed under the GNU Affero General Public License, version 3": {"agpl-3.0"},
            notice.format(""): {"gpl-3.0"}, notice.format("Lesser "): {"lgpl-3.0"}, notice.format("Affero "): {"agpl-3.0"},
            "// SPDX-License-Identifier: MIT\nimport x": {"mit"}, "# SPDX-License-Identifier: GPL-3.0-or-later": {"gpl-3.0"},
            "# SPDX-License-Identifier: LGPL-3.0-only": {"lgpl-3.0"}, scattered: set()}.items():
        assert templates.in_text(licenses.alnum_words(text.encode())).keys() == labels, text


def test_template_filters_lose_no_match():
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(12)]
    wording = [" ".join(rng.sample(vocabulary, rng.randint(1, 9))) for _ in range(20)]
    templates = licenses.Templates({"t": [licenses.Template(t) for t in wording]}, {w.encode(): rng.randint(0, 9) for w in vocabulary}, 0.8)
    for _ in range(300):
        block = {w.encode() for w in rng.sample(vocabulary, rng.randint(0, 12))}
        shares = [len({w.encode() for w in t.split()} & block) / len(t.split()) for t in wording]
        assert sorted(templates.candidates(block)) == [k for k, s in enumerate(shares) if s >= 0.8]


def test_fingerprints_add_up(odd_rows, no_rows):
    a, b, c = (make_text(i, 50).encode() for i in (1, 2, 3))
    whole = multiset_hash.fingerprint(b"\n".join([a, b, c]))
    assert (whole == multiset_hash.fingerprint(b"\n".join([c, a, b]))).all()
    assert (whole - multiset_hash.fingerprint(b) == multiset_hash.fingerprint(a + b"\n" + c)).all()
    assert 0.55 < multiset_hash.likeness(whole, multiset_hash.fingerprint(a + b"\n" + b)) < 1
    assert multiset_hash.likeness(multiset_hash.fingerprint(a), multiset_hash.fingerprint(b)) < 0.3
    rows = multiset_hash.compare_with_edit(odd_rows.dropDuplicates(["doc_id"]))
    found = {r.doc_id: r for r in rows.collect()}
    assert sorted(found) == list(range(10)) and found[6].fingerprint == found[7].fingerprint
    assert found[7].near_next == 1.0 and found[0].n_chars == 0
    assert multiset_hash.compare_with_edit(odd_rows).count() == odd_rows.count()
    assert multiset_hash.compare_with_edit(no_rows).count() == 0


def test_long_repetitive_texts_stay_alike():
    whole, part = (multiset_hash.fingerprint(b"word " * n) for n in (40_000, 26_667))
    assert multiset_hash.likeness(whole, part) == pytest.approx(0.923, abs=0.001)


def test_repeated_passages_survive_shifts(spark, odd_rows, no_rows):
    passage = make_text(77, 60)
    rows = spark.createDataFrame([(1, make_text(5, 90) + " " + passage + " " + make_text(6, 50)), (2, "x " + passage + " y"),
                                  (3, make_text(8, 200)), (4, None), (5, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in chunk_dedup.repeated_passages(rows).collect()}
    assert sorted(found) == [1, 2] and found[1].n_removable == 0 and found[2].copied_from == [1]
    assert 30 <= found[2].n_removable <= 62
    text = make_text(5, 5000).encode() + b"a" * 5000
    ends = chunk_dedup.chunk_ends(text)
    assert ends[-1] == len(text) and (np.diff(ends) > 0).all() and np.diff(ends).max() <= chunk_dedup.MOST_BYTES
    assert {r.doc_id for r in chunk_dedup.repeated_passages(odd_rows).collect()} == {6, 7, 8}
    assert chunk_dedup.repeated_passages(no_rows).count() == 0


def test_sources_hold_the_whole_passage(spark):
    """Smaller ids hold pieces of the passages, but only 20 and 21 hold them whole."""
    one, two = make_text(77, 60), make_text(78, 60)
    pieces = [" ".join(p.split()[k:k + 14]) for p in (one, two) for k in range(0, 60, 11)]
    rows = spark.createDataFrame([(k, f"{make_text(100 + k, 40)} {p} {make_text(200 + k, 40)}") for k, p in enumerate(pieces)]
                                 + [(20, one), (21, "x " + two), (30, f"{make_text(9, 50)} {one} {two} {make_text(10, 50)}")],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in chunk_dedup.repeated_passages(rows).collect()}
    assert sorted(found) == [20, 21, 30] and found[30].copied_from == [20, 21]
    assert found[20].n_removable == found[21].n_removable == 0 and not found[20].copied_from
    assert 90 <= found[30].n_removable <= found[30].n_repeated <= 122
