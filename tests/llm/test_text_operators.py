"""Quality rules, languages, benchmarks, licences, token counts and near copies of small made-up texts."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.llm import decontamination, jaccard_join, language_id, license_scan, quality_rules, token_counts

WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "me", "lo") for b in ("na", "sil", "dor", "vex", "pim", "gar")]


def passage(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blank, short, repeated, long, near copies and chains of them."""
    base = passage(1, 120).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (10, 50, 90)]
    chain = [" ".join(passage(2, 200).split()[k:k + 100]) for k in range(0, 60, 6)]
    return [None, "", " \n\t ", "one", "one two three", "ONE two three", " ".join(base), " ".join(base), *near, *chain,
            passage(3, 5000), "same line here\n" * 40, "a b c d e f g h " * 9, "### $$$ word " * 30, passage(4, 19), "é" * 300]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n_words int").repartition(3)


def test_quality_measurements(docs, texts):
    for r in quality_rules.rule_ledger(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        again = {w for w in set(windows) if windows.count(w) > 1} if len(words) < 1000 else set()
        covered = {p for i, w in enumerate(windows) if w in again for p in range(i, i + 8)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert bool(r.failed_rules & quality_rules.rule_mask(["too_few_words"])) == (len(words) < 20)


def test_rule_ablations(docs):
    ledger = quality_rules.rule_ledger(docs)
    bits = [r.failed_rules for r in ledger.collect()]
    for r in quality_rules.rule_ablations(ledger).collect():
        own, mask = quality_rules.rule_mask([r.rule]), quality_rules.rule_mask(quality_rules.POLICIES[r.policy])
        assert r.n_failed == sum(b & own != 0 for b in bits)
        assert r.n_removed_by_it_alone == sum(b & mask == own for b in bits)


def test_filtered_ledger_keeps_columns(docs, texts):
    kept = quality_rules.with_ledger(docs).where(quality_rules.passes(("too_few_words",))).select("row.*")
    assert kept.columns == docs.columns
    assert kept.count() == sum(len((text or "").split()) >= 20 for text in texts)


def test_similar_groups(spark, docs, texts):
    sets = [set(jaccard_join.shingles(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}
    assert jaccard_join.similar_groups(docs.limit(0)).count() == 0


def test_sketches_differ_in_no_more_bits_than_sets():
    rng = np.random.default_rng(5)
    for n in (1, 20, 300, 4000):
        whole = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64))
        for kept in (0, n // 2, n - n // 10, n):
            a, b = (jaccard_join.sketch(s) for s in (whole, whole[:kept]))
            assert sum(int(x).bit_count() for x in (a ^ b).view(np.uint64)) <= len(whole) - kept


def test_large_group_of_near_copies(spark):
    """Made-up copies of one text with one to nine changed words, so that many fall just below the threshold."""
    rng = random.Random(8)
    base = passage(9, 150).split()
    texts = []
    for i in range(250):
        words = list(base)
        for place in rng.sample(range(150), rng.randint(1, 9)):
            words[place] = f"new{rng.randint(0, 40)}"
        texts.append(" ".join(words[:150 - i % 3]))
    sets = [set(jaccard_join.shingles(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard_join.similar_groups(docs).collect()} == dict(enumerate(group))
    assert 1 < len(set(group)) < len(texts)


def test_benchmark_hits(spark, docs, texts):
    items = [(1, " ".join((texts[6]).split()[20:40]).upper()), (2, "three"), (3, None), (4, "..."), (1, "two, three")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (decontamination.AUTOMATON_TEXT_BYTES, 60):
        found = {r.row.doc_id: r for r in decontamination.contamination(
            decontamination.benchmark_hits(docs, benchmark, automaton_text_bytes=size)).collect()}
        assert found[6].n_hit == 20 and found[6].n_items == 1 and found[6].contaminated
        hit = found[6].hits[0]
        assert texts[6][hit.start:hit.end].upper() == items[0][1]
        assert found[4].n_items == 2 and found[4].n_hit == 2 and not found[0].contaminated and found[3].n_hit == 0


def test_hit_covers_the_whole_of_a_long_window():
    # A made-up question of 13 different words, with two of them as answers of the same item.
    question = "a b c d e f g h i j k l m"
    automaton = decontamination.window_automaton([("1", "c"), ("1", question), ("1", "h")])
    n_words, hits = decontamination.scan_text(f"x y {question} z", automaton)
    assert n_words == 16 and [(h[0], h[1]) for h in hits] == [(2, 14)]


def test_languages_are_learned(spark):
    rng = random.Random(5)
    syllables = {"aa": ["the", "ing", "wh", "ough", "and"], "bb": ["eau", "que", "é", "oui", "les"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randint(5, 60))), lang)
            for i in range(300) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(table.where("doc_id < 200"))
    found = language_id.predict_languages(table.where("doc_id >= 200"), model).select("row.lang", "lang_pred", "score")
    assert found.where("lang = lang_pred").count() >= 97
    assert language_id.classify(model, [None, "", "12 !?"]) == [("und", 0.0)] * 3
    nothing = language_id.fit_language_model(table.limit(0))
    assert language_id.classify(nothing, ["text"]) == [("und", 0.0)]


def test_languages_are_learned_from_different_texts(spark, monkeypatch):
    # Made-up texts, each with 30 copies.
    rows = [(passage(seed, 20), lang) for seed in range(40) for lang in [("aa", "bb")[seed % 2]]] * 30
    monkeypatch.setattr(language_id, "train", lambda passages, labels: list(zip(passages, labels, strict=True)))
    sample = language_id.fit_language_model(spark.createDataFrame(rows, "text string, lang string"), per_language=15)
    assert len(sample) == len(set(sample)) == 30


def test_licences(spark):
    rows = [(1, "Some text.\nReleased under the MIT License."), (2, None), (3, "We discuss a license here."), (
        4, "Permission is hereby granted, free of charge, to any person obtaining a copy.\n\nThe above copyright notice "
           "and this permission notice shall be included.\n\nThe software is provided \"as is\", without warranty of any "
           "kind. All rights reserved.")]
    found = {r.doc_id: r.licences for r in license_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: [], 3: [], 4: ["MIT", "All rights reserved"]}


def test_token_counts_follow_edits():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = token_counts.load_encoding(file.read())

    def count(text):
        return len(encoding.encode_ordinary(text))
    rng = random.Random(6)
    for text in ("", "x" * 700, passage(7, 400), "It's  1 \n\n 2 " * 80):
        tree = token_counts.build_tree(text, count)
        for _ in range(60):
            start = rng.randint(0, len(text) + 3)
            new = rng.choice(["", " ", "word", " word", "'s", "\n ", "7"])
            text, tree, _ = token_counts.apply_edit(text, tree, start, start + rng.choice([0, 1, 9, 300]), new, count)
            assert tree.sums[1] == count(text) and sum(tree.chars) == len(text)


def test_wrapped_and_double_notices(spark):
    # Made-up notices, parted by single line breaks only.
    rows = [(1, "All rights\nreserved"), (2, "dedicated to the public\ndomain"),
            (3, "Released under the MIT License\nAll rights reserved"), (4, None)]
    found = {r.doc_id: r for r in license_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].licences for i in (1, 2, 3, 4)] == [
        ["All rights reserved"], ["CC0-1.0"], ["MIT", "All rights reserved"], []]
    assert found[3].sentences == ["mit_notice", "reserved"]
