"""Conversations, source mixes, archives and URL verdicts of small made-up tables."""

import gzip
import itertools

from pyarrow import fs
from pyspark.sql import functions as F

import corpus_pipeline
from feedpulse.llm import chat_format, components, source_mix, url_filter, warc_archive
from feedpulse.sources.sinks import fresh_target, stored


def test_snapshots_collapse(spark, monkeypatch):
    # Made-up chats: 1 and 2 begin 3, 4 equals 3, 5 differs in a role, 6 has nulls.
    chats = {1: ["a"], 2: ["a", "b"], 3: ["a", "b", "c"], 4: ["a", "b", "c"], 5: ["b", "b"], 6: [None, "z"]}
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", text, 0) for c, turns in chats.items() for t, text in enumerate(turns)]
    table = spark.createDataFrame(rows + rows[:2] + [(7, None, None, None, 0)], "conv_id long, turn int, role string, text string, place int")
    whole = {r.conv_id: r.text for r in chat_format.render_conversations(table).collect()}
    assert set(whole) == {3, 5, 6, 7}
    assert whole[3] == "<|user|>\na<|end|>\n<|assistant|>\nb<|end|>\n<|user|>\nc<|end|>\n"
    monkeypatch.setattr(chat_format, "BLOCK_TURNS", 2)
    parts = chat_format.render_conversations(table, part_turns=2).orderBy("conv_id", "part").collect()
    assert "".join(r.text for r in parts if r.conv_id == 3) == whole[3] and {r.conv_id for r in parts} == set(whole)


def test_lengths_fill_budget():
    for counts in itertools.product((0, 1, 3), repeat=3):
        lengths = [2, 5, 9]
        if not any(counts):
            continue
        total = sum(n * c for n, c in zip(lengths, counts))
        sums = {sum(n * k for n, k in zip(lengths, ks)) for ks in itertools.product(*(range(c + 1) for c in counts))}
        for room in range(total + 1):
            taken = source_mix.knapsack(lengths, list(counts), room)
            assert all(0 <= t <= c for t, c in zip(taken, counts))
            assert sum(n * t for n, t in zip(lengths, taken)) == max(s for s in sums if s <= room)


def test_mix_meets_targets(spark):
    rows = [(i, ("b", "a", None)[i % 3], 1 + i * i % 23) for i in range(300)] + [(900, "tiny", 3), (901, "tiny", 0)]
    mix = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    assert mix.where("taken > 2 * size").count() == 0 and mix.count() == len(rows)
    sources = spark.createDataFrame(rows, "doc_id long, source string, size long").select("doc_id", "source")
    totals = mix.join(sources, "doc_id").groupBy("source").agg(
        F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert [r for r in totals if abs(r.taken - r.target) > 1] == []
    assert round(sum(r.target for r in totals)) == round(1.5 * sum(r[2] for r in rows))
    assert sorted(mix.collect()) == sorted(mix.collect())


def test_mix_takes_repeated_and_unnamed_rows_once(spark):
    # Made-up documents: one row comes 20 times, and every third has no doc_id.
    rows = [(None if i % 3 == 0 else i, "ab"[i % 2], "w " * (1 + i % 7)) for i in range(60)] + [(7, "b", "w w w")] * 20
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mix = corpus_pipeline.mixed_sources(spark, table, "").collect()
    sizes = {s: sum(len(r[2].split()) for r in rows if r[1] == s) for s in "ab"}
    targets = source_mix.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    for r in targets:
        assert abs(sum(m.copies * len(m.text.split()) for m in mix if m.source == r.source) - r.target) <= 1
    assert len(mix) <= len(rows) and any(m.doc_id is None for m in mix)


def test_one_row_of_near_copies_stays(spark):
    # Made-up documents: equal rows, equal texts without a doc_id, and one doc_id with two texts.
    texts = [" ".join(f"{name}{k}" for k in range(30)) for name in "pqrs"]
    rows = [(5, texts[0])] * 4 + [(3, texts[0]), (None, texts[0])] + [(None, texts[1])] * 3 + [(8, texts[2]), (8, texts[3])]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.one_of_near_copies(spark, table, "").collect()
    assert sorted(kept, key=lambda r: r.text) == [(3, texts[0]), (None, texts[1]), (8, texts[2]), (8, texts[3])]


def test_stages_store_no_second_copy_of_the_texts(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(corpus_pipeline, "stored", lambda df, name: kept.append(df.schema.simpleString()) or stored(df, name))
    # Made-up documents: 4 to 7 have the texts of 0 to 3.
    rows = [(i, "ab"[i % 2], " ".join(f"{i % 4}w{k}" for k in range(20))) for i in range(8)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert {r.doc_id for r in corpus_pipeline.one_of_near_copies(spark, table, "").collect()} == {0, 1, 2, 3}
    assert {r.text for r in corpus_pipeline.mixed_sources(spark, table, "").collect()} == {r[2] for r in rows}
    assert [columns for columns in kept if "text" in columns] == []


def test_archives_round_trip(spark):
    pages = [(1, "http://b.org/x", "<p>é</p>"), (2, None, None), (3, "http://www.b.org/x", "<p>é</p>"), (4, "no url", ""), (5, "http://a.org/\n", "5")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc_archive.capture_index(warc_archive.write_archives(table, fresh_target(spark, "warc"), "2025-01-01T00:00:00Z")).collect()
    assert {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in index} == {
        1: (9, "revisit", 3), 2: (0, "revisit", 4), 3: (9, "response", None), 4: (0, "response", None), 5: (1, "response", None)}
    keys = [(r.url_key, r.captured, r.page_id) for r in index]
    assert keys == sorted(keys)
    last = next(r for r in index if r.page_id == 3)
    files, path = fs.FileSystem.from_uri(last.archive)
    with files.open_input_file(path) as file:
        file.seek(last.offset)
        assert "<p>é</p>".encode() in gzip.GzipFile(fileobj=file).read(600)


def test_loser_tree_merges_runs():
    runs = [[(k, 0, 0) for k in range(start, 40, step)] for start, step in ((0, 3), (1, 7), (5, 5), (50, 1), (2, 2))]
    for n in range(len(runs) + 1):
        assert list(warc_archive.merge_runs(runs[:n])) == sorted(itertools.chain(*runs[:n]))


def test_urls_are_judged(spark):
    urls = ["http://shop.example.org/es/a", "http://x.org/", "http://EXAMPLE.com/de/1?q", None, "nothing", "https://www.bad.net/a/#top",
            "http://bad.net/a?utm_source=z", "http://bad.net/b", "http://bad.net/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://bad.net/a",), ("http://bad.net/a",), (None,)], "url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed).collect()}
    assert got == {0: ("example.org/es/", "block"), 1: ("org/", "allow"), 2: ("com/de/", "block"), 3: (None, "allow"), 4: (None, "allow"),
                   5: (None, "block"), 6: (None, "block"), 7: (None, "allow"), 8: (None, "allow")}
    assert url_filter.judge_urls(pages, listed.limit(0)).where("listed").count() == 0


def test_components(spark):
    links = [(k, k + 1) for k in range(10, 30)] + [(5, 40), (41, 40), (7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{k: 10 for k in range(11, 31)}, 40: 5, 41: 5}


def test_mix_leans_to_no_length():
    lengths = list(range(100, 3100))
    taken = source_mix.fit_lengths(lengths, [1] * len(lengths), sum(lengths) // 2)
    words = sum(n * t for n, t in zip(lengths, taken, strict=True))
    assert words == sum(lengths) // 2 and max(taken) == 1
    assert abs(words / sum(taken) / (sum(lengths) / len(lengths)) - 1) < 0.05
