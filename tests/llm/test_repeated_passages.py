"""Cutting passages that earlier documents hold, against a search through all strings."""

import random

import pytest

from feedpulse.llm import repeated_passages

SCHEMA = "doc_id long, text string, doc string, tag int"


def brute(rows, length):
    """doc_id, kept bytes and number of cut runs of each row, by looking at every string."""
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            if doc_id is not None:
                s = data[i:i + length]
                first[s] = min(first.get(s, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if doc_id is not None and first[data[i:i + length]] < doc_id:
                gone[i:i + length] = b"\1" * length
        out.append((doc_id, bytes(b for b, g in zip(data, gone, strict=True) if not g),
                    sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))))
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that share passages of all lengths around the threshold."""
    rng = random.Random(5)
    letters = "abcdefgh é漢"
    shared = ["".join(rng.choices(letters, k=rng.choice([20, 30, 48, 49, 50, 51, 75, 400]))) for _ in range(25)]
    out = [(i, "".join(rng.choice([rng.choice(shared), "".join(rng.choices(letters, k=rng.randrange(40)))])
                       for _ in range(rng.randrange(12)))) for i in range(120)]
    page = "".join(rng.choices(letters, k=300))
    out += [(200, None), (201, ""), (202, "a" * 500), (203, "a" * 120), (204, page), (205, page), (206, page[1:]), (50, page),
            (207, "x" * 49), (208, "x" * 49), (209, page[:150] + "!" + page[151:]), (None, page), (None, None),
            (210, "ab" * 90), (210, "ab" * 90), (210, "ba" * 40), (210, shared[-1] * 3), (-4, "b" * 60), (211, "b" * 60)]
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("length", [2, 7, 50])
def test_cut_repeated_passages(spark, rows, length, monkeypatch):
    monkeypatch.setattr(repeated_passages, "ANCHOR_GROUP_BYTES", 6000)
    monkeypatch.setattr(repeated_passages, "STRING_GROUP_BYTES", 3000)
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", 700)
    monkeypatch.setattr(repeated_passages, "TASK_STRINGS", 900)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    found = repeated_passages.cut_repeated_passages(docs, length)
    got = [(r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(brute(rows, length), key=repr)


def test_empty_table(spark):
    assert repeated_passages.cut_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
