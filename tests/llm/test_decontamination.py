"""Passages of test items in documents against a plain search."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from stancewire.llm import decontamination, queries
from stancewire.llm.storage import read_table
from tests.llm.rows import ODD, SCHEMA, documents, empty, prose

ITEMS = "item_id long, text string, n_words int, size int"


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, length):
    """Every window of every item, compared with every place of every document."""
    windows = {}
    for name, text in items:
        own = plain_words(text)
        for at in range(max(1, len(own) - length + 1) if own else 0):
            windows.setdefault(tuple(own[at:at + length]), set()).add("" if name is None else str(name))
    for name, text in docs:
        own, hit, held = plain_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                found = windows.get(tuple(own[at:at + size]))
                if found:
                    hit.update(range(at, at + size))
                    held |= found
        yield name, len(own), frozenset(hit), tuple(sorted(held))


@pytest.mark.parametrize("length, block", [(10, 8_000_000), (10, 400), (3, 8_000_000), (1, 900)])
def test_passages_match_a_plain_search(spark, monkeypatch, length, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 7)
    monkeypatch.setattr(decontamination, "TEXT_BYTES", 300)
    monkeypatch.setattr(decontamination, "TEXT_WORDS", 11)
    rng = random.Random(length)
    shared = [prose(rng, rng.randrange(1, 40), 9) for _ in range(12)] + ["a a a a a a a a a a a a", "Naïve, ßtraße; İstanbul 😀 x1"]
    items = [(i % 15, rng.choice(["", "Zz! "]) + s.upper().replace(" ", rng.choice([" ", "--", "\n"]))) for i, s in enumerate(shared * 2)]
    items += [(None, shared[3]), (None, "only here"), (40, None), (41, "?!"), (42, "one two")]
    docs = [(r.doc_id, r.text) for r in documents(spark).collect()]
    for i in range(60):
        own = rng.choice(shared).split()
        a, b = sorted((rng.randrange(len(own) + 1), rng.randrange(len(own) + 1)))
        docs.append((200 + i, " ".join([prose(rng, rng.randrange(9), 9), *own[a:b], prose(rng, rng.randrange(4), 9), rng.choice(shared)])))
    table = spark.createDataFrame([(i, t, None, "s", 1) for i, t in docs], SCHEMA).repartition(3)
    found = decontamination.find_test_passages(table, spark.createDataFrame([(*r, 1, 1) for r in items], ITEMS), length).collect()
    for r in found:
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))
    assert Counter((r.doc_id, r.n_words, frozenset(x for s in r.spans for x in range(s.start, s.end)), tuple(r["items"]))
                   for r in found) == Counter(plain_search(docs, items, length))


def test_very_long_text(spark):
    item = "the quick brown fox jumps over the lazy dog again today"
    docs = spark.createDataFrame([(1, "lorem ipsum " * 400_000 + item + " dolor" * 300_000, None, None, None), (2, "x" * 3_000_000, None, None, None)], SCHEMA)
    found = decontamination.find_test_passages(docs, spark.createDataFrame([(7, item, 1, 1)], ITEMS)).orderBy("doc_id").collect()
    assert [(r.n_words, [tuple(s) for s in r.spans], r["items"]) for r in found] == [(1_100_011, [(800_000, 800_011)], ["7"]), (1, [], [])]


def test_job_on_landed_documents(spark, small):
    docs, items = (read_table(spark, small, name).collect() for name in ("documents", "benchmark"))
    expected = [(name, n, len(hit), len(held), hashlib.sha256(",".join(held).encode()).hexdigest(), bool(hit))
                for name, n, hit, held in plain_search([(r.doc_id, r.text) for r in docs], [(r.item_id, r.text) for r in items], 10)]
    assert any(row[-1] for row in expected)
    found = queries.benchmark_passages(spark, small)
    assert found.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], ITEMS), spark.createDataFrame([(1, t, 1, 1) for t in ODD], ITEMS)
    assert decontamination.find_test_passages(empty(spark), some).count() == 0
    assert {tuple(r["items"]) for r in decontamination.find_test_passages(documents(spark), none).collect()} == {()}
