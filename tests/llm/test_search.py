"""Repeated passages and nearest neighbours against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stancewire.llm import neighbours, repeats
from stancewire.llm.storage import read_table
from tests.llm.rows import SCHEMA, documents, empty


@pytest.mark.parametrize("symbols", [1, 2, 3, 50])
def test_suffix_arrays(symbols):
    rng = random.Random(symbols)
    for _ in range(400):
        text = [rng.randrange(symbols) for _ in range(rng.randrange(40))]
        assert repeats.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def plain_removal(texts, length):
    texts = [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(gone)))
        yield len(text), spans, bytes(b for b, g in zip(text, gone) if not g)


@pytest.mark.parametrize("length", [40, 64, 400])
def test_repeats_match_plain_removal(spark, length):
    rng, texts = random.Random(length), [r.text for r in documents(spark).collect()]
    passages = [" ".join(rng.choice(["añejo", "bee", "c", "deed", "egg"]) for _ in range(300)) for _ in range(6)]
    for i in range(60):
        a, b = sorted(rng.sample(range(1200), 2))
        texts.append(str(i) * rng.randrange(9) + rng.choice(passages)[a:b] + rng.choice(["", "#%d " % i, rng.choice(passages)]))
    texts += ["ab" * 300, "q" * (length - 1), "r" * length, "s" * (length + 1)] + [passages[0][3:3 + length + x] for x in (-1, 0, 1)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)] + [(None, passages[1], None, None, None)], SCHEMA)
    expected = Counter((i if i < len(texts) else None, *row) for i, row in enumerate(plain_removal([*texts, passages[1]], length)))
    found = repeats.remove_repeats(docs, length).collect()
    assert Counter((r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in found) == expected


def test_long_texts_are_handled_in_slices(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SLICE", 100)
    rng = random.Random(4)
    passage = bytes(rng.randrange(97, 123) for _ in range(500))
    texts = [passage, b"x" * 33 + passage[20:450]]
    spots = [repeats.anchored_excerpts(t, 64) for t in texts]
    for own, text in zip(spots, texts):
        assert sum(size - 63 for _, _, _, size, _ in own) == len(text) - 63
    excerpts = [t[s:s + n] for own, t in zip(spots, texts) for _, _, s, n, _ in own]
    leads = np.array([x[4] for own in spots for x in own])
    found = repeats.repeated_windows(excerpts, leads, np.ones(len(leads), dtype=np.int64), 64)
    assert sum(map(len, found)) == 2 * (430 - 63)


def exact_neighbours(rows, k):
    ids, points = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=float)
    for i, v in rows:
        if i % 20 == 0:
            scores = (points * np.array(v)).sum(axis=1)
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            yield i, [(int(ids[j]), float(scores[j])) for j in order]


def test_neighbours_of_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(2)
    rows = [(i, (v := rng.standard_normal(6) * rng.choice([0.5, 1, 2])).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(200)]
    odd = [(1000, None), (1020, [0.0] * 6), (1040, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1060, [float("nan")] * 6), (1080, [1.0] * 5),
           (1100, [float("inf")] * 6), (1120, [])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, rank int")
    found = {}
    # every bucket is visited, so nothing may be missing
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=7, functions=3, width=8.0, probes=27).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    expected = dict(exact_neighbours(rows, 7))
    assert found.keys() == expected.keys()
    for i, near in expected.items():
        assert [found[i][r][0] for r in range(1, 8)] == [j for j, _ in near]
        assert [found[i][r][1] for r in range(1, 8)] == pytest.approx([s for _, s in near], rel=1e-12)


def test_missed_neighbours_are_replaced_by_the_next(spark, medium, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    table, found = read_table(spark, medium, "embeddings"), []
    for sample in (neighbours.SAMPLE_ROWS, 0):  # looking at some rows first must not change the result
        monkeypatch.setattr(neighbours, "SAMPLE_ROWS", sample)
        found.append(sorted(neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()))
    assert found[0] == found[1]
    assert Counter(r.query_id for r in found[0]) == {r.vec_id: 20 for r in table.where("vec_id % 20 = 0").collect()}


@pytest.mark.parametrize("spread", [0, 1, 3])
def test_recall_on_embeddings(spark, medium, monkeypatch, spread):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(6)
    rows = [(r.vec_id, (np.array(r.embedding, dtype=float) * np.exp(spread * rng.standard_normal())).tolist())
            for r in read_table(spark, medium, "embeddings").orderBy("vec_id").collect()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()}
    wanted = {(i, j) for i, near in exact_neighbours(rows, 20) for j, _ in near}
    assert len(found) == len(wanted) and len(found & wanted) >= 0.9 * len(wanted)


def test_queries_that_find_too_little_search_all_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 5)
    rng = np.random.default_rng(7)
    rows = [(i, rng.standard_normal(12).tolist()) for i in range(61)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for k in (20, 100):  # one narrow bucket holds hardly any row
        found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=k, tables=1, width=0.1, probes=1).collect()
        wanted = {(i, n, j) for i, near in exact_neighbours(rows, k) for n, (j, _) in enumerate(near, 1)}
        assert {(r.query_id, r.rank, r.vec_id) for r in found} == wanted


def test_empty_tables(spark):
    assert repeats.remove_repeats(empty(spark)).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert neighbours.nearest_neighbours(none, F.col("vec_id") % 20 == 0).count() == 0
