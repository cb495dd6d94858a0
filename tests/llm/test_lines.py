"""Near-duplicate lines against all pairs of lines."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from stancewire.llm import lines
from tests.llm.rows import SCHEMA, documents, empty
from tests.llm.test_documents import components


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, text, edits):
    for _ in range(edits):
        i = rng.randrange(len(text) + 1)
        text = rng.choice([text[:i] + text[i + 1:], text[:i] + rng.choice("abé\0") + text[i:], text[:i] + "z" + text[i + 1:]])
    return text


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_bounded_distance_and_segments(edits):
    rng = random.Random(edits)
    for _ in range(4000):
        a = "".join(rng.choice("ab") for _ in range(rng.randrange(edits + 1, 16)))
        b = edited(rng, a, rng.randrange(edits + 3))
        near = distance(a, b) <= edits
        assert lines.within(a, b, edits) == near == lines.within(b, a, edits)
        short, longer = sorted((a, b), key=len)
        if near and len(short) > edits:
            own = {(len(short), i, short[s:s + n]) for i, (s, n) in enumerate(lines.segments(len(short), edits))}
            assert own & {(m, i, longer[s:s + n]) for m, i, s, n in lines.probes(len(longer), edits)}


def test_lines_of_a_frequent_segment_are_divided():
    rng = np.random.default_rng(1)
    keys, owners, asks = np.repeat([5, 9], [4000, 10]), rng.integers(-2**63, 2**63, 4010), rng.random(4010) < 0.5
    places, rows = lines.spread(keys, owners, asks, np.array([5]), np.array([8]))
    assert np.unique(places[keys[rows] == 5], return_counts=True)[1].max() < 700
    met = defaultdict(lambda: (set(), set()))
    for place, row in zip(places.tolist(), rows.tolist()):
        met[place][int(asks[row])].add(row)
    pairs = sum(len(stored) * len(seeking) for stored, seeking in met.values())
    together = {(a, b) for stored, seeking in met.values() for a in stored for b in seeking}
    assert pairs == len(together) == sum((asks[keys == k]).sum() * (~asks[keys == k]).sum() for k in (5, 9))


@pytest.mark.parametrize("block, most", [(3, 1_000_000), (2_000, 1_000_000), (3, 5)])
def test_line_classes_match_all_pairs(spark, monkeypatch, block, most):
    monkeypatch.setattr(lines, "PAIRS_AT_ONCE", 7)
    monkeypatch.setattr(lines, "BLOCK_ROWS", block)
    monkeypatch.setattr(lines, "MAX_FREQUENT", most)
    rng, texts = random.Random(8), [r.text for r in documents(spark).collect()][:20]
    for _ in range(30):
        start = "".join(rng.choice("abcd ") for _ in range(rng.randrange(8, 40)))
        texts.append("\n".join(edited(rng, start, rng.randrange(4)) for _ in range(rng.randrange(1, 5))))
    texts += ["Copyright 2019 by nobody at all"] * 4 + ["Copyright 2021 by nobody at all\n\nshort\nshorn", "Read more\nRead more.\nRead mode!"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)] + [(None, texts[-1], None, None, None)], SCHEMA)
    places = [(i, n, line) for i, t in enumerate([*texts, texts[-1]]) for n, line in enumerate((t or "").split("\n"))]
    different = sorted({line for _, _, line in places})
    near = [(a, b) for a in different for b in different if a < b and min(len(a), len(b)) >= 6
            and abs(len(a) - len(b)) < 3 and distance(a, b) <= (2 if min(len(a), len(b)) >= 12 else 1)]
    assert ("Read more", "Read more.") in near
    root, classes, links = components(different, near), defaultdict(set), defaultdict(int)
    for a, b in near:
        links[a] += 1
        links[b] += 1
    first = {}
    for i, n, line in places:
        first.setdefault(root[line], (i, n))
    found = {(r.doc_id if r.doc_id is not None else len(texts), r.line_no): r for r in lines.near_duplicate_lines(docs).collect()}
    assert len(found) == len(places)
    for i, n, line in places:
        row = found[i, n]
        classes[row.class_id].add(root[line])
        assert (row.links, row.kept) == (links[line], first[root[line]] == (i, n)), line
    assert all(len(x) == 1 for x in classes.values()) and len(classes) == len(set(root.values()))


def test_empty_table(spark):
    assert lines.near_duplicate_lines(empty(spark)).count() == 0
