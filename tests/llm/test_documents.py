"""Copies, fingerprints, packing, token files and source mixing against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stancewire.llm import exact, mixing, packing, simhash, token_files, tokens
from stancewire.llm.components import connected_components
from tests.llm.rows import documents, empty


def components(nodes, linked):
    """Brute force: node -> smallest reachable node."""
    root = {n: n for n in nodes}
    while True:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
        if not changed:
            return root


def test_exact_copies(spark):
    docs = documents(spark)
    groups = defaultdict(list)
    for row in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "")].append(row.doc_id)
    expected = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep, left = min(known, default=None), True
        for i in ids:
            expected.append((i, keep, len(ids), i == keep and left, hashlib.sha256(text.encode()).hexdigest()))
            left &= i != keep
    found = [tuple(r) for r in exact.exact_duplicates(docs).collect()]
    assert Counter(found) == Counter(expected)
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(e[0] for e in expected if e[3])


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_fingerprint_groups(spark):
    docs = documents(spark)
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    prints = sorted({p for _, p in rows})
    root = components(prints, [(a, b) for a in prints for b in prints if 0 < (a ^ b).bit_count() <= 4])
    smallest = {}
    for i, p in rows:
        if i is not None:
            smallest[root[p]] = min(i, smallest.get(root[p], i))
    expected = Counter((i, p, smallest[root[p]]) for i, p in rows)
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint & (2**64 - 1), r.component_id) for r in found) == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(smallest.values())


@pytest.mark.parametrize("limit", [50, 4_000_000])
def test_close_fingerprints_in_chains(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "MAX_VARIANTS", limit)
    rng, prints = random.Random(3), []
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 7)):
            prints.append(at)
            for b in rng.sample(range(64), rng.choice([1, 2, 3, 4, 4, 5, 6])):
                at ^= 1 << b
    signed = np.array(prints, dtype=np.uint64).view(np.int64)
    links = [(a, b) for a in prints for b in prints if 0 < (a ^ b).bit_count() <= 4]
    if limit < 1000:  # in one task, where halving shows
        origin = np.array(prints, dtype=np.uint64)
        pairs = simhash.colliding(origin[:6], origin[:6], np.full(6, 2), 64).tolist()
        links = [x for x in links if x[0] in prints[:6] and x[1] in prints[:6]]
    else:
        found = simhash.close_pairs(spark.createDataFrame([(int(x),) for x in signed], "fingerprint long"))
        pairs = [(a & (2**64 - 1), b & (2**64 - 1)) for a, b in found.collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in pairs)
    assert components(prints, pairs) == components(prints, links)


def test_components_of_random_graphs(spark):
    rng = random.Random(9)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(400 + i, 401 + i) for i in range(40)]
    edges += [(7, 7), (None, 3), (500, 501), (500, 502), (500, 503)]
    real = [e for e in edges if None not in e and e[0] != e[1]]
    root = components({x for e in real for x in e}, real)
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == root and len(found) == len(root)


@pytest.mark.parametrize("remembered", [3, 900_000])
def test_remembered_words_give_the_same_ids(monkeypatch, remembered):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED", remembered)
    encode = tokens.TextEncoder(tokens.tokenizer_content(tokens.default_tokenizer()))
    rng, made = random.Random(1), ["it's", "<|endoftext|>", "a<|endoftext|>b", "a\x00b", "K", "a \u0301b", "12½", "\x85a\x85b"]
    made += ["".join(rng.choice("ab Zé'ß0 9.,!<|>\u0301İσΣς½ªµ\n\t\u00a0\x1c_`~@#-\u200b") for _ in range(rng.randrange(12))) for _ in range(6000)]
    for text in made * 2:
        assert encode.encode(text).tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def plain_ids(docs, tokenizer):
    return [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in docs.collect()]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return path, Tokenizer.from_file(path)


def test_packing_puts_every_id_in_one_piece(spark, tokenizer):
    docs = documents(spark).repartition(3)
    rows = packing.pack_documents(docs, length=64, tokenizer=tokenizer[0]).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
    for number, pieces in sequences.items():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert sum(r.length for r in pieces) == 64 or number == max(sequences)
    documents_found, parts = Counter(), []
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        parts = parts + r.ids if r.start else r.ids
        assert len(r.ids) == r.length
        if len(parts) == r.doc_tokens:
            documents_found[r.doc_id, tuple(parts)] += 1
    assert documents_found == Counter((i, tuple(ids)) for i, ids in plain_ids(docs, tokenizer[1]))


def test_packing_gives_ids_as_bytes(spark, tokenizer):
    docs = documents(spark).repartition(3)
    arrays, binary = (packing.pack_documents(docs, 64, tokenizer[0], as_bytes).collect() for as_bytes in (False, True))
    assert [bytes(r.ids) for r in binary] == [np.array(r.ids, "<i4").tobytes() for r in arrays]
    assert [r[:3] + r[4:] for r in binary] == [r[:3] + r[4:] for r in arrays]


def test_token_files_read_back_in_order(spark, scratch, tokenizer):
    docs = documents(spark)
    token_files.write_token_files(docs, f"{scratch}/ids", tokenizer[0])
    rows = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows) == Counter((i, tuple(x)) for i, x in plain_ids(docs, tokenizer[1]))


def test_poisson_counts_follow_their_distribution(spark):
    n = 40_000
    for mean in (0.3, 2.5, 21.0):
        counts = Counter(r[0] for r in spark.range(n).select(mixing.poisson_count(F.lit(mean), F.col("id"))).collect())
        assert abs(sum(k * c for k, c in counts.items()) / n - mean) < 5 * math.sqrt(mean / n)
        for k in range(int(mean) + 3):
            p = math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            assert abs(counts[k] / n - p) < 5 * math.sqrt(p / n) + 1e-4


def test_mixing_reaches_the_weights(spark):
    rows = [(i, "x" * (20 + i % 9), "en", "big" if i % 10 else "small", 1) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    sizes = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(F.length("text"))).collect()}
    assert abs(sizes["small"] / (sizes["small"] + sizes["big"]) - 0.75) < 0.02
    assert mixed.columns == [*docs.columns, "mix_copy"]
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs.repartition(7), weights).collect())


def test_mixing_many_sources_joins_the_same_rates(spark, monkeypatch):
    docs = documents(spark)
    sent = mixing.mix_sources(docs).collect()
    monkeypatch.setattr(mixing, "MAX_SENT_SOURCES", 1)
    assert Counter(mixing.mix_sources(docs).collect()) == Counter(sent)


@pytest.mark.parametrize("job", [exact.exact_duplicates, exact.drop_exact_duplicates, simhash.near_duplicates,
                                 simhash.drop_near_duplicates, packing.pack_documents, mixing.mix_sources])
def test_empty_tables(spark, job):
    assert job(empty(spark)).count() == 0


def test_empty_token_files(spark, scratch):
    token_files.write_token_files(empty(spark), f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
