"""The corpus pipeline, stage by stage. All texts are made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stancewire.llm import mixing, simhash
from tests.llm.rows import SCHEMA, empty

ENGLISH = "the people of the town were walking along the river when they heard that the old bridge had been closed again".split()
FRENCH = "les gens de la ville se promenaient le long de la rivière quand ils ont appris que le vieux pont était encore fermé".split()
GREEK = "οι κάτοικοι της πόλης περπατούσαν δίπλα στο ποτάμι όταν έμαθαν πως η παλιά γέφυρα έκλεισε"


def corpus(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(words, k=60)), lang, rng.choice(["web", "web", "web", "books", None]), 1)
            for i, (words, lang) in enumerate([(ENGLISH, "en"), (FRENCH, "fr")] * 30)]
    long = " ".join(rng.choices(ENGLISH, k=3000))
    rows += [(100, rows[8][1].replace(" ", " \n", 3), "en", "web", 1), (101, GREEK, None, "web", 1), (102, "12 !", "en", "web", 1),
             (103, None, None, None, None), (104, long, "en", "books", 1), (105, f"{long} closed", "en", "web", 1), rows[5]]
    return spark.createDataFrame(rows, SCHEMA), {r[0]: r for r in rows}


def ids(table):
    return sorted(r.doc_id for r in table.collect())


def test_each_stage_decides(spark):
    docs, rows = corpus(spark)
    known = corpus_pipeline.known_language(spark, docs, "")
    assert ids(known) == sorted([*range(60), 5, 100, 104, 105])
    single = corpus_pipeline.without_copies(spark, known, "")
    assert ids(single) == [*range(60), 104, 105]
    apart = (simhash.fingerprint(rows[104][1]) ^ simhash.fingerprint(rows[105][1])).bit_count()
    assert apart <= 4
    different = corpus_pipeline.without_near_copies(spark, single, "")
    assert 104 in ids(different) and 105 not in ids(different)
    mixed = corpus_pipeline.balanced_sources(spark, different, "")
    assert known.columns == single.columns == different.columns == mixed.columns == docs.columns
    assert all(tuple(r) == rows[r.doc_id] for r in mixed.collect())


def test_copies_follow_the_inverted_distribution(spark):
    docs, rows = corpus(spark)
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len(r.text or "")
    weights = {source: math.sqrt(size) for source, size in sizes.items()}
    rates = {source: weights[source] * sum(sizes.values()) / (size * sum(weights.values())) for source, size in sizes.items()}
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.xxhash64("text"), F.lit(17), F.lit(1)), 11) / F.lit(float(1 << 53))
    expected = Counter()
    for r in docs.select("doc_id", "source", chance.alias("chance")).collect():
        rate, n, below = rates[r.source], 0, 0.0
        assert rate <= mixing.STEP
        while (below := below + math.exp(-rate) * rate**n / math.factorial(n)) <= r.chance:
            n += 1
        expected[r.doc_id] += n
    assert Counter(r.doc_id for r in mixing.mix_sources(docs).collect()) == +expected


def test_groups_of_fingerprints_stay_small():
    for prints in (1, 10**5, 10**7, 10**9, 10**11):
        bits = simhash.prefix_length(prints, radius=2)
        sent = 1 + bits + bits * (bits - 1) // 2
        assert prints * sent / 2**bits <= simhash.GROUP_ROWS and 10 <= bits <= 40


@pytest.mark.parametrize("bits", [10, 33, 40])
def test_the_number_of_groups_does_not_change_the_links(spark, bits):
    rng = random.Random(bits)
    seeds = [rng.getrandbits(64) for _ in range(20)]
    prints = seeds + [seed ^ sum(1 << b for b in rng.sample(range(64), n)) for seed in seeds for n in (2, 4, 5)]
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint long")
    found = {frozenset((r.a % 2**64, r.b % 2**64)) for r in simhash.close_pairs(table, prefix_bits=bits).collect()}
    close = {frozenset((a, b)) for a in prints for b in prints if 0 < (a ^ b).bit_count() <= 4}
    assert found <= close and {x for pair in found for x in pair} == {x for pair in close for x in pair}


def test_empty_corpus(spark):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, empty(spark), "").isEmpty()
