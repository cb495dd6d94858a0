"""Tables with further columns, named like those that the operators use themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stancewire.llm import exact, language, mixing, simhash
from tests.llm.rows import documents

NAMES = ["mix_copy", "mix_source", "mix_rate", "mix_order", "own_id", "own_hash", "own_text_length", "keep_id", "row", "order",
         "copy", "found", "lang_found", "component_id", "fingerprint", "text_hash", "text_sha256"]
JOBS = {
    "exact copies": exact.drop_exact_duplicates,
    "near copies": simhash.drop_near_duplicates,
    "mixing": lambda docs: mixing.mix_sources(docs, number=None),
    "languages": lambda docs: language.identify_languages(docs, language.learn_profiles(docs)).drop("lang_pred", "lang_score"),
}


@pytest.mark.parametrize("job", JOBS)
def test_further_columns_stay_as_they_are(spark, job):
    docs = documents(spark)
    wide = docs.select("*", *[F.concat(F.lit(f"{name} "), F.xxhash64(*docs.columns)).alias(name) for name in NAMES])
    found = JOBS[job](wide)
    assert found.columns == wide.columns
    for row in found.collect():
        assert {row[name].split()[0] for name in NAMES} == set(NAMES) and len({row[name].split()[1] for name in NAMES}) == 1
    assert sorted(found.select(*docs.columns).collect(), key=str) == sorted(JOBS[job](docs).collect(), key=str)


def test_the_number_of_a_copy_replaces_a_column_of_its_name(spark):
    mixed = mixing.mix_sources(documents(spark).withColumn("mix_copy", F.lit("old")))
    assert mixed.columns.count("mix_copy") == 1 and {r.mix_copy for r in mixed.collect()} <= set(range(1, 99))
