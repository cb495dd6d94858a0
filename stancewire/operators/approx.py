"""Approximate distinct counts and quantiles for monitors that must stay cheap at any volume.

Distinct counts use mergeable HLL sketches (partial sketches per split, merged after the
shuffle), so no group is ever gathered; small sets are counted exactly by the sketch's
list mode. Quantiles use Spark's mergeable percentile digest, which returns actual values.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# log2 of the sketch's register count: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14

# Rank accuracy of the percentile digest: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-null values (as bigint)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("bigint")


def approx_quantiles(col: Column, quantiles, accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of approximate quantiles, each an actual value of ``col``."""
    return F.percentile_approx(col, list(quantiles), accuracy)
