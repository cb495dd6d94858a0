"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

MAX_SENT_SOURCES = 5_000  # rates of so many sources are sent to every task; more are joined
STEP = 8.0  # a larger mean is drawn as a sum of independent draws of at most this mean
TERMS = 64  # the chance of more than this many events at mean STEP is below 1e-35


def power_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target weights that grow with a source's characters to a power.

    1 leaves the shares as they are, 0 gives every source the same share.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size"))
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """How often a document of each source should occur on average: ``source``, ``rate``.

    Rates bring the sources' characters to the weights' shares and keep the corpus' total.
    A source without a weight gets rate 0; one without any text keeps its rows (rate 1).
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size"))
    targets = weights.groupBy(F.col("source").alias("target")).agg(F.sum("weight").alias("weight"))
    joined = sizes.join(targets, F.col("source").eqNullSafe(F.col("target")), "left")
    usable = F.when((F.col("size") > 0) & (F.col("weight") > 0), F.col("weight")).otherwise(0.0)
    totals = joined.agg(F.sum("size").alias("all_size"), F.sum(usable).alias("all_weight"))
    rate = usable * F.col("all_size") / (F.col("size") * F.col("all_weight"))
    return (joined.join(F.broadcast(totals))  # one row
            .select("source", F.when(F.col("size") == 0, 1.0).when(usable == 0, 0.0).otherwise(rate).alias("rate")))


def poisson_count(rate: Column, *seeds: Column) -> Column:
    """A Poisson number with mean ``rate``, the same for the same seeds.

    A hash of the seeds gives a uniform number, which the cumulative distribution inverts.
    Means above ``STEP`` are split into equal parts with a draw each, which keeps the
    distribution exact and the probabilities in range.
    """
    parts = F.greatest(F.ceil(rate / STEP), F.lit(1)).cast("int")
    mean = rate / parts
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("below"), F.lit(0).alias("n"))

    def draw(part: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(*seeds, part), 11) / F.lit(float(1 << 53))

        def step(state: Column, k: Column) -> Column:
            p = state["p"] * mean / k
            return F.struct(p.alias("p"), (state["below"] + p).alias("below"),
                            (state["n"] + (state["below"] <= uniform).cast("int")).alias("n"))

        return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), start, step, lambda state: state["n"])

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda n, part: n + draw(part))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = 17, number: str | None = "mix_copy") -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    ``weights`` has ``source`` and ``weight`` (default: ``power_weights``). Each document
    occurs a Poisson number of times whose mean is its source's repetition rate, and the
    result is shuffled over all partitions. All columns are kept. A row's copies are numbered
    from 1 in the column ``number``, which replaces one of that name; None leaves it out.

    The number depends on ``doc_id``, the text and the seed only, so a recomputed task draws
    the same; repeated rows therefore repeat alike. Null sources form one source, null texts
    count as empty, an empty table stays empty.
    """
    spark = docs.sparkSession
    rates = repetition_rates(docs, power_weights(docs) if weights is None else weights)
    few = rates.limit(MAX_SENT_SOURCES + 1).collect()
    if len(few) <= MAX_SENT_SOURCES:
        rates = F.broadcast(spark.createDataFrame(few, rates.schema))
    rates = rates.select(F.col("source").alias("mix_source"), F.col("rate").alias("mix_rate"))
    # rows travel in a struct, where their names clash with none of those used here
    rated = docs.select(F.struct("*").alias("row")).join(rates, F.col("row.source").eqNullSafe(F.col("mix_source")))
    text = F.xxhash64("row.text")
    count = poisson_count(F.col("mix_rate"), F.col("row.doc_id"), text, F.lit(seed))
    copies = F.explode(F.when(count > 0, F.sequence(F.lit(1), count))).alias("copy")
    order = F.xxhash64("row.doc_id", text, "copy", F.lit(seed + 1)).alias("order")
    mixed = rated.select("row", copies).select("row", "copy", order).repartition("order").sortWithinPartitions("order")
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c != number]
    return mixed.select(*columns, *([F.col("copy").alias(number)] if number else []))
