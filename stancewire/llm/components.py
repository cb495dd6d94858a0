"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stancewire.llm.storage import keep


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge: ``node``, ``component``.

    ``edges`` has two columns of any one ordered type, ``a`` and ``b``. Alternating star
    contractions point every node at ever smaller ones until each component is a star. Each
    round writes its edges to shared storage, and none gathers a node's neighbours in one
    place: a node's smallest neighbour is an aggregate that tasks combine before sending.
    Loops and nulls are ignored; no edges give no rows.
    """
    now = keep(edges.select("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .distinct(), "edges")
    before = None
    while True:
        # large star: larger neighbours of a node move to its smallest neighbour
        around = _both_ways(now)
        least = around.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
        large = (around.where("b > a").join(least, F.col("a") == F.col("node"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        # small star: a node and its smaller neighbours move to the smallest of them
        lowest = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), "m")
        moved = (large.join(lowest, F.col("a") == F.col("node"))
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a <> b").distinct())
        now = keep(moved, "edges")
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
