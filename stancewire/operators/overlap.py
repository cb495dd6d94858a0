"""How far groups share their members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

BLOCK = 100  # groups of one member that are paired with each other at a time


def shared_members(rows: DataFrame, group: str, member: str) -> DataFrame:
    """For every two groups with a common member: ``group_a``, ``group_b``, ``shared``, ``members_a``, ``members_b``.

    A member of very many groups has many pairs. Its groups are divided into blocks, and each
    pair of blocks is a join key of its own, so that several tasks share the work. Pairs are
    counted before they are shuffled. Rows with a null in either column do not count.
    """
    known = rows.select(F.col(group).alias("name"), F.col(member).alias("member")).dropna().distinct()
    blocks = known.groupBy("member").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = known.join(blocks, "member").withColumn("own", F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))

    def side(name: str, first: str | Column, second: str | Column) -> DataFrame:
        return placed.select("member", F.col("name").alias(name), first, second)

    own = F.col("own")
    pairs = side("group_a", own.alias("x"), every.alias("y")).join(
        side("group_b", every.alias("x"), own.alias("y")), ["member", "x", "y"]).where("group_a < group_b")
    shared = pairs.groupBy("group_a", "group_b").agg(F.count(F.lit(1)).alias("shared"))
    sizes = known.groupBy("name").agg(F.count(F.lit(1)).alias("members"))
    for end in ("a", "b"):
        shared = shared.join(sizes.select(F.col("name").alias(f"group_{end}"), F.col("members").alias(f"members_{end}")), f"group_{end}")
    return shared.select("group_a", "group_b", "shared", "members_a", "members_b")
