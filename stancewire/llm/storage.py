"""Reading the corpus and keeping intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stancewire.session import scratch_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor reaches, so losing an executor
    costs a reread and not the work that led here. The schema is kept as it was.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
