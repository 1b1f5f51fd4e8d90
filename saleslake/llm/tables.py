"""Reading the corpus tables and cutting lineage with tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.session import new_run_dir


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Later steps then start from the files instead of recomputing ``df``, and a lost
    executor costs only its own tasks.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
