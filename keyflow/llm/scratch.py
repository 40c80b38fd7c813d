"""Intermediate tables that cut a plan's lineage.

A table is written to a fresh folder under the session's shared checkpoint
folder, so it outlives lost executors and is computed once, however often the
following steps read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyflow.session import run_folder


def written(df: DataFrame, step: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read again."""
    spark = df.sparkSession
    folder = run_folder(spark, step)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
