"""Intermediate results written to the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once to spark.checkpoint.dir and read from there by later steps.

    Executors may come and go between the steps. Without the setting Spark refuses with an error:
    a silent fallback would repeat the work of every earlier step.
    """
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written as a Parquet table of their own under spark.checkpoint.dir."""
    root = df.sparkSession.sparkContext.getCheckpointDir()
    if root is None:
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    path = f"{root}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
