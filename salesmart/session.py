"""Where jobs keep their tables, taken from the Spark session's settings.

salesmart.warehouse.root   root URI of the bronze, silver and gold tables
                           (default: ``<spark.sql.warehouse.dir>/salesmart``)
salesmart.serving.url      JDBC URL of the serving store (default: a private
                           in-memory Derby database, fresh for each run; it lives
                           in the driver's JVM, so the default suits local mode
                           only and a cluster must name a real database)
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.serving import JdbcStore


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get("salesmart.warehouse.root", None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/salesmart"


def serving_store(spark: SparkSession) -> JdbcStore:
    url = spark.conf.get("salesmart.serving.url", None)
    if url:
        return JdbcStore(url)
    return JdbcStore(f"jdbc:derby:memory:salesmart-{uuid.uuid4().hex};create=true")


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the cluster's shared ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared ``spark.checkpoint.dir`` and read from there by later steps.

    Without the setting this is an error: going on would silently repeat all earlier work at every use.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        context.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
