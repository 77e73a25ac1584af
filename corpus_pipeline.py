"""Raw documents to a training mix, in stages that are written and read again.

Each stage is a function of a session, the documents that the stage before it kept, and the folder of
the tables. Run it with run(), or stage by stage from a scheduler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import stages
from salesmart.llm.storage import stored

STAGES = [
    ("quality_rules", stages.keep_good_quality),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("repeated_passages", stages.cut_repeated_passages),
    ("benchmark_decontamination", stages.drop_benchmark_leaks),
    ("source_mix", stages.mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the documents table: its rows with the words that the mix takes of each."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
