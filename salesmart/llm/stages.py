"""The stages that turn raw documents into a training mix.

Each takes the documents that the stage before it kept, with the columns doc_id, text, lang, source and
n_chars, and returns those it keeps with the same columns; the last adds what the mix takes.
Later stages tell documents apart by their ids, so the first gives a new id to those that have none or share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.decontamination import benchmark_overlaps
from salesmart.llm.ngram_join import similar_documents
from salesmart.llm.prefilter import split_by_keys
from salesmart.llm.quality_votes import judge_quality
from salesmart.llm.repeated_bytes import remove_repeats
from salesmart.llm.source_mix import mix_sources
from salesmart.llm.storage import saved

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def with_own_ids(docs: DataFrame) -> DataFrame:
    """The distinct documents, each with a doc_id of its own.

    An id that only one document has stays. Documents that share an id, or have none, get negative ids
    made from their content, the same in every run.
    """
    counts = docs.groupBy("doc_id").count()
    repeated = saved(counts.where("count > 1 or doc_id is null").select("doc_id"))
    if repeated.isEmpty():
        return docs
    several, single = split_by_keys(docs, repeated, "doc_id")
    shares = F.col("doc_id").isNull() | (F.count("*").over(Window.partitionBy("doc_id")) > 1)
    content = F.xxhash64(*docs.columns).bitwiseOR(F.lit(-(2**63)))
    renamed = several.distinct().withColumn("shares", shares).withColumn("doc_id", F.when(F.col("shares"), content).otherwise(F.col("doc_id")))
    return saved(renamed.select(*docs.columns)).unionByName(single)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep, each judged by its own text."""
    own = with_own_ids(docs.select(*COLUMNS))
    return own.join(judge_quality(own).where("kept").select("doc_id"), "doc_id", "semi").select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates: five-word shingles, 80 percent alike."""
    kept = similar_documents(docs, words=5, percent=80).where("doc_id = component_id").select("doc_id")
    return docs.select(*COLUMNS).join(kept, "doc_id", "semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the 100-byte strings that occur earlier; those with no text left go.

    A character that a cut divides is dropped, and n_chars counts what stays.
    """
    cut = remove_repeats(docs, length=100).where("n_bytes > n_removed").select("doc_id", F.col("kept").cast("string").alias("kept"))
    text = F.coalesce(F.try_validate_utf8("kept"), F.replace(F.make_valid_utf8("kept"), F.lit("\ufffd"), F.lit("")))
    return docs.select("doc_id", "lang", "source").join(cut, "doc_id").select("doc_id", text.alias("text"), "lang", "source").withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    leaks = benchmark_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct()
    return docs.select(*COLUMNS).join(leaks, "doc_id", "anti")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with size and taken in words."""
    taken = mix_sources(docs).where("taken > 0").select("doc_id", "size", "taken", "target")
    return docs.select(*COLUMNS).join(taken, "doc_id")
