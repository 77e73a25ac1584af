"""Every operator of this package as a job over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontamination import benchmark_overlaps
from salesmart.llm.html_text import main_text
from salesmart.llm.ngram_join import similar_documents
from salesmart.llm.phrases import mine_phrases
from salesmart.llm.pieces import decode_pieces, encode_pieces
from salesmart.llm.quality_classifier import score_quality
from salesmart.llm.quality_votes import judge_quality
from salesmart.llm.repeated_bytes import remove_repeats
from salesmart.llm.source_mix import mix_sources
from salesmart.llm.spellings import count_words, group_spellings
from salesmart.llm.token_counts import count_tokens
from salesmart.llm.toxicity import score_toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 85 percent."""
    return similar_documents(table(spark, folder, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the 100-byte strings that occur earlier in the corpus."""
    cut = remove_repeats(table(spark, folder, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return judge_quality(table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a context of 2048."""
    counts = count_tokens(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighing 5, 2 and 1 in turn, takes of every document."""
    return mix_sources(table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with the longest overlap for each item."""
    return benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def held_out() -> Column:
    """Rows whose labels only test a classifier."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the documents labelled good."""
    trusted = table(spark, folder, "labels").where((F.col("quality") == 1) & ~held_out())
    scores = score_quality(table(spark, folder, "documents"), trusted)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    scores = score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document as piece ids, and as the text that these give back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = decode_pieces(encode_pieces(table(spark, folder, "documents"), model), model)
    return texts.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_phrases(table(spark, folder, "documents"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents, some of them misspelled on purpose, with the usual form of each."""
    return group_spellings(count_words(table(spark, folder, "documents"), slips=97))
