"""Corpus preparation from raw documents to tokens, one operator per stage.

Every stage is a function of ``(spark, docs, tables_dir)``.  Its result is
written as Parquet and read again as the documents of the next one, so a lost
executor never costs more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrid.llm import bpe, decontamination, line_dedup, quality, simhash
from ashgrid.llm.corpus import stored
from ashgrid.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose most similar labelled documents vote for them."""
    model = quality.fit(docs, read_table(spark, tables_dir, "labels"))
    return quality.scored(docs, model, "quality_votes").where(F.col("quality_votes") >= quality.ACCEPT).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without passages that came before; documents of which nothing is left go."""
    rows = line_dedup.drop_repeated_lines(docs)
    return rows.where((F.col("n_removed") == 0) | (F.trim("text") != "")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their token ids and the text that these decode to."""
    codec = bpe.codec_from()
    return bpe.decoded(bpe.encoded(docs, codec, "token_ids"), codec, "token_ids", "decoded_text").withColumn(
        "n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_passages),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the tokenized corpus."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
