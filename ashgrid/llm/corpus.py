"""Helpers shared by the corpus operators: row identity, stored intermediate tables, components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ashgrid.session import checkpoint_dir, new_output_dir


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def document_key() -> Column:
    """A 64-bit identity of a row: its ``doc_id`` and text together.

    Rows that repeat both are the same document; rows that share only the
    ``doc_id``, or have none, stay apart.
    """
    return F.xxhash64(F.col("doc_id").isNull(), F.col("doc_id"), text_of())


def packed(docs: DataFrame, *columns: Column) -> DataFrame:
    """The whole input row as one struct ``row`` beside derived columns.

    Derived names can then never clash with columns of the input.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Cuts the lineage at a table that every executor can read again after a loss.
    """
    spark = df.sparkSession
    path = f"{new_output_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Connected components of an undirected graph given as links ``(a, b)``.

    Returns ``(node, root)`` for every node with a link, ``root`` being the
    smallest node of its component.  Alternates two star contractions (every
    node hands its larger, then its smaller neighbours to the smallest node it
    knows), which ends in a number of rounds logarithmic in the size of the
    largest component.  Hubs are reduced by partial aggregation and joined back,
    never gathered.  An empty input gives an empty result.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    edges = edges.checkpoint()
    before = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = (small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
