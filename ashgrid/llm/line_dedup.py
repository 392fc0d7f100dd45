"""Remove repeated passages by overlapping windows of three lines, and repeated long lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrid.llm.corpus import document_key, packed, text_of
from ashgrid.sources.tables import read_table

#: Consecutive lines hashed together.
WINDOW_LINES = 3
#: A line of more words is a passage of its own, whatever stands around it.
LONG_LINE_WORDS = 50


def repeated_windows(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Windows of ``window`` lines, and long lines, that occurred before: ``(key, spans)``.

    A text of fewer lines is one window.  A window's first occurrence is the one
    with the smallest ``doc_id`` (a null one last), then the smallest position;
    every later one is listed by its start line and number of lines.  Windows of
    blank lines only are ignored.
    """
    lines = docs.select(document_key().alias("key"), F.col("doc_id").alias("id"), F.split(text_of(), "\n").alias("lines"))
    last = F.greatest(F.size("lines") - window, F.lit(0))
    at = lines.select("key", "id", "lines", last.alias("last"), F.explode(F.sequence(F.lit(0), F.size("lines") - 1)).alias("start"))
    # A text of fewer lines reads null past its end, which the hash and concat_ws skip.
    parts = [F.get("lines", F.col("start") + i) for i in range(window)]
    whole = (F.col("start") <= F.col("last")) & (F.length(F.trim(F.concat_ws("", *parts))) > 0)
    long = F.size(F.split(F.trim(parts[0]), r"\s+")) > LONG_LINE_WORDS
    found = F.array_compact(F.array(*[
        F.when(keep, F.struct(F.xxhash64(*of).alias("hash"), F.lit(n).alias("n_lines"))) for keep, of, n in ((whole, parts, window), (long, parts[:1], 1))]))
    windows = at.select("key", "id", "start", F.explode(found).alias("window")).select(
        "window.*", F.struct(F.col("id").isNull().alias("none"), "id", "key", "start").alias("at"))
    first = windows.groupBy("hash").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    return (windows.join(first.select("hash", "first"), "hash").where("at != first")
            .groupBy("at.key").agg(F.collect_set(F.struct("at.start", "n_lines")).alias("spans")))


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Documents without the lines covered by windows or long lines that occurred before.

    Adds ``n_lines`` and ``n_removed`` to the input columns and replaces
    ``text``.  Overlapping windows merge: a line goes once any repeated window
    covers it.  Texts of fewer than ``window`` lines go if they occurred before as
    a whole, a null text stays null, rows repeated with the same ``doc_id`` and text get the same
    result, and an empty table gives an empty one.
    """
    spans = repeated_windows(docs, window)
    rows = packed(docs, document_key().alias("key")).join(spans, "key", "left").select(
        "row", F.split(F.coalesce(F.col("row.text"), F.lit("")), "\n").alias("lines"), "spans")
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["n_lines"] - 1)))
    rows = rows.select("row", "lines", F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), covered).alias("kept"))
    text = F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n"))
    others = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    return rows.select(
        *others, text.alias("text"), F.size("lines").alias("n_lines"),
        F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("n_removed"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their repeated passages removed: lines, lines removed, text left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
