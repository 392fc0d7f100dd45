"""Document fingerprints from spot signatures.

Common words ("the", "de", "und") are evenly spread through running text and
rare in menus and boilerplate.  Each occurrence anchors a signature: the common
word and the two content words that follow it.  The set of signatures is the
document's fingerprint, and fingerprints are compared by Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ashgrid.llm.corpus import document_key, text_of
from ashgrid.sources.tables import read_table

#: Anchors: common words of English, French, German and Spanish.
ANCHORS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "with",
    "au", "aux", "dans", "de", "des", "du", "et", "la", "le", "les", "pour", "que", "un", "une",
    "auf", "das", "der", "die", "ein", "eine", "ist", "mit", "und", "von", "zu",
    "con", "del", "el", "en", "las", "los", "para", "por", "se", "y",
)
#: Rows of one task when neighbours in id order are looked up, and the most such tasks.
ROWS_PER_RANGE = 4_000
MAX_RANGES = 2_000


def with_signatures(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the sorted set of 32-bit signatures of the column ``text``.

    Words are runs of letters and digits in lower case.  A text in which no
    content word follows a common one (lists, code, a single word) anchors at every
    word instead, so that such texts still differ.  Texts without any word share
    one fingerprint.
    """
    words, anchors, content = f"{name}_words", f"{name}_anchors", f"{name}_content"
    kept = texts.columns
    split = texts.select("*", F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+").alias(words))
    parts = split.select(
        *kept, words,
        F.filter(F.transform(words, lambda w, i: F.when(w.isin(*ANCHORS), i)), lambda i: i.isNotNull()).alias(anchors),
        F.filter(words, lambda w: ~w.isin(*ANCHORS)).alias(content))
    # The j-th anchor stands at word i, so i - j content words come before it.
    spots = F.filter(F.transform(anchors, lambda i, j: F.when(
        F.get(content, i - j) != "", F.hash(F.get(words, i), F.get(content, i - j), F.get(content, i - j + 1)))),
        lambda s: s.isNotNull())
    every = F.transform(words, lambda w, i: F.hash(w, F.get(words, i + 1), F.get(words, i + 2)))
    found = parts.select(*kept, words, spots.alias(name))
    return found.select(*kept, F.array_sort(F.array_distinct(F.when(F.size(name) > 0, F.col(name)).otherwise(every))).alias(name))


def likeness(a: str, b: str) -> Column:
    """Jaccard similarity of two signature sets, neither of them empty."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def as_text(signatures: str) -> Column:
    """A fingerprint as text: eight hexadecimal digits per signature."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.lower(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF))), 8, "0")), "")


def with_next(docs: DataFrame, derive: Callable[[DataFrame], DataFrame], rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Pairs of neighbours by descending ``doc_id``: structs ``row`` and ``next``; the last row's next is the first.

    ``docs`` holds (doc_id, key) and more; null ids come last.  ``derive`` adds
    columns and runs once per document.  Rows are cut into ranges of ids at
    approximate quantiles, each range is one window, and the first row of every
    range (at most ``MAX_RANGES`` rows) is handed to the range before it.
    """
    n = min(docs.count() // rows_per_range + 1, MAX_RANGES)
    bounds = docs.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.2 / n) if n > 1 else []
    at = F.lit(0) if not bounds else F.size(F.filter(
        F.array(*[F.lit(int(b)) for b in sorted(set(bounds))]), lambda b: b < F.coalesce("doc_id", F.lit(-2**63))))
    first = docs.groupBy(at.alias("range")).agg(F.max(F.struct("doc_id", "key")).alias("first")).orderBy(F.desc("range")).collect()
    handed = [(r["range"], first[(i + 1) % len(first)]["first"]["key"]) for i, r in enumerate(first)]
    handed = F.broadcast(docs.sparkSession.createDataFrame(handed, "range int, first_key long"))
    heads = derive(docs.join(handed, F.col("key") == F.col("first_key")).dropDuplicates(["range"]))
    heads = heads.select("range", F.struct(*[c for c in heads.columns if c not in ("range", "first_key")]).alias("head"))
    rows = derive(docs)
    rows = rows.select("doc_id", "key", at.alias("range"), F.struct(*rows.columns).alias("row"))
    order = Window.partitionBy("range").orderBy(F.desc("doc_id"), F.desc("key"))
    return rows.withColumn("follow", F.lead("row").over(order)).join(heads, "range").select(
        "row", F.coalesce("follow", "head").alias("next"))


def edited_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every document's fingerprint survives an edit of its last third.

    The edit puts the beginning of the next document (by descending id) in place
    of the last third of the text.  Returns both fingerprints, the likeness of the
    document's to the edited text's and to the next document's.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", document_key().alias("key"), text_of().alias("text"))
    rows = with_next(docs, lambda d: with_signatures(d, "text", "prints")).select(
        "row.doc_id", "row.text", "row.prints", F.col("next.text").alias("next_text"), F.col("next.prints").alias("next_prints"))
    tail = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - tail), F.substring("next_text", F.lit(1), tail))
    rows = with_signatures(rows.select("doc_id", "prints", "next_prints", F.length("text").cast("long").alias("n_chars"),
                                       edited.alias("edited")), "edited", "edited_prints")
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text("prints").alias("fingerprint"), as_text("edited_prints").alias("edited_fingerprint"),
        likeness("prints", "edited_prints").alias("near_edited"), likeness("prints", "next_prints").alias("near_next"))
