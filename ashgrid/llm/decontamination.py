"""Find passages of a benchmark inside documents, word substitutions included.

Spaced seeds: a mask fixes which words of a short span must agree and ignores
the others, so one changed word does not hide a passage.  Seeds of documents
and benchmark are joined by hash and every hit is verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrid.llm.corpus import document_key, text_of
from ashgrid.sources.tables import read_table

#: Word offsets that must agree.  Together the two masks hit every overlap of 13 words with
#: up to 2 substitutions, of 15 with up to 3 and of 20 with up to 4.
SEEDS = ((0, 1, 2, 3, 5), (0, 1, 4, 5, 6))
#: Words of an overlap that is verified (a shorter benchmark text counts whole), and the share that must agree.
OVERLAP_WORDS = 13
MIN_SHARE = 0.8
#: Benchmark seeds (16 bytes each) that may be copied to every executor; more are joined by a shuffle.
MAX_BROADCAST_SEEDS = 2_000_000


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits; an empty word may stand at either end."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def _seeds(texts: DataFrame, owner: str, masks) -> DataFrame:
    """One row per position and mask: (owner, start, hash); ``texts`` has (owner, words)."""
    span = min(max(m) for m in masks) + 1
    # No filter on the number of words: it would be pushed below the split and repeat it.
    at = texts.select(owner, "words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - span, F.lit(0)))).alias("start"))
    # A mask that reaches past the last word gives no seed.
    hashes = [F.when(F.get("words", F.col("start") + m[-1]).isNotNull(),
                     F.xxhash64(F.lit(i), *[F.get("words", F.col("start") + o) for o in m])) for i, m in enumerate(masks)]
    return at.select(owner, "start", F.explode(F.array(*hashes)).alias("hash")).where("hash is not null")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, masks=SEEDS, overlap: int = OVERLAP_WORDS,
                       share: float = MIN_SHARE, max_broadcast: int = MAX_BROADCAST_SEEDS) -> DataFrame:
    """Overlaps of documents ``(doc_id, text)`` with benchmark items ``(item_id, text)``.

    One row per document and item: ``key`` (the document's identity), ``doc_id``,
    ``item_id``, ``start`` (word of the document where the best overlap begins),
    ``n_words`` and ``n_equal`` of that overlap.  Words are runs of letters and
    digits in lower case.  An overlap is ``overlap`` aligned words, or the whole
    item if that is shorter, of which at least ``share`` agree.  Items shorter
    than a seed cannot be told from chance and never match; null and empty texts
    match nothing; repeated items or rows give no extra rows.
    """
    items = benchmark.select("item_id", F.array_remove(_words(text_of()), "").alias("words")).distinct()
    items = items.select(F.xxhash64("item_id", "words").alias("item_key"), "item_id", "words")
    wanted = _seeds(items, "item_key", masks).withColumnRenamed("start", "item_start")
    if wanted.count() <= max_broadcast:
        wanted = F.broadcast(wanted)
    texts = docs.select(document_key().alias("key"), _words(text_of()).alias("words"))
    hits = (_seeds(texts, "key", masks).join(wanted, "hash")
            .select("key", "item_key", (F.col("start") - F.col("item_start")).alias("shift")).distinct())

    pairs = (docs.select(document_key().alias("key"), "doc_id", text_of().alias("text")).join(hits, "key")
             .join(items.withColumnRenamed("words", "item_words"), "item_key"))
    # Words of document and item side by side from the first one that both have.
    size = F.size("item_words")
    equal = F.zip_with(F.slice(_words(F.col("text")), F.greatest("shift", F.lit(0)) + 1, size),
                       F.slice("item_words", F.greatest(-F.col("shift"), F.lit(0)) + 1, size),
                       lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"))
    pairs = pairs.select("key", "doc_id", "item_id", "shift", F.least(size, F.lit(overlap)).alias("n_words"), equal.alias("equal"))
    runs = F.transform(F.sequence(F.lit(0), F.size("equal") - F.col("n_words")), lambda s: F.struct(
        F.aggregate(F.slice("equal", s + 1, F.col("n_words")), F.lit(0), lambda a, b: a + b).alias("n_equal"),
        (-(F.greatest("shift", F.lit(0)) + s)).alias("before")))
    best = pairs.where(F.size("equal") >= F.col("n_words")).select(
        "key", "doc_id", "item_id", F.struct(F.array_max(runs).alias("run"), "n_words").alias("best"))
    return (best.where(F.col("best.run.n_equal") >= share * F.col("best.n_words"))
            .groupBy("key", "doc_id", "item_id").agg(F.max("best").alias("best"))
            .select("key", "doc_id", "item_id", (-F.col("best.run.before")).alias("start"), "best.n_words", "best.run.n_equal"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, with their columns as they are."""
    found = benchmark_overlaps(docs, benchmark).select(F.col("key").alias("found_key")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), document_key().alias("key"))
    return rows.join(found, F.col("key") == F.col("found_key"), "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the passages it holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return benchmark_overlaps(docs, read_table(spark, tables_dir, "benchmark")).drop("key")
