"""Ranked lexical search with a limited number of accumulators.

The documents are kept as postings of the words that the queries ask for, in ranges
of documents.  Every range takes the words of a query from the rarest on and opens no
new accumulator once the words that are left cannot lift a new document to the k-th
best; the open ones are followed to the end.  The ranges' best are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashgrid.llm.corpus import stored, text_of
from ashgrid.sources.tables import read_table

#: Bytes of query text answered in one pass over the documents; their words go to every worker.
QUERY_BYTES_AT_ONCE = 16_000_000
#: Share of the document length in the weight of a word, in hundredths.
LENGTH_SHARE = 90

_NO_TERM = bytes(c for c in range(128) if not chr(c).isalnum())
_BLANKED = bytes.maketrans(_NO_TERM, b" " * len(_NO_TERM))


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and any characters beyond ASCII, with A-Z in lower case."""
    return text.encode().translate(_BLANKED).lower().split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a word that ``holding`` of all ``documents`` with words hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def best_of_range(
    queries: dict[int, list[int]], weights: dict[int, int], postings: dict[int, tuple[np.ndarray, np.ndarray]], order: np.ndarray, k: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query the rows of its k best documents in the range, with their scores.

    ``postings`` holds per word the rows with it, ascending, and the word's part of their scores before weighting; rows
    of equal score rank by ``order``.
    """
    scores, is_open = np.zeros(len(order), np.int64), np.zeros(len(order), bool)
    for query, terms in queries.items():
        found = sorted((t for t in terms if t in postings and weights[t]), key=lambda t: (-weights[t], t))
        bounds = [weights[t] * int(postings[t][1].max()) for t in found]
        left, opened, closed = sum(bounds), [], False
        for t, bound in zip(found, bounds):
            rows, parts = postings[t]
            if not closed and sum(map(len, opened)) >= k:
                so_far = scores[np.concatenate(opened)]
                closed = left < np.partition(so_far, len(so_far) - k)[-k]
            if closed:
                there = is_open[rows]
                rows, parts = rows[there], parts[there]
            else:
                opened.append(rows[~is_open[rows]])
                is_open[rows] = True
            scores[rows] += weights[t] * parts
            left -= bound
        if opened:
            rows = np.concatenate(opened)
            best = scores[rows]
            if len(rows) > k:
                enough = best >= np.partition(best, len(best) - k)[-k]
                rows, best = rows[enough], best[enough]
            first = np.lexsort((order[rows], -best))[:k]
            first = first[best[first] > 0]
            yield query, rows[first], best[first]
            for rows in opened:
                scores[rows], is_open[rows] = 0, False


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents of every query: rows (query, rank, doc_id, score), ``query`` being its whole input row.

    Repeated rows among the documents are ranked one by one, repeated queries answered
    once.  Equal scores go by ascending ``doc_id``, missing ones last.  Documents
    without a common word are never returned, so null and empty texts have no answers.
    """
    asked = queries.distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES_AT_ONCE + 1
    asked = asked.select(F.struct("*").alias("query"), F.xxhash64(F.struct("*")).alias("query_key"), text_of().alias("text"))
    best = [_search(docs, asked.where(F.pmod("query_key", F.lit(blocks)) == b) if blocks > 1 else asked, k) for b in range(blocks)]
    out = best[0]
    for more in best[1:]:
        out = out.unionByName(more)
    return out


def _search(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    asked = stored(asked, "queries")
    words: dict[bytes, int] = {}
    wanted = {r["query_key"]: [words.setdefault(t, len(words)) for t in set(terms_of(r["text"]))] for r in asked.select("query_key", "text").toLocalIterator()}
    spark = docs.sparkSession
    numbers = spark.sparkContext.broadcast(words)

    @F.arrow_udf("struct<n: bigint, words: binary, times: binary>")
    def count(texts: pa.Array) -> pa.Array:
        known, rows = numbers.value, []
        for text in texts:
            terms = terms_of(text.as_py())
            seen = Counter(map(known.get, terms))
            seen.pop(None, None)
            rows.append((len(terms), np.fromiter(seen, "<i4", len(seen)).tobytes(), np.fromiter(seen.values(), "<i4", len(seen)).tobytes()))
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))], ["n", "words", "times"])

    keys = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    counted = stored(docs.select("doc_id", count(text_of()).alias("found")).select("doc_id", "found.*"), "postings")
    total = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(numbers.value), np.int64)
        for batch in batches:
            sums += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=len(sums))
        some = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(some), pa.array(sums[some])], ["word", "documents"])

    holding = counted.select("words").mapInArrow(held, "word bigint, documents bigint").groupBy("word").agg(F.sum("documents").alias("documents"))
    weights = {r["word"]: term_weight(total["documents"], r["documents"]) for r in holding.toLocalIterator()}
    shared = spark.sparkContext.broadcast((wanted, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = shared.value
        for batch in batches:
            doc_ids, lengths, held_words, times = batch.columns
            each = np.array([len(w) // 4 for w in held_words.to_pylist()], np.int64) if len(batch) else np.zeros(0, np.int64)
            row = np.repeat(np.arange(len(batch)), each)
            word, tf = (np.frombuffer(b"".join(c.to_pylist()), "<i4").astype(np.int64) for c in (held_words, times))
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths.to_numpy() * total["documents"] // max(total["terms"], 1)
            part = 1_000_000_000 * tf // (1000 * tf + 8 * length[row])
            by_word = np.argsort(word, kind="stable")
            starts = np.flatnonzero(np.r_[True, np.diff(word[by_word]) != 0]) if len(word) else np.zeros(0, int)
            postings = {int(word[i[0]]): (row[i], part[i]) for i in np.split(by_word, starts[1:]) if len(i)}
            order = np.empty(len(batch), np.int64)
            order[pc.array_sort_indices(doc_ids).to_numpy()] = np.arange(len(batch))
            found = list(best_of_range(queries, weight, postings, order, k))
            if found:
                yield pa.record_batch([pa.array(np.repeat([q for q, _, _ in found], [len(r) for _, r, _ in found])),
                                       doc_ids.take(pa.array(np.concatenate([r for _, r, _ in found]))),
                                       pa.array(np.concatenate([s for _, _, s in found]))], ["query_key", "doc_id", "score"])

    best = counted.select("doc_id", "n", "words", "times").mapInArrow(rank, f"query_key bigint, doc_id {keys}, score bigint")
    place = F.row_number().over(Window.partitionBy("query_key").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return best.withColumn("rank", place).where(F.col("rank") <= k).join(asked.select("query_key", "query"), "query_key").select("query", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best answer every benchmark item."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return search(docs.select("doc_id", "text"), items).select("query.item_id", "rank", "doc_id", "score")
