"""Byte-level BPE over distinct words: every different word of a corpus is merged once.

The workers cut the texts into words and hand each new one to Spark, which drops
repeats and merges the bytes of the rest with higher-order functions and a literal
table of ranks.  The finished words go to the shared folder as sorted arrays, from
which the texts are put together.
"""

from __future__ import annotations

import base64
import json
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrid.llm.arrays import map_array, save_array
from ashgrid.llm.corpus import packed, stored, text_of
from ashgrid.session import new_output_dir
from ashgrid.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Contractions, then letters, digits or other signs with a blank before them, then white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct words that a task remembers, and that one part of the finished words holds.
WORDS_AT_ONCE = 1_000_000
#: Words that one task merges.
WORDS_PER_TASK = 100_000
#: Bytes of text that a worker handles together; a longer text is handled alone.
BYTES_AT_ONCE = 16_000_000
#: Bytes of a word merged together; longer words go through in steps of this size.
BYTES_PER_STEP = 256
_BUCKETS = 1 << 15
#: A blank between other white space or at the end: words on both sides depend on each other.
_OPEN_BLANK = r"[\s\pZ\x{85}\x0b\x1c-\x1f] ([\s\pZ\x{85}\x0b\x1c-\x1f]|$)"


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids, from a rank file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merge_pairs(ranks: dict[bytes, int]) -> Iterator[tuple[bytes, bytes, int]]:
    """All pairs of tokens that together are a token, in order of its rank."""
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        for i in range(1, len(token)):
            if token[:i] in ranks and token[i:] in ranks:
                yield token[:i], token[i:], rank


def reach(ranks: dict[bytes, int]) -> int:
    """Bytes behind a token after which no further text can change it.

    A pair merges unless something to its right takes its second half, or the end of
    that half, at a lower rank first.  Such chains only go down in rank, so one pass
    in rank order finds the longest.
    """
    taken: dict[bytes, int] = defaultdict(int)
    at_edge: dict[bytes, int] = defaultdict(int)
    most, waiting, current = 0, [], None
    for a, b, rank in merge_pairs(ranks):
        if rank != current:  # pairs of equal rank merge from left to right and don't disturb each other
            for left, whole, size, free in waiting:
                taken[left], at_edge[whole] = max(taken[left], size + free), max(at_edge[whole], free)
            waiting, current = [], rank
        free = max(taken[b], at_edge[b])
        waiting.append((a, a + b, len(b), free))
        most = max(most, len(b) + free)
    return most


def rank_table(ranks: dict[bytes, int]) -> Column:
    """Ranks of all pairs of ids as a literal: small maps, found by a hash of the pair."""
    buckets: list[dict[int, int]] = [{} for _ in range(_BUCKETS)]
    for a, b, rank in merge_pairs(ranks):
        buckets[(ranks[a] * 31 + ranks[b]) % _BUCKETS][ranks[a] << 32 | ranks[b]] = rank
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string, bigint>>").cast("array<map<bigint, bigint>>")


def _merged(ids: str) -> str:
    """SQL that merges the pair of lowest rank, leftmost first, until no pair is left."""
    after = "get(ids, i + 1)"
    rank = f"try_element_at(get(ranks, cast((x * 31 + {after}) % {_BUCKETS} as int)), shiftleft(x, 32) | {after})"
    best = f"array_min(transform(ids, (x, i) -> shiftleft({rank}, 32) | i))"
    return f"""aggregate(sequence(1, greatest(size({ids}) - 1, 1)), {ids}, (ids, step) ->
        transform(array({best}), best -> if(best is null, ids, transform(
            filter(ids, (x, i) -> i <> (best & 4294967295) + 1), (x, i) -> if(i = (best & 4294967295), shiftright(best, 32), x))))[0])"""


def merged_words(words: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``ids`` to words given by the ids of their single bytes (``symbols``).

    Words of more than ``BYTES_PER_STEP`` bytes are merged step by step: tokens are
    final once ``reach(ranks)`` bytes follow, and the bytes behind them are merged again.
    """
    ahead, n = reach(ranks), BYTES_PER_STEP
    sizes = np.zeros(max(ranks.values(), default=0) + 1, int)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    final = """aggregate(found, struct(0 as tokens, 0L as bytes, true as open), (done, id) ->
        if(done.open and done.bytes + sizes[id] <= size(held) - ahead, struct(done.tokens + 1 as tokens, done.bytes + sizes[id] as bytes, true as open),
           struct(done.tokens as tokens, done.bytes as bytes, false as open)))"""
    long = f"""aggregate(sequence(0, (size(symbols) - 1) div {n}), struct(cast(array() as array<bigint>) as ids, cast(array() as array<bigint>) as held), (s, step) ->
        transform(array(concat(s.held, slice(symbols, cast(step * {n} + 1 as int), {n}))), held ->
        transform(array({_merged("held")}), found ->
        transform(array(if(step = (size(symbols) - 1) div {n}, 0, {ahead})), ahead ->
        transform(array({final}), done -> struct(
            concat(s.ids, slice(found, 1, done.tokens)) as ids, slice(held, cast(done.bytes + 1 as int), size(held)) as held))[0])[0])[0])[0], s -> s.ids)"""
    tables = words.select("*", F.struct(rank_table(ranks).alias("ranks"), F.from_json(F.lit(json.dumps(sizes.tolist())), "array<bigint>").alias("sizes")).alias("tables"))
    merged = f"transform(array(tables.ranks), ranks -> if(size(symbols) <= {n}, {_merged('symbols')}, transform(array(tables.sizes), sizes -> {long})[0]))[0]"
    return tables.withColumn("ids", F.expr(merged)).drop("tables")


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in runs of about ``BYTES_AT_ONCE`` bytes."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + BYTES_AT_ONCE, "right")))
        yield texts[start:end]
        start = end


_find = regex.compile(SPLIT_PATTERN).findall


def words_of(stretch: str, blank: str = "") -> tuple[str, ...]:
    """Words of a stretch, with the blank before it; letters with at most one ASCII sign behind them need no pattern."""
    if stretch.isalpha():
        return (blank + stretch,)
    if stretch[:-1].isalpha() and stretch[-1] in ",.;:!?":
        return blank + stretch[:-1], stretch[-1]
    return tuple(_find(blank + stretch))


def split_texts(texts: pa.Array) -> tuple[list[tuple[str, ...]], np.ndarray, np.ndarray]:
    """Words of every different stretch between blanks, the stretches of all texts, and where each text ends.

    A blank belongs to the word behind it, so texts fall apart at blanks and only
    different stretches meet the pattern.  Texts with blanks inside longer white space
    are one stretch.
    """
    whole = pc.match_substring_regex(texts, _OPEN_BLANK)
    parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    ends = np.cumsum(counts)
    coded = parts.flatten().dictionary_encode()
    stretches, numbers = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    words = [words_of(s, " ") for s in stretches]
    first, back = np.unique(numbers[ends - counts], return_inverse=True)  # no blank stands before the first stretch
    numbers[ends - counts] = len(words) + back
    words += [words_of(stretches[i]) for i in first]
    alone = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
    numbers[ends[alone] - 1] = len(words) + np.arange(len(alone))
    words += [words_of(texts[int(i)].as_py()) for i in alone]
    return words, numbers, ends


def _keys(words: list[str]) -> np.ndarray:
    from xxhash import xxh3_128_digest

    return np.frombuffer(b"".join(map(xxh3_128_digest, words)), ">u8").reshape(-1, 2).astype("<u8")


@dataclass
class MergedWords:
    """The finished words in a shared folder, in parts by hash."""

    folder: str
    parts: int
    _open: dict = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"_open": {}}

    def _part(self, name: str, dtype: str) -> np.ndarray:
        if name not in self._open:
            self._open[name] = map_array(self.folder, name, dtype)
        return self._open[name]

    def find(self, words: list[str]) -> list[bytes]:
        """Packed ids of the words, each found by its 128-bit hash."""
        keys, out = _keys(words), [b""] * len(words)
        part = keys[:, 0] % np.uint64(self.parts)
        for p in np.unique(part).tolist():
            rows = np.flatnonzero(part == p)
            there, ends, ids = (self._part(f"{n}-{p}", t) for n, t in (("keys", "<u8"), ("ends", "<i8"), ("ids", "<i4")))
            there = there.reshape(-1, 2)
            at = np.searchsorted(there[:, 0], keys[rows, 0])
            while len(wrong := np.flatnonzero(there[at, 1] != keys[rows, 1])):
                at[wrong] += 1
            for row, start, end in zip(rows.tolist(), np.where(at, ends[at - 1], 0).tolist(), ends[at].tolist()):
                out[row] = ids[start:end].tobytes()
        return out


def merge_corpus(docs: DataFrame, ranks: dict[bytes, int]) -> MergedWords:
    """Merge every different word of all texts once and keep the results in the shared folder."""
    symbols = np.array([ranks[bytes([b])] for b in range(256)])

    def new_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[str] = set()
        for batch in batches:
            for texts in _slices(batch.column(0)):
                found = {w for words in split_texts(texts)[0] for w in words}
                if len(seen) > WORDS_AT_ONCE:
                    seen.clear()
                yield pa.record_batch([pa.array(found - seen, pa.string())], ["word"])
                seen |= found

    @F.arrow_udf("array<bigint>")
    def byte_ids(words: pa.Array) -> pa.Array:
        data = words.cast(pa.binary())
        ends = np.r_[0, np.cumsum(pc.binary_length(data).to_numpy(zero_copy_only=False))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(symbols[np.frombuffer(b"".join(data.to_pylist()), np.uint8)]))

    words = stored(docs.select(text_of()).mapInArrow(new_words, "word string").distinct(), "words")
    different = words.count()
    folder, parts = new_output_dir(docs.sparkSession, "merged-words"), different // WORDS_AT_ONCE + 1

    @F.arrow_udf("struct<part: int, key: binary>")
    def place(batch: pa.Array) -> pa.Array:
        keys = _keys(batch.to_pylist())
        return pa.StructArray.from_arrays([pa.array((keys[:, 0] % np.uint64(parts)).astype(np.int32)), pa.array([k.tobytes() for k in keys])], ["part", "key"])

    def save(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        keys = np.frombuffer(b"".join(table["key"].to_pylist()), "<u8").reshape(-1, 2)
        order = np.lexsort((keys[:, 1], keys[:, 0]))
        ids = table["ids"].combine_chunks().take(pa.array(order))
        save_array(folder, f"keys-{part}", keys[order].ravel())
        save_array(folder, f"ends-{part}", np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False)).astype("<i8"))
        save_array(folder, f"ids-{part}", ids.flatten().to_numpy(zero_copy_only=False).astype("<i4"))
        return pa.table({"part": pa.array([part], pa.int32())})

    merged = stored(merged_words(words.repartition(different // WORDS_PER_TASK + 1).select("word", byte_ids("word").alias("symbols")), ranks), "merged")
    merged.select(place("word").alias("at"), F.col("ids").cast("array<int>").alias("ids")).select("at.*", "ids").groupBy(
        "part").applyInArrow(save, "part int").count()
    return MergedWords(folder, parts)


def encoded(docs: DataFrame, ranks: dict[bytes, int], name: str = "ids") -> DataFrame:
    """Add ``name``: the ids of every whole text as an array.

    Null and empty texts have no ids; repeated rows, other columns and missing
    ``doc_id`` values pass through.  Strings of special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(merge_corpus(docs, ranks))

    @F.arrow_udf("array<int>")
    def encode(batch: pa.Array) -> pa.Array:
        data, sizes = [], [0]
        for texts in _slices(batch):
            words, stretches, ends = split_texts(texts)
            different = list({w for some in words for w in some})
            ids = dict(zip(different, shared.value.find(different)))
            packed_ids = [b"".join(map(ids.__getitem__, some)) for some in words]
            start = 0
            for end in ends.tolist():
                data.append(b"".join(map(packed_ids.__getitem__, stretches[start:end].tolist())))
                sizes.append(len(data[-1]) // 4)
                start = end
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.frombuffer(b"".join(data), "<i4")))

    return packed(docs, encode(text_of()).alias("ids")).select("row.*", F.col("ids").alias(name))


def decoded(ids: Column, ranks: dict[bytes, int]) -> Column:
    """Bytes of an array of ids: the binary pieces one after another (null: no bytes)."""
    pieces = dict(zip(ranks.values(), ranks))
    table = F.split(F.lit(",".join(pieces.get(i, b"").hex() for i in range(max(pieces, default=-1) + 1))), ",")
    return F.unhex(F.array_join(F.transform(F.coalesce(ids, F.array().cast("array<int>")), lambda i: F.get(table, i)), ""))


def byte_token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens and digests of ids and decoded bytes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return encoded(docs, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))
