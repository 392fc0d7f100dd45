"""Near-duplicate documents by SimHash, with candidates pruned by the pigeonring principle.

A 64-bit fingerprint is read as a ring of four 16-bit segments.  If two
fingerprints differ in at most three bits, some segment starts a chain in which
the first segment is equal, the first two differ in at most one bit, the first
three in at most two and all four in at most three (each budget is the chain's
share of three, rounded down).  The first two links of the chain make the join
key; the third prunes before the full count of differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrid.llm.corpus import components, document_key, packed, stored, text_of
from ashgrid.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints of one key compared within one task; larger groups are split into blocks of this size.
BLOCK_ROWS = 8_192
_SHINGLES_AT_ONCE = 65_536
_FIRST_THREE = np.uint64((1 << 48) - 1)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of UTF-8 text.

    A-Z count as a-z, words end at ASCII white space, shingles are runs of
    ``shingle_words`` words joined by a blank (repeats count; a shorter text is
    one shingle) and hash by XXH64 with seed 42.  A bit is 1 if it is set in
    more than half of the hashes.  A text without words gives zero.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _SHINGLES_AT_ONCE):
        part = words[at:at + _SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(part) >= shingle_words else (part,)
        hashes = np.array([xxh64_intdigest(b" ".join(s), 42) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(key, doc_id, fingerprint)`` per document, the fingerprint as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_buffer().to_pybytes(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select(document_key().alias("key"), "doc_id", of(text_of()).alias("fingerprint"))


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rotated fingerprints stay within the budgets of the chain's last two links."""
    x = a ^ b
    return (np.bitwise_count(x & _FIRST_THREE) <= 2) & (np.bitwise_count(x) <= MAX_BITS)


def spanning_links(ring: np.ndarray, split: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that connect every near pair of ``ring``, at most one per element.

    With ``split``, only pairs between the elements before and from it count.
    """
    side = np.arange(len(ring)) < split
    todo, pairs = np.arange(len(ring)), []
    while len(todo):
        front, todo = todo[:1], todo[1:]
        while len(front) and len(todo):
            found = []
            for at in range(0, len(front), 256):
                part = front[at:at + 256]
                near = _near(ring[part][:, None], ring[todo][None, :])
                if split:
                    near &= side[part][:, None] != side[todo][None, :]
                hit = near.any(axis=0)
                pairs.append((part[near.argmax(axis=0)[hit]], todo[hit]))
                found.append(todo[hit])
                todo = todo[~hit]
            front = np.concatenate(found)
    if not pairs:
        return np.empty(0, int), np.empty(0, int)
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def _turned_back(ring: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Fingerprints from their rotations; the key's top bits say by how many segments they were turned."""
    by = (key >> 36).astype(np.uint64) * np.uint64(16)
    return ((ring << by) | (ring >> ((np.uint64(64) - by) % np.uint64(64)))).view(np.int64)


_FOUND = "a long, b long, key long, block int"


def _batch(a=(), b=(), key=None, block=None) -> pa.RecordBatch:
    n = len(a)
    return pa.RecordBatch.from_arrays(
        [pa.array(a, pa.int64()), pa.array(b, pa.int64()) if len(b) else pa.nulls(n, pa.int64()),
         pa.array(key, pa.int64()) if key is not None else pa.nulls(n, pa.int64()),
         pa.array(block, pa.int32()) if block is not None else pa.nulls(n, pa.int32())], ["a", "b", "key", "block"])


def _links_of_keys(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.RecordBatch]:
    """Links within equal keys of a sorted stream; keys of more than ``block_rows`` rows come out as numbered blocks."""
    key, ring, sent = np.empty(0, np.int64), np.empty(0, np.uint64), 0

    def blocks(upto: int) -> pa.RecordBatch:
        return _batch(ring[:upto].view(np.int64), key=key[:upto], block=np.full(upto, sent, np.int32))

    def close(key, ring):
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[starts, len(key)])
        two = starts[sizes == 2]
        two = two[_near(ring[two], ring[two + 1])]
        a, b = [two], [two + 1]
        for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
            i, j = spanning_links(ring[s:s + n])
            a.append(i + s)
            b.append(j + s)
        a, b = np.concatenate(a), np.concatenate(b)
        return _batch(_turned_back(ring[a], key[a]), _turned_back(ring[b], key[b]))

    for batch in batches:
        new = batch.column(0).to_numpy()
        if not len(new):
            continue
        key = np.concatenate([key, new])
        ring = np.concatenate([ring, batch.column(1).to_numpy().view(np.uint64)])
        if sent and key[0] != key[-1]:  # the end of a key that is split
            n = int(np.searchsorted(key, key[0], "right"))
            yield blocks(n)
            key, ring, sent = key[n:], ring[n:], 0
        if not sent:
            n = int(np.searchsorted(key, key[-1], "left"))
            if n:
                yield close(key[:n], ring[:n])
                key, ring = key[n:], ring[n:]
        while len(key) > block_rows:
            yield blocks(block_rows)
            key, ring, sent = key[block_rows:], ring[block_rows:], sent + 1
    if len(key):
        yield blocks(len(key)) if sent else close(key, ring)


def near_links(prints: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at three or fewer differing bits.

    ``prints`` has one column ``fingerprint`` without repeats.  Each goes out
    under 64 keys: the segment that starts the chain, and the next one with one
    bit masked.  Keys are sorted and compared as a stream, which returns a
    spanning set of links, never all pairs of a group.  A key with more than
    ``block_rows`` fingerprints is cut into blocks, and every pair of its blocks
    is compared in a task of its own.
    """
    turn = "((slot div 16) * 16)"
    ring = F.expr(f"shiftrightunsigned(fingerprint, {turn}) | shiftleft(fingerprint, 64 - {turn})")
    key = F.expr("shiftleft(cast(slot as bigint), 32) | (ring & 4294967295L & ~shiftleft(1L, 16 + slot % 16))")
    keys = (prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("slot"))
            .select("slot", ring.alias("ring")).select(key.alias("key"), "ring"))
    found = stored(keys.repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda it: _links_of_keys(it, block_rows), _FOUND), "simhash-links")
    links = found.where("block is null").select("a", "b")

    blocks = found.where("block is not null").select("key", "block", F.col("a").alias("ring"))
    n = blocks.groupBy("key").agg(F.max("block").alias("last"))
    pairs = blocks.join(n, "key").select("key", "block", "ring", F.explode(F.sequence(F.lit(0), "last")).alias("other"))
    pairs = pairs.select("key", "ring", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        block, key = table["block"].to_numpy(), table["key"].to_numpy()
        order = np.argsort(block, kind="stable")
        ring = table["ring"].to_numpy().view(np.uint64)[order]
        i, j = spanning_links(ring, int((block == block.min()).sum()) if block.min() != block.max() else 0)
        return pa.table({"a": _turned_back(ring[i], key[i]), "b": _turned_back(ring[j], key[j])})

    split = pairs.groupBy("key", "low", "high").applyInArrow(compare, "a long, b long")
    return links.unionByName(split).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every document with its fingerprint and the component of near duplicates it belongs to.

    Returns ``key, doc_id, fingerprint, component_id, first_key``: two documents
    link if their fingerprints differ in at most three bits, ``component_id`` is
    the smallest ``doc_id`` that links reach (null if none has one) and
    ``first_key`` the identity of that document.  Null and empty texts have
    fingerprint zero and link like any other; repeated rows stay repeated.
    """
    rows = stored(fingerprints(docs, shingle_words), "simhash-fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")).alias("first")
    groups = rows.groupBy("fingerprint").agg(first)
    roots = components(near_links(groups.select("fingerprint"), block_rows))
    rooted = groups.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("first"))
    member = rooted.select("fingerprint", "root").join(smallest, "root").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.key").alias("first_key"))
    return rows.join(member, "fingerprint").select("key", "doc_id", "fingerprint", "component_id", "first_key")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of every component, that with the smallest ``doc_id``, with all its columns."""
    keep = near_duplicates(docs, shingle_words).select(F.col("first_key").alias("kept_key")).distinct()
    rows = packed(docs, document_key().alias("key"))
    return rows.join(keep, F.col("key") == F.col("kept_key"), "left_semi").dropDuplicates(["key"]).select("row.*")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate component of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
