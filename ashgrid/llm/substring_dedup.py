"""Remove byte strings that another document holds already, found by suffix sorting.

Every window of ``length`` bytes is filed under the smallest hash of its short
grams, so equal windows meet under the same hash wherever they stand.  Hashes
seen in one document only cannot hold a repeat and stop there.  The others'
stretches of text go to parts of bounded size, each distinct stretch once, and
suffix sorting brings equal windows of a part together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrid.llm.arrays import COUNTS, dealt, gathered, map_array, save_array
from ashgrid.llm.corpus import document_key, packed, stored, text_of
from ashgrid.llm.induced_sort import suffix_array
from ashgrid.session import new_output_dir
from ashgrid.sources.tables import read_table

#: Bytes of a string that counts as repeated, and of the grams that file it.
LENGTH = 50
GRAM = 24
#: Bytes of text per part; one task sorts the repeated stretches of one part.
BYTES_PER_PART = 8_000_000
_BYTES_AT_ONCE = 2_000_000
_LAST_ID = 2**63 - 1


def _least_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The smallest gram hash of the window that starts at each byte; ``data`` has at least ``length`` bytes."""
    n = len(data) - GRAM + 1
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = np.zeros(n, np.uint64)
    for at in range(0, GRAM, 8):
        hashes += eight[at:at + n]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0x165667B19E3779F9)
    # A sliding minimum from the running minima of blocks, taken from both ends.
    grams, windows = length - GRAM + 1, len(data) - length + 1
    blocks = np.full(-(-n // grams) * grams, 2**64 - 1, np.uint64)
    blocks[:n] = hashes
    blocks = blocks.reshape(-1, grams)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:windows], ahead[grams - 1:grams - 1 + windows])
    # Minima crowd near zero; multiplying by an odd number spreads them over all parts and keeps them distinct.
    return least * np.uint64(0xD6E8FEB86659FD93)


def _stretches(batch: pa.RecordBatch, length: int) -> Iterator[tuple]:
    """Runs of windows filed under one hash: bytes, row of each run, its start in the row and in the bytes, windows, hash."""
    rows, size, held = [], 0, []
    texts = batch.column("text")
    for i in range(len(texts) + 1):
        if i == len(texts) or size >= _BYTES_AT_ONCE:
            if size >= length:
                data = b"".join(held)
                lengths = np.array([len(t) for t in held])
                starts = np.cumsum(lengths) - lengths
                least = _least_hashes(np.frombuffer(data, np.uint8), length)
                new = np.r_[True, least[1:] != least[:-1]]
                # No window reaches into the next text: its last length - 1 starts are left out.
                usable = np.maximum(lengths - length + 1, 0)
                inside = np.zeros(len(data) + 1, np.int64)
                np.add.at(inside, starts, (usable > 0).astype(int))
                np.add.at(inside, starts + usable, -(usable > 0).astype(int))
                inside = np.cumsum(inside)[:len(least)] > 0
                new[starts[(usable > 0)]] = True
                new &= inside
                at = np.flatnonzero(new)
                row = np.searchsorted(starts, at, "right") - 1
                stop = np.minimum(np.r_[at[1:], len(least)], (starts + usable)[row])
                yield data, np.array(rows)[row], at - starts[row], at, stop - at, least[at]
            rows, size, held = [], 0, []
        if i < len(texts):
            held.append(texts[i].as_buffer().to_pybytes())
            rows.append(i)
            size += len(held[-1])


def _distinct(keys: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of one row per key, with the key's smallest ``first`` and largest ``last``."""
    order = np.argsort(keys, kind="stable")
    if not len(order):
        return order, first, last
    starts = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
    return order[starts], np.minimum.reduceat(first[order], starts), np.maximum.reduceat(last[order], starts)


def _first_ids(stretches: list[bytes], ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per stretch, runs of windows with the smallest id that holds each: (stretch, from, to, id)."""
    sizes = np.array([len(s) for s in stretches])
    text = np.frombuffer(b"\x00".join(stretches) + b"\x00\x00", np.uint8).astype(np.int16) + 2
    ends = np.cumsum(sizes + 1) - 1
    text[ends], text[-1] = 1, 0
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes + 1)
    whole = np.zeros(len(text), bool)
    whole[:-1] = ends[owner] - np.arange(len(owner)) >= length
    order = suffix_array(text, 258)
    order = order[whole[order]]
    # Neighbours that share their first ``length`` bytes are the same string.
    equal, windows = np.zeros(len(order), bool), np.lib.stride_tricks.sliding_window_view(text, length)
    for at in range(1, len(order), 1 << 16):
        here = order[at:at + (1 << 16)]
        equal[at:at + len(here)] = (windows[here] == windows[order[at - 1:at - 1 + len(here)]]).all(axis=1)
    groups = np.flatnonzero(~equal)
    first = np.minimum.reduceat(ids[owner[order]], groups)
    found = np.empty(len(text), np.int64)
    found[order] = np.repeat(first, np.diff(np.r_[groups, len(order)]))
    at = np.flatnonzero(whole)
    begins = np.flatnonzero(np.r_[True, (owner[at][1:] != owner[at][:-1]) | (found[at][1:] != found[at][:-1])])
    start = at[begins]
    count = np.diff(np.r_[begins, len(at)])
    offset = start - (ends - sizes)[owner[start]]
    return owner[start], offset, offset + count, found[start]


def repeated_ranges(docs: DataFrame, length: int = LENGTH, bytes_per_part: int = BYTES_PER_PART) -> DataFrame:
    """Starts of strings that a document with a smaller id holds: ``(key, spans)`` with spans ``(start, stop)``.

    ``spans`` are ranges of first bytes; each start covers ``length`` bytes.  A null
    ``doc_id`` counts as larger than all others.
    """
    spark = docs.sparkSession
    texts = docs.select(document_key().alias("key"), F.coalesce("doc_id", F.lit(_LAST_ID)).cast("long").alias("id"), text_of().alias("text"))
    folder = new_output_dir(spark, "substrings")
    n = int((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // bytes_per_part) + 1
    bounds = np.array([min((i << 64) // n, 2**64 - 1) for i in range(n + 1)], np.uint64)

    def count(batches):
        for batch in batches:
            ids, seen = batch.column("id").to_numpy(), []
            for _, row, _, _, _, least in _stretches(batch, length):
                order = np.argsort(least, kind="stable")
                hashes, of = least[order], ids[row[order]]
                # Once per document; rows of one id that take turns count more often, which only keeps a hash in play.
                seen.append(hashes[np.r_[True, (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])]])
            if seen:
                yield dealt(*np.unique(np.concatenate(seen), return_counts=True), bounds)

    def keep(table):
        part, keys, counts = gathered(table)
        save_array(folder, f"shared-{part}", keys[counts > 1])
        return pa.table({"part": [part]})

    written = {r["part"] for r in texts.mapInArrow(count, COUNTS).groupBy("part").applyInArrow(keep, "part long").collect()}
    for p in set(range(n)) - written:
        save_array(folder, f"shared-{p}", np.empty(0, "<u8"))

    def shared_stretches(with_bytes):
        def find(batches):
            from xxhash import xxh64_intdigest

            for batch in batches:
                for data, row, start, at, windows, least in _stretches(batch, length):
                    order = np.argsort(least)
                    kept, part = np.zeros(len(least), bool), np.zeros(len(least), np.int32)
                    cuts = np.searchsorted(least[order], bounds)
                    for p in np.flatnonzero(np.diff(cuts)):
                        there, here = map_array(folder, f"shared-{p}", "<u8"), order[cuts[p]:cuts[p + 1]]
                        if len(there):
                            kept[here] = there[np.minimum(np.searchsorted(there, least[here]), len(there) - 1)] == least[here]
                        part[here] = p
                    kept = np.flatnonzero(kept)
                    pieces = [data[a:b] for a, b in zip(at[kept].tolist(), (at + windows + length - 1)[kept].tolist())]
                    hashes = pa.array(np.fromiter(map(xxh64_intdigest, pieces), np.uint64, len(pieces)).view(np.int64))
                    rows = batch.select(["key", "id"]).take(pa.array(row[kept]))
                    if with_bytes:  # each distinct stretch once, with the smallest and largest id that hold it
                        ids = rows.column("id").to_numpy()
                        one, at_least, at_most = _distinct(hashes.to_numpy(), ids, ids)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(part[kept][one]), hashes.take(pa.array(one)), pa.array(least[kept][one].view(np.int64)),
                             pa.array([pieces[i] for i in one.tolist()], pa.binary()), pa.array(at_least), pa.array(at_most)],
                            ["part", "hash", "least", "piece", "first", "last"])
                    else:
                        yield pa.RecordBatch.from_arrays([hashes, *rows.columns, pa.array(start[kept], pa.int64())], ["hash", "key", "id", "start"])
        return find

    def sort(table):
        one, at_least, at_most = _distinct(*(table[c].to_numpy() for c in ("hash", "first", "last")))
        table = table.take(pa.array(one))
        hashes, sizes = table["hash"].to_numpy(), pc.binary_length(table["piece"]).to_numpy()
        _, group, members = np.unique(table["least"].to_numpy(), return_inverse=True, return_counts=True)
        # Equal windows have equal least hashes: a stretch alone with its hash shares no window with another stretch.
        alone = members[group] == 1
        whole = np.flatnonzero(alone & (at_least < at_most))
        found = [(hashes[whole], np.zeros(len(whole), np.int64), sizes[whole].astype(np.int64) - length + 1, at_least[whole])]
        rest = np.flatnonzero(~alone)
        if len(rest):
            piece, start, stop, first = _first_ids(table["piece"].take(pa.array(rest)).to_pylist(), at_least[rest], length)
            found.append((hashes[rest[piece]], start, stop, first))
        return pa.table(dict(zip(("hash", "first_start", "first_stop", "first_id"), map(np.concatenate, zip(*found)))))

    stretches = texts.mapInArrow(shared_stretches(True), "part int, hash long, least long, piece binary, first long, last long")
    first = stored(stretches.groupBy("part").applyInArrow(sort, "hash long, first_start long, first_stop long, first_id long"), "substring-owners")
    places = texts.mapInArrow(shared_stretches(False), "hash long, key long, id long, start long")
    return (places.join(first, "hash").where("first_id < id").groupBy("key").agg(F.collect_set(F.struct(
        (F.col("start") + F.col("first_start")).alias("start"), (F.col("start") + F.col("first_stop")).alias("stop"))).alias("spans")))


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH, bytes_per_part: int = BYTES_PER_PART) -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` to every document.

    A byte goes if it lies in a string of ``length`` bytes that also starts in a
    document with a smaller ``doc_id``; overlaps count, strings are judged on the
    input and never reach over a document's end.  Null texts count as empty, texts
    shorter than ``length`` stay whole, and rows repeated with one id are no
    repeats of each other.
    """

    @F.arrow_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans):
            data, kept, at, removed, runs = text.as_buffer().to_pybytes(), [], 0, 0, 0
            for start, stop in sorted((s["start"], s["stop"] + length - 1) for s in found.as_py() or ()):
                if start > at or not runs:
                    kept.append(data[at:start])
                    runs, at = runs + 1, start
                if stop > at:
                    removed, at = removed + stop - at, stop
            out.append({"kept": b"".join(kept) + data[at:], "n_removed": removed, "n_spans": runs})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    rows = packed(docs, document_key().alias("key"), text_of().alias("text")).join(repeated_ranges(docs, length, bytes_per_part), "key", "left")
    return rows.select("row", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "spans").alias("cut")).select(
        *[F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_bytes", "kept", "n_removed", "n_spans")], "n_bytes", "cut.*")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 50-byte strings that earlier documents hold: sizes and digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
