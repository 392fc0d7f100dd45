"""Prefix trie of conversations: which beginnings they share and what sharing saves.

Equal conversations collapse into one weighted sequence with the list of its ends.
Sequences that begin no longer one are the leaves, and every node of the trie adds up
the weighted sequences that start with it.  A prefix is known by the combined hashes of
its turns, so the texts are read once and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ashgrid.llm.corpus import stored, text_of
from ashgrid.sources.tables import read_table

#: Turns of a conversation that one task puts in order; a longer one is dealt out in blocks.
TURNS_PER_BLOCK = 10_000
#: Range of conversation numbers whose ends are listed together.
ENDS_PER_BLOCK = 100_000
_KEY = ["depth", "key_a", "key_b"]


def running(rows: DataFrame, group: str, at: str, order: list[str | Column], values: dict[str, Column], xor: bool = False) -> DataFrame:
    """Add running sums of ``values`` along every group, or their running exclusive or.

    ``order`` refines the order by ``at``.  Blocks of ``at`` are summed up first, so that
    no task reads more of a long group than a block.
    """
    total, combined = (F.bit_xor, Column.bitwiseXOR) if xor else (F.sum, Column.__add__)
    rows = rows.withColumns({"block": F.coalesce(F.floor(F.col(at) / TURNS_PER_BLOCK), F.lit(-2**62)), **values})
    earlier = Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(group, "block").agg(*[total(v).alias(v) for v in values])
    blocks = blocks.select(group, "block", *[F.coalesce(total(v).over(earlier), F.lit(0)).alias(f"{v}_before") for v in values])
    inside = Window.partitionBy(group, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    both = rows.join(blocks, [group, "block"]).withColumns({v: combined(F.col(f"{v}_before"), total(v).over(inside)) for v in values})
    return both.drop("block", *[f"{v}_before" for v in values])


def turn_hashes(conversations: DataFrame) -> DataFrame:
    """Turns as (conv_id, pos, hash_a, hash_b, chars), numbered from 1 in the order of ``turn``, missing numbers first.

    Missing roles and texts count as empty; turns of equal number follow by role and
    text.  Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = text_of("role"), text_of("text")
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("hash_a"), F.xxhash64(F.lit("turn"), text, role).alias("hash_b"), F.length(text).alias("chars"),
        F.struct(role, F.substring(text, 1, 64), F.xxhash64(text)).alias("tie"))
    return running(turns, "conv_id", "turn", [F.asc_nulls_first("turn"), "tie"], {"pos": F.lit(1)}).drop("turn", "tie")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of all ``conversations`` (column ``conv_id``, also those without turns).

    ``turns`` holds (conv_id, pos, hash_a, hash_b, chars) with positions from 1 on.  Returns
    one row per node: its smallest member, depth, parent, counts of members, children
    and leaves below it, the characters that sharing saves, and a digest of the
    conversations that end there.  No conversations give no rows.
    """
    placed = {"key_a": F.xxhash64("pos", "hash_a"), "key_b": F.xxhash64("pos", "hash_b")}
    prefixes = running(turns, "conv_id", "pos", ["pos"], placed, xor=True).withColumnRenamed("pos", "depth")
    prefixes = stored(prefixes.select("conv_id", *_KEY, "chars"), "prefixes")
    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct(*_KEY), "depth").alias("last"))
    root = F.struct(F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast("bigint").alias("key_a"), F.lit(0).cast("bigint").alias("key_b"))
    ended = stored(conversations.select("conv_id").join(last, "conv_id", "left").select("conv_id", F.coalesce("last", root).alias("last")).select("conv_id", "last.*"), "ends")

    sequences = ended.groupBy(*_KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    kept = prefixes.join(sequences.select("conv_id"), "conv_id", "left_semi")
    kept = kept.unionByName(sequences.select("conv_id", root.alias("r"), F.lit(0).alias("chars")).select("conv_id", "r.*", "chars"))
    longer = kept.join(sequences.select("conv_id", F.col("depth").alias("end")), "conv_id").where("depth < end").select(*_KEY).distinct()
    leaves = sequences.join(longer, _KEY, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weighted = sequences.select("conv_id", "weight").join(leaves, "conv_id", "left")
    kept = stored(kept.join(weighted, "conv_id"), "weighted-prefixes")
    nodes = stored(kept.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.first("chars").alias("chars")), "nodes")

    # What a node saves is booked on its smallest member; each sequence adds up its own from the end on.
    saved = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("own"))
    below = running(kept.join(saved, ["conv_id", "depth"], "left").withColumn("up", -F.col("depth")), "conv_id", "up", ["up"],
                    {"saved_tokens": F.coalesce("own", F.lit(0))})
    below = below.groupBy(*_KEY).agg(F.sum("saved_tokens").alias("saved_tokens"))

    # A node's parent is the prefix one turn shorter of its smallest member.
    up = kept.select("conv_id", (F.col("depth") + 1).alias("depth"), F.struct(*_KEY).alias("parent"))
    linked = nodes.join(up, ["conv_id", "depth"], "left")
    children = linked.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children")).select("parent.*", "n_children")
    parents = nodes.select(F.struct(*_KEY).alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (linked.join(parents, "parent", "left").join(children, _KEY, "left").join(below, _KEY, "left").join(end_digests(ended), _KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))


def end_digests(ended: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending ``conv_id`` values of every key, read in blocks in order."""
    block = F.floor(F.col("conv_id") / ENDS_PER_BLOCK).alias("block")
    lists = ended.groupBy(*_KEY, block).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *now, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if now != key:
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = now, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ids.encode())
            yield _digests(done)
        if key:
            yield _digests([(*key, state.hexdigest())])

    in_order = lists.repartition(*_KEY).sortWithinPartitions(*_KEY, "block").select(*_KEY, "ids")
    return in_order.mapInArrow(digest, "depth bigint, key_a bigint, key_b bigint, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip((*_KEY, "ends_sha256"), r)) for r in rows],
                                      pa.schema([*((k, pa.int64()) for k in _KEY), ("ends_sha256", pa.string())]))


def with_shared_openings(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give every conversation the first turns of the first one of its hundred.

    Conversation c takes the first h turns of c - c % 100 and keeps its own behind its first
    h, where h is the CRC-32 of its number modulo 6.  Returns the turns and all conversations.
    """
    sizes = turns.groupBy("conv_id").agg(F.count("*").alias("size"))
    opening = F.col("conv_id") - F.col("conv_id") % 100
    taken = (F.crc32(F.col("conv_id").cast("string")) % 6).alias("taken")
    first = sizes.select(F.col("conv_id").alias("opening"), F.least("size", F.lit(5)).alias("there"))
    plans = stored(sizes.select("conv_id", opening.alias("opening"), taken).join(first, "opening", "left").select(
        "conv_id", "opening", "taken", F.least("taken", F.coalesce("there", F.lit(0))).alias("used")), "openings")
    own = turns.join(plans.select("conv_id", "taken", "used"), "conv_id").where("pos > taken").withColumn(
        "pos", F.col("pos") - F.col("taken") + F.col("used")).select(*turns.columns)
    opened = turns.where("pos <= 5 and conv_id % 100 = 0").withColumnRenamed("conv_id", "opening").join(
        plans, "opening").where("pos <= used").select(*turns.columns)
    return own.unionByName(opened), plans.select("conv_id")


def shared_openings_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefix trie of all conversations, rebuilt so that each hundred shares openings."""
    turns = stored(turn_hashes(read_table(spark, tables_dir, "conversations").select("conv_id", "turn", "role", "text")), "turns")
    return prefix_trie(*with_shared_openings(turns))
