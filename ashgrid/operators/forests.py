"""Forests of classification trees, grown level by level.

Rows that a task can hold are copied to several, each of which grows some of the trees.
More rows stay spread over the tasks of one barrier stage.  There every task keeps its own rows and counts them per open node, candidate split and class.
The tasks exchange only these counts and choose the same splits from them, so any
partitioning gives the same trees.  All trees of a batch grow together: a forest takes
as many exchanges as its batches have levels, not one per tree and level.

* forest            each tree draws its rows with replacement and tries every bin edge of
                    the covariates drawn for a node
* randomized_trees  each tree takes all rows and tries one random threshold per node and
                    covariate, between the smallest and largest value found there
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrid.operators import boosting
from ashgrid.operators.boosting import BINS, TreeModel, cut_points, hashed, over_tasks
from ashgrid.presets import ModelPreset

#: Levels of a tree whose preset names no depth.
MAX_DEPTH = 30
#: Rows that every task can hold, a byte per covariate, so that tasks grow trees without waiting for each other.
ROWS_COPIED = 2_000_000
#: Rows times trees that a task holds while a batch of trees grows.
ROWS_HELD = 2_000_000
#: Counts held and exchanged at once; wider levels are split into blocks of nodes.
COUNTS_HELD = 2_000_000
#: The same where no other task waits for them: as many as stay in a processor's cache.
COUNTS_HELD_ALONE = 100_000
#: Nodes with fewer rows are split by sorting them.
ROWS_SORTED = 50
_SHARE_UNIT = float(1 << 40)
FOREST_SCHEMA = "first int, feature binary, threshold binary, child binary, share binary, roots binary, gain binary"
_TYPES = {"feature": "<i2", "threshold": "<f4", "child": "<i8", "share": "<f8", "roots": "<i8", "gain": "<f8"}


@dataclass
class Forest(TreeModel):
    """All nodes of all trees as flat arrays.

    A leaf has feature -1.  Rows with a value below the threshold go to node ``child``,
    others to the one behind it.  ``share`` holds the class shares of every node, ``gain``
    the decrease of impurity by covariate in every tree.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    share: np.ndarray
    roots: np.ndarray
    gain: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Mean class shares of the leaves that a batch of rows reaches."""
        out, flat, width = np.zeros((len(features), self.share.shape[1])), np.ascontiguousarray(features).ravel(), features.shape[1]
        for root in self.roots:
            at, moving = np.full(len(features), root), np.arange(len(features))
            while len(moving):
                here = at[moving]
                feature = self.feature[here]
                inside = feature >= 0
                moving, here, feature = moving[inside], here[inside], feature[inside]
                at[moving] = self.child[here] + (flat[moving * width + feature] >= self.threshold[here])
            out += self.share[at]
        return out / len(self.roots)

    def swapped_predictions(self, features: np.ndarray, donors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As for any model, but a swapped value is followed only from the node where it takes another way.

        Shares are summed in whole numbers, so that a swap without effect changes nothing.
        """
        share, (n, repeats, width) = np.rint(self.share * _SHARE_UNIT).astype(np.int64), donors.shape
        own, changes = np.zeros((n, share.shape[1]), np.int64), np.zeros((n * repeats * width, share.shape[1]), np.int64)
        flat, given = np.ascontiguousarray(features).ravel(), np.ascontiguousarray(donors).ravel()
        by_covariate = np.ascontiguousarray(donors.transpose(0, 2, 1))
        for root in self.roots:
            at, row, gone = np.full(n, root), np.arange(n), np.zeros((n, width, repeats), bool)
            swaps, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            while len(row := row[self.feature[at[row]] >= 0]):
                here = at[row]
                j, threshold, child = self.feature[here].astype(np.int64), self.threshold[here], self.child[here]
                right = flat[row * width + j] >= threshold
                leaves = ((by_covariate[row, j] >= threshold[:, None]) != right[:, None]) & ~gone[row, j]
                gone[row, j] |= leaves
                i, r = np.nonzero(leaves)
                swaps.append((row[i] * repeats + r) * width + j[i])
                nodes.append(child[i] + ~right[i])
                at[row] = child + right
            swap, node = np.concatenate(swaps), np.concatenate(nodes)
            row, j, moving = swap // (repeats * width), swap % width, np.arange(len(swap))
            while len(moving := moving[self.feature[node[moving]] >= 0]):
                here = node[moving]
                by = self.feature[here]
                value = np.where(by == j[moving], given[swap[moving]], flat[row[moving] * width + by])
                node[moving] = self.child[here] + (value >= self.threshold[here])
            own += share[at]
            changes[swap] += share[node] - share[at[row]]
        return own.argmax(1), (own[:, None, None] + changes.reshape(n, repeats, width, -1)).argmax(3)

    def importances(self) -> list[float]:
        """Mean over the trees of every covariate's share in the decrease of impurity."""
        return mean_importances(self.gain)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the forest as a table of one row."""
        row = [getattr(self, f.name).astype(_TYPES[f.name]).tobytes() for f in fields(self)]
        spark.createDataFrame([(0, *row)], FOREST_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        return cls.of_batches(spark.read.parquet(path).collect())

    @classmethod
    def of_batches(cls, batches: list) -> Forest:
        """One forest from rows of ``FOREST_SCHEMA``, each a batch of trees."""
        parts, nodes = [], 0
        for batch in sorted(batches, key=lambda b: b["first"]):
            part = {name: np.frombuffer(batch[name], dtype) for name, dtype in _TYPES.items()}
            size = len(part["feature"])
            part["share"], part["gain"] = part["share"].reshape(size, -1), part["gain"].reshape(len(part["roots"]), -1)
            part["child"], part["roots"] = part["child"] + nodes, part["roots"] + nodes
            parts.append(part)
            nodes += size
        return cls(**{name: np.concatenate([p[name] for p in parts]) for name in _TYPES})


@lru_cache(maxsize=1)
def _read_forest(folder: str) -> Forest:
    files, path = FileSystem.from_uri(folder) if ":" in folder else (LocalFileSystem(), folder)
    return Forest.of_batches(parquet.read_table(path, filesystem=files).to_pylist())


@dataclass
class StoredForest(TreeModel):
    """A forest in a shared folder, read by the tasks that predict; its nodes never reach the driver."""

    folder: str

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _read_forest(self.folder).probabilities(features)

    def swapped_predictions(self, features: np.ndarray, donors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _read_forest(self.folder).swapped_predictions(features, donors)

    def importances(self) -> list[float]:
        return stored_importances(SparkSession.active().read.parquet(self.folder))


def stored_importances(trees: DataFrame) -> list[float]:
    """Importances from rows of ``FOREST_SCHEMA``."""
    gains = trees.select("first", "gain", F.length("roots").alias("size")).collect()
    return mean_importances(np.concatenate([np.frombuffer(b["gain"]).reshape(b["size"] // 8, -1) for b in sorted(gains)]))


def mean_importances(gain: np.ndarray) -> list[float]:
    """Mean over the trees of every covariate's share in a tree's decrease of impurity."""
    total = gain.sum(1, keepdims=True)
    mean = np.divide(gain, total, out=np.zeros_like(gain), where=total > 0).mean(0)
    return (mean / mean.sum() if mean.sum() else mean).tolist()


def copies_drawn(keys: np.ndarray, trees: np.ndarray, seed: int) -> np.ndarray:
    """How often every tree draws every row: Poisson numbers of mean 1 from a hash of row and tree."""
    upto = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(12)])
    return np.stack([np.searchsorted(upto, hashed(keys, seed + 7_919 * int(t)) / 2.0**64, "right") for t in trees])


def covariates_tried(preset: ModelPreset, width: int) -> int:
    """Covariates per split: all, or by the rule (sqrt, log2) or share that the preset names."""
    rule = preset.features_per_split
    named = {"all": width, "sqrt": math.sqrt(width), "auto": math.sqrt(width), "log2": math.log2(width)}
    return min(width, max(1, int(named[rule] if rule in named else float(rule) * width)))


def _over_classes(counts: np.ndarray) -> np.ndarray:
    """Sum over the first axis, which holds the classes."""
    return sum(counts[::2]) + sum(counts[1::2])


def _weighted_purity(counts: np.ndarray) -> np.ndarray:
    """Sum of squared class weights over their total: grows as nodes get purer.  Classes come first."""
    total = _over_classes(counts)
    return np.divide(_over_classes(counts * counts), total, out=np.zeros_like(total), where=total > 0)


def _purity_of_sides(left: np.ndarray, total: np.ndarray, weights: np.ndarray, least: int) -> np.ndarray:
    """Purity of both sides of every split together; -1 where a side has too few rows."""
    size, weighted = _over_classes(left), left * weights
    valid = (size >= least) & (_over_classes(total) - size >= least)
    return np.where(valid, _weighted_purity(weighted) + _weighted_purity(total * weights - weighted), -1)


@dataclass
class Level:
    """The open nodes of a level: their class counts and weights, and this task's rows in the nodes' order."""

    node: np.ndarray
    row: np.ndarray
    times: np.ndarray
    total: np.ndarray
    weights: np.ndarray


def _rows_of(level: Level, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
    """This task's rows in some nodes, how often each was drawn and its node's position in ``nodes``."""
    these = slice(*np.searchsorted(level.node, [nodes[0], nodes[-1] + 1]))
    number = np.full(nodes[-1] + 1 - nodes[0], -1)
    number[nodes - nodes[0]] = np.arange(len(nodes))
    here = number[level.node[these] - nodes[0]]
    inside = slice(None) if len(nodes) == len(number) else here >= 0
    return level.row[these][inside], level.times[these][inside], here[inside]


Splits = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _splits_at_random(level: Level, nodes: np.ndarray, candidates: np.ndarray, values: np.ndarray, labels: np.ndarray, least: int,
                      draw: np.random.Generator, combined: Callable[..., np.ndarray], in_order: bool) -> Splits:
    """Position among the candidates, threshold, class counts below it and purity (-1: none) of the best random split of every node."""
    (n, tries), classes = candidates.shape, level.total.shape[1]
    r, times, here = _rows_of(level, nodes)
    which, slot = candidates[here], here[:, None] * tries + np.arange(tries)
    x, ends = values[r[:, None], which], np.full((2, n, tries), np.inf)
    if len(here):
        begins = np.flatnonzero(np.r_[True, here[1:] != here[:-1]])
        ends[:, here[begins]] = np.minimum.reduceat(x, begins), np.minimum.reduceat(-x, begins)
    low, high = combined(ends, np.minimum) * np.array([1, -1])[:, None, None]
    cut = (low + draw.random((n, tries)) * (high - low)).astype("<f4")
    below = x < cut[here]
    cell = (labels[r][:, None] * (n * tries) + slot)[below]
    left = combined(np.bincount(cell, np.broadcast_to(times[:, None], below.shape)[below], n * tries * classes), np.add).reshape(classes, n, tries)
    purity = _purity_of_sides(left, level.total[nodes].T[:, :, None], level.weights[nodes].T[:, :, None], least)
    if in_order:
        purity[np.arange(tries) != (purity >= 0).argmax(1)[:, None]] = -1
    j, each = purity.argmax(1), np.arange(n)
    return j, cut[each, j], left[:, each, j].T, purity[each, j]


def _splits_by_bins(level: Level, nodes: np.ndarray, candidates: np.ndarray, bins: np.ndarray, labels: np.ndarray, least: int,
                    combined: Callable[..., np.ndarray], in_order: bool) -> Splits:
    """As ``_splits_at_random``, with the last bin on the left as threshold: counts every bin of every candidate."""
    (n, tries), classes, width = candidates.shape, level.total.shape[1], bins.shape[1]
    r, times, here = _rows_of(level, nodes)
    start, cell, flat = r * width, (labels[r] * n + here) * BINS, bins.ravel()
    left = np.stack([np.bincount(cell + flat[start + candidates[here, j]], times, classes * n * BINS) for j in range(tries)])
    left = combined(left, np.add).reshape(tries, classes, n, BINS).transpose(1, 2, 0, 3).cumsum(3)[..., :-1]
    purity = _purity_of_sides(left, level.total[nodes].T[:, :, None, None], level.weights[nodes].T[:, :, None, None], least)
    if in_order:
        purity[np.arange(tries) != (purity >= 0).any(2).argmax(1)[:, None]] = -1
    best, each = purity.reshape(n, -1).argmax(1), np.arange(n)
    j, place = np.divmod(best, BINS - 1)
    return j, place, left[:, each, j, place].T, purity[each, j, place]


def _splits_by_order(level: Level, nodes: np.ndarray, candidates: np.ndarray, bins: np.ndarray, labels: np.ndarray, least: int,
                     in_order: bool) -> Splits:
    """As ``_splits_by_bins`` for nodes of few rows, all in this task: sorts the rows by bin instead of counting bins that are mostly empty."""
    (n, tries), classes, width = candidates.shape, level.total.shape[1], bins.shape[1]
    r, times, here = _rows_of(level, nodes)
    # Node, candidate, bin, class and number of draws of every row, from the highest bits to the lowest.
    bits = max(1, (classes - 1).bit_length())
    low, start, flat = (labels[r] << 4) + times.astype(np.int64), r * width, bins.ravel()
    key = np.concatenate([(((here * tries + j) * BINS + flat[start + candidates[here, j]]) << (4 + bits)) + low for j in range(tries)])
    key.sort()
    drawn, label, cell = key & 15, (key >> 4) & ((1 << bits) - 1), key >> (4 + bits)
    ends = np.flatnonzero(np.append(cell[1:] != cell[:-1], True))
    slot, place = np.divmod(cell[ends], BINS)
    begins = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
    first = np.repeat(np.append(-1, ends[begins[1:] - 1]), np.diff(np.append(begins, len(slot))))
    left = np.empty((classes, len(ends)))
    for c in range(0, classes, 4):
        # Four classes are summed up in one number, 16 bits each; differences hold even where the sum runs over.
        these = drawn if classes <= 4 else np.where(label >> 2 == c >> 2, drawn, 0)
        upto = np.append(np.cumsum(these << ((label & 3) << 4)), 0)  # the last place stands for "before all rows"
        packed = upto[ends] - upto[first]
        for i in range(c, min(c + 4, classes)):
            left[i] = (packed >> (16 * (i - c))) & 0xFFFF
    node, j = np.divmod(slot, tries)
    purity = _purity_of_sides(left, level.total[nodes[node]].T, level.weights[nodes[node]].T, least)
    begins = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
    if in_order:
        found = np.minimum.reduceat(np.where(purity >= 0, j, tries), begins)
        purity[j != found[node]] = -1
    top = np.flatnonzero(purity == np.maximum.reduceat(purity, begins)[node])
    best = top[np.append(True, node[top[1:]] != node[top[:-1]])]
    return j[best], place[best], left[:, best].T, purity[best]


def grow(values: np.ndarray | None, bins: np.ndarray, edges: np.ndarray, labels: np.ndarray, keys: np.ndarray, weights: np.ndarray, trees: np.ndarray,
         preset: ModelPreset, seed: int, combined: Callable[..., np.ndarray] | None = None) -> dict[str, np.ndarray]:
    """Grow a batch of trees on this task's rows.

    Only random thresholds need the ``values``; others are bin edges.
    ``combined(array, function)`` merges an array over all tasks; without it, this task has all rows.  ``weights`` are the
    classes' row weights; with class weight "balanced_subsample" every tree balances the
    rows it drew.  Rows drawn twice count twice in the least numbers of rows.
    """
    classes, width, random = len(weights), bins.shape[1], preset.kind == "randomized_trees"
    tried, places = covariates_tried(preset, width), 1 if random else BINS
    alone, combined = combined is None, combined or (lambda array, function: array)
    drawn = np.ones((len(trees), len(labels)), np.int64) if random else copies_drawn(keys, trees, seed)
    node, row = np.nonzero(drawn)  # every drawn row with the number of its open node, in the nodes' order
    times = drawn[node, row].astype(float)
    total = combined(np.bincount(node * classes + labels[row], times, len(trees) * classes), np.add).reshape(-1, classes)
    weights = np.tile(weights, (len(trees), 1))
    if preset.class_weight == "balanced_subsample":
        present = np.maximum((total > 0).sum(1, keepdims=True), 1)
        weights = np.divide(total.sum(1, keepdims=True), present * total, out=np.zeros_like(total), where=total > 0)

    feature, threshold, child, counts = [np.full(len(trees), -1)], [np.zeros(len(trees), "<f4")], [np.zeros(len(trees), np.int64)], [total * weights]
    gains, tree, name, made = np.zeros((len(trees), width)), np.arange(len(trees)), np.arange(len(trees)), len(trees)
    draw = np.random.default_rng([seed, int(trees[0])])
    least_rows = max(1, preset.min_leaf)
    least = max(preset.min_split, 2 * least_rows)
    can_split = lambda totals: ((totals > 0).sum(1) > 1) & (totals.sum(1) >= least)
    splittable, first = can_split(total), 0
    for _ in range(MAX_DEPTH if preset.depth is None else preset.depth):
        # Only nodes that can still split stay open; rows of all others have arrived.
        renumbered = np.cumsum(splittable) - 1
        stay = splittable[node]
        node, row, times = renumbered[node[stay]], row[stay], times[stay]
        tree, name, total = tree[splittable], name[splittable], total[splittable]
        if not len(tree):
            break
        order = np.argsort(node)
        node, row, times = node[order], row[order], times[order]
        by, at, left, purity = np.full(len(tree), -1), np.zeros(len(tree), "<f4" if random else np.int64), np.zeros_like(total), np.full(len(tree), -1.0)
        level, small = Level(node, row, times, total, weights[tree]), (total.sum(1) < ROWS_SORTED) & (alone and not random)
        for tries in (tried, width) if tried < width else (width,):
            # A node that cannot be split by the covariates drawn for it takes the next one that can.
            todo, in_order = np.flatnonzero(by < 0), tries > tried
            for start in range(0, len(todo), block := max(1, COUNTS_HELD // (tries * places * classes))):
                drawn_for = todo[start:start + block]
                candidates = draw.random((len(drawn_for), width)).argsort(1)[:, :tries]
                few, many = np.flatnonzero(small[drawn_for]), np.flatnonzero(~small[drawn_for])
                step = max(1, COUNTS_HELD_ALONE // (tries * places * classes)) if alone and not random else len(drawn_for)
                parts = [(many[i:i + step], False) for i in range(0, len(many), step)] + [(few, True)] * bool(len(few))
                for part, sort in parts:
                    nodes, tried_here = drawn_for[part], candidates[part]
                    if random:
                        j, *best = _splits_at_random(level, nodes, tried_here, values, labels, least_rows, draw, combined, in_order)
                    elif sort:
                        j, *best = _splits_by_order(level, nodes, tried_here, bins, labels, least_rows, in_order)
                    else:
                        j, *best = _splits_by_bins(level, nodes, tried_here, bins, labels, least_rows, combined, in_order)
                    at[nodes], left[nodes], purity[nodes] = best
                    by[nodes] = np.where(best[-1] >= 0, tried_here[np.arange(len(nodes)), j], -1)
        gain = np.maximum(purity - _weighted_purity((total * level.weights).T), 0)
        np.add.at(gains, (tree[by >= 0], by[by >= 0]), gain[by >= 0])
        goes_right = values[row, by[node]] >= at[node] if random else bins.ravel()[row * width + by[node]] > at[node]
        at = at if random else edges[by, at]
        split = by >= 0
        pair = np.cumsum(split) - 1
        for known, new in ((feature, by), (threshold, at), (child, made + 2 * pair)):
            known[-1][name[split] - first] = new[split]
        # Children stand in pairs, left before right.
        sides = np.stack([left[split], total[split] - left[split]], 1).reshape(-1, classes)
        stay = split[node]
        node, row, times = 2 * pair[node[stay]] + goes_right[stay], row[stay], times[stay]
        tree, total, first = np.repeat(tree[split], 2), sides, made
        name, made = made + np.arange(len(tree)), made + len(tree)
        feature.append(np.full(len(tree), -1))
        threshold.append(np.zeros(len(tree), "<f4"))
        child.append(np.zeros(len(tree), np.int64))
        counts.append(total * weights[tree])
        splittable = can_split(total)
    counts = np.concatenate(counts)
    return {"feature": np.concatenate(feature), "threshold": np.concatenate(threshold), "child": np.concatenate(child),
            "share": counts / np.maximum(counts.sum(1, keepdims=True), 1e-300), "roots": np.arange(len(trees)), "gain": gains}


def grown_trees(train: DataFrame, preset: ModelPreset, class_weights: list[float], n_rows: int, n_features: int, seed: int) -> DataFrame:
    """Batches of trees as rows of ``FOREST_SCHEMA``, from ``n_rows`` rows with ``features`` (array<float>) and ``label_code``.

    Up to ``ROWS_COPIED`` rows, as bin numbers, are copied to several tasks, which grow different batches of trees.
    More rows are spread over the tasks of a barrier stage, which needs all its tasks
    running at once, so their number never exceeds the session's default parallelism.
    """
    key = F.xxhash64("id") if "id" in train.columns else F.xxhash64("features", "label_code")
    rows = train.select(F.col("label_code").cast("int").alias("label"), "features", key.alias("key"))
    cuts = cut_points(rows, n_features)
    edges = np.zeros((n_features, BINS), "<f4")
    for i, c in enumerate(cuts):
        edges[i, :len(c)] = c
    slots = train.sparkSession.sparkContext.defaultParallelism
    tasks = 1 if n_rows <= ROWS_COPIED else max(1, min(math.ceil(n_rows / boosting.ROWS_PER_TASK), slots))
    at_once = max(1, min(preset.trees, ROWS_HELD // max(1, n_rows // tasks)))
    batches_of_trees = range(0, preset.trees, at_once)
    copies = max(1, min(slots, len(batches_of_trees))) if tasks == 1 else 1
    random = preset.kind == "randomized_trees"

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), n_features).astype("<f4")
            bins = values if random else np.stack([np.searchsorted(c, values[:, i], "right") for i, c in enumerate(cuts)], 1).astype(np.uint8)
            yield pa.record_batch([batch.column(0), pa.array([row.tobytes() for row in bins], pa.binary()), batch.column(2)], ["label", "cells", "key"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, cells, keys = [np.zeros(0, np.int64)], [b""], [np.zeros(0, np.uint64)]
        for batch in batches:
            labels.append(batch.column(0).to_numpy().astype(np.int64))
            cells.append(b"".join(batch.column(1).to_pylist()))
            keys.append(batch.column(2).to_numpy().view(np.uint64))
        x = np.frombuffer(b"".join(cells), "<f4" if random else np.uint8).reshape(-1, n_features)
        label, key, values = np.concatenate(labels), np.concatenate(keys), x if random else None
        part = TaskContext.get().partitionId()
        for first in batches_of_trees[part::copies] if tasks == 1 else batches_of_trees:
            trees = np.arange(first, min(first + at_once, preset.trees))
            grown = grow(values, x, edges, label, key, np.array(class_weights, float), trees, preset, seed, over_tasks if tasks > 1 else None)
            if tasks == 1 or part == 0:
                arrays = [pa.array([grown[name].astype(dtype).tobytes()]) for name, dtype in _TYPES.items()]
                yield pa.record_batch([pa.array([first], pa.int32()), *arrays], ["first", *_TYPES])

    rows = rows.mapInArrow(binned, "label int, cells binary, key long")
    if tasks > 1:
        return rows.repartition(tasks).mapInArrow(fit, FOREST_SCHEMA, barrier=True)
    copied = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
    return copied.repartitionById(copies, "copy").mapInArrow(fit, FOREST_SCHEMA)


def fit_forest(train: DataFrame, preset: ModelPreset, class_weights: list[float], n_rows: int, n_features: int, seed: int) -> Forest:
    """Fit on rows as ``grown_trees`` takes them.

    Trees without a depth grow with the rows, and so does the model that the driver collects.
    """
    return Forest.of_batches(grown_trees(train, preset, class_weights, n_rows, n_features, seed).collect())


def fit_stored_forest(train: DataFrame, preset: ModelPreset, class_weights: list[float], n_rows: int, n_features: int, seed: int,
                      folder: str) -> StoredForest:
    """As ``fit_forest``, with the trees in a new table in a folder that all tasks can read."""
    grown_trees(train, preset, class_weights, n_rows, n_features, seed).write.parquet(folder)
    return StoredForest(folder)


def forest_importances(train: DataFrame, preset: ModelPreset, class_weights: list[float], n_rows: int, n_features: int, seed: int) -> list[float]:
    """The importances of the forest that ``fit_forest`` fits; its nodes never reach the driver."""
    return stored_importances(grown_trees(train, preset, class_weights, n_rows, n_features, seed))
