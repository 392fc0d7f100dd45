"""Softmax gradient boosting in one stage, however many rounds it takes.

Rows that a task can hold are boosted by one task, without waiting for others.  More
stay spread over the tasks of a barrier stage, where every task keeps its own rows as bin numbers
and adds up their gradients per node, covariate and bin.  The tasks exchange only these sums, find the same best splits from
them and route their rows on, so a thousand rounds are one Spark job.  Gradients are
summed in whole numbers: any partitioning gives the same trees.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrid.presets import ModelPreset

#: Bins per covariate, cut at equal shares of its values.
BINS = 32
#: Training rows per task, as long as the cluster can run that many tasks at once.
ROWS_PER_TASK = 250_000
#: Rows that one task boosts faster than several, which would wait for each other at every level of every round.
ROWS_ALONE = 2_000_000
#: From so many rows in one task on, the rows of every node are kept together.
ROWS_BY_NODE = 20_000
#: Nodes with fewer rows are summed up a row at a time, not by three covariates at once.
ROWS_BY_THREES = 4_000
#: Rows summed up at once, so that they stay in a processor's cache.
ROWS_CACHED = 65_536
#: Shrinks the value of leaves with little weight.
L2 = 1.0
_UNIT = float(1 << 24)
_ROWS_WALKED = 256
TREES_SCHEMA = "round int, feature binary, threshold binary, value binary, gain binary"


class TreeModel:
    """A model that turns a batch of rows into class probabilities."""

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def swapped_predictions(self, features: np.ndarray, donors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Predicted class of every row, and with each covariate in turn taken from each of its donors (row, donor, covariate)."""
        swapped = np.empty(donors.shape, np.int64)
        for r, j in np.ndindex(donors.shape[1:]):
            rows = features.copy()
            rows[:, j] = donors[:, r, j]
            swapped[:, r, j] = self.probabilities(rows).argmax(1)
        return self.probabilities(features).argmax(1), swapped

    def probability(self, spark: SparkSession, features: str | Column) -> Column:
        """Class probabilities of rows with an array of covariates."""
        shared = spark.sparkContext.broadcast(self)

        @F.arrow_udf("array<double>")
        def score(batch: pa.Array) -> pa.Array:
            rows = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            p = shared.value.probabilities(rows)
            return pa.ListArray.from_arrays(pa.array(np.arange(len(p) + 1) * p.shape[1], pa.int32()), pa.array(p.ravel()))

        return score(features)


@dataclass
class BoostedTrees(TreeModel):
    """All trees as flat arrays (round, class, node); the children of node i are 2i + 1 and 2i + 2.

    A leaf has feature -1.  Rows go right when their value reaches the threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    start: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Class probabilities of a batch of rows, which walk all trees together."""
        rounds, classes, nodes = self.feature.shape
        first = np.arange(rounds * classes)[:, None] * nodes
        split, threshold, value = (a.ravel() for a in (self.feature, self.threshold, self.value))
        out = np.empty((len(features), classes))
        for i in range(0, len(features), _ROWS_WALKED):
            rows = features[i:i + _ROWS_WALKED]
            here, at = np.arange(len(rows)), np.zeros((rounds * classes, len(rows)), np.int64)
            for _ in range(int(math.log2(nodes + 1)) - 1):
                f = split[first + at]
                at = np.where(f < 0, at, 2 * at + 1 + (rows[here, f] >= threshold[first + at]))
            out[i:i + len(rows)] = softmax(self.start + value[first + at].reshape(rounds, classes, -1).sum(0).T)
        return out

    def importances(self) -> list[float]:
        """Share of every covariate in the gain of all splits."""
        total = self.gain.sum()
        return (self.gain / total if total else self.gain).tolist()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees as a table, one row per round; the last row holds the gains and starting scores."""
        rows = [(i, *(a[i].tobytes() for a in (self.feature, self.threshold, self.value)), None) for i in range(len(self.feature))]
        spark.createDataFrame([*rows, (-1, None, None, self.start.tobytes(), self.gain.tobytes())], TREES_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        """Read the trees back; their size depends on the preset alone."""
        last, *rows = spark.read.parquet(path).orderBy("round").collect()
        start = np.frombuffer(last["value"])
        return cls(*_stacked(rows, len(start)), np.frombuffer(last["gain"]), start)


def _stacked(rows: list, classes: int) -> Iterator[np.ndarray]:
    for name, dtype in (("feature", "<i2"), ("threshold", "<f4"), ("value", "<f8")):
        yield np.frombuffer(b"".join(r[name] for r in rows), dtype).reshape(len(rows), classes, -1)


def softmax(scores: np.ndarray, axis: int = 1) -> np.ndarray:
    e = np.exp(scores - scores.max(axis, keepdims=True))
    return e / e.sum(axis, keepdims=True)


def cut_points(rows: DataFrame, n_features: int) -> list[np.ndarray]:
    """Ascending values at which the bins of every covariate begin."""
    shares = [i / BINS for i in range(1, BINS)]
    found = rows.agg(*[F.percentile_approx(F.get("features", F.lit(i)), shares, 10_000).alias(f"f{i}") for i in range(n_features)]).first()
    return [np.unique(np.array(cuts or [], "<f4")) for cuts in found]


def hashed(keys: np.ndarray, salt: int) -> np.ndarray:
    """Evenly spread 64-bit numbers from keys and a salt, the same in every task."""
    with np.errstate(over="ignore"):
        x = keys ^ np.uint64((salt * 0x9E3779B97F4A7C15) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def drawn(keys: np.ndarray, salt: int, share: float) -> np.ndarray:
    """Which keys a draw of ``share`` takes."""
    return hashed(keys, salt) < np.uint64(min(int(share * 2.0**64), 2**64 - 1))


def over_tasks(values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
    """An array of floats combined over all tasks of the barrier stage."""
    context = BarrierTaskContext.get()
    if len(context.getTaskInfos()) == 1:
        return values
    parts = context.allGather(base64.b64encode(values.tobytes()).decode())
    return combine.reduce([np.frombuffer(base64.b64decode(p)) for p in parts]).reshape(values.shape)


def gradient_sums(cells: np.ndarray, nodes: np.ndarray, gradients: list[np.ndarray], n_nodes: int) -> np.ndarray:
    """Sums of all gradients per open node, covariate and bin.

    ``nodes`` and every gradient hold a value per class and row; node -1 takes no part.
    ``cells`` numbers the covariates' bins of every row.
    """
    kind, rows = np.nonzero(nodes >= 0)
    width = cells.shape[1]
    cell = (cells[rows] + (nodes[kind, rows] * (width * BINS))[:, None]).ravel()
    return np.stack([np.bincount(cell, np.repeat(g[kind, rows], width), n_nodes * width * BINS) for g in gradients]).reshape(-1, n_nodes, width, BINS)


def best_splits(sums: np.ndarray, allowed: np.ndarray, preset: ModelPreset) -> tuple[np.ndarray, ...]:
    """Per node the best covariate, last bin on its left and gain (0: no split), and the sums on the left and in all.

    ``sums`` holds gradients, second derivatives and, where the preset asks for numbers
    of rows, those; ``allowed`` the covariates that a node may use.
    """
    left = sums.cumsum(3)
    left, total = left[..., :-1], left[..., -1:]
    right = total - left
    score = lambda s: s[0] ** 2 / (s[1] + L2 * _UNIT)
    gain = (score(left) + score(right) - score(total)) / _UNIT
    valid = np.minimum(left[1], right[1]) >= preset.min_child_weight * _UNIT
    if len(sums) > 2:
        valid &= (np.minimum(left[2], right[2]) >= preset.min_leaf) & (total[2] >= preset.min_split)
    gain = np.where(valid & allowed[:, :, None], gain, 0).reshape(len(allowed), -1)
    best, nodes = gain.argmax(1), np.arange(len(allowed))
    feature, cut = np.divmod(best, BINS - 1)
    gain = gain[nodes, best]
    return feature, cut, np.where(gain > 1e-6, gain, 0), left[:, nodes, feature, cut], total[:, :, 0, 0]


def grow(bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, keys: np.ndarray, start: np.ndarray, preset: ModelPreset, seed: int,
         summed: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """Boost on this task's rows: per round covariates, last left bins, leaf values and gains.

    ``summed`` adds up an array over all tasks.
    """
    classes, (n, width) = len(start), bins.shape
    kinds, rows, cells = np.arange(classes)[:, None], np.arange(n), bins + np.arange(width) * BINS
    scores, truth, weights = np.tile(start, (n, 1)), np.eye(classes)[labels].T, weights * _UNIT
    size, counted = 2 ** (preset.depth + 1) - 1, preset.min_leaf > 1 or preset.min_split > 2
    for step in range(preset.trees):
        p = softmax(scores).T
        gradients = [np.rint((p - truth) * weights), np.rint(2 * p * (1 - p) * weights)] + [np.ones((classes, n))] * counted
        taken = drawn(keys, seed + step, preset.row_share)
        columns = np.stack([drawn(np.arange(width, dtype=np.uint64), seed + classes * step + k + 1_000_003, preset.column_share) for k in range(classes)])
        feature, cut = np.full((classes, size), -1, "<i2"), np.zeros((classes, size), np.int64)
        value, gains, at = np.zeros((classes, size)), np.zeros(width), np.zeros((classes, n), np.int64)
        kind, node, parents = np.arange(classes), np.zeros(classes, np.int64), None
        for depth in range(preset.depth):
            # Only the lighter child of every split is summed up; the other one is what the parent has left.
            summing = (kind, node) if parents is None else (kind[:len(light)], np.where(light, *np.split(node, 2)))
            number = np.full((classes, size), -1)
            number[summing] = np.arange(len(summing[0]))
            sums = summed(gradient_sums(cells, np.where(taken, number[kinds, at], -1), gradients, len(summing[0])))
            if parents is not None:
                on_left = np.where(light[:, None, None], sums, parents - sums)
                sums = np.concatenate([on_left, parents - on_left], 1)
            f, last, gain, left, total = best_splits(sums, columns[kind], preset)
            if not depth:
                value[:, 0] = -preset.rate * total[0] / (total[1] + L2 * _UNIT)
            split = np.flatnonzero(gain)
            if not len(split):
                break
            feature[kind[split], node[split]], cut[kind[split], node[split]] = f[split], last[split]
            np.add.at(gains, f[split], gain[split])
            sides = np.concatenate([left[:, split], total[:, split] - left[:, split]], 1)
            parents, light = sums[:, split], 2 * left[1, split] <= total[1, split]
            kind, node = np.tile(kind[split], 2), np.concatenate([2 * node[split] + 1, 2 * node[split] + 2])
            value[kind, node] = -preset.rate * sides[0] / (sides[1] + L2 * _UNIT)
            by = feature[kinds, at]
            at = np.where(by < 0, at, 2 * at + 1 + (bins[rows, by] > cut[kinds, at]))
        scores += value[kinds, at].T
        yield feature, cut, value, gains


def sums_by_threes(triples: list[np.ndarray], rows: np.ndarray, gradients: list[np.ndarray]) -> np.ndarray:
    """Sums of all gradients over some rows per covariate and bin.

    ``triples`` number the bins of three covariates at once: the sums by these numbers,
    added up over two of the three, are those of the third, for a third of the passes over the rows.
    """
    cubes = np.zeros((len(triples), len(gradients), BINS**2, BINS))
    for start in range(0, len(rows), ROWS_CACHED):
        part = rows[start:start + ROWS_CACHED]
        weights = [g.take(part) for g in gradients]
        for cells, cube in zip(triples, cubes):
            cell = cells.take(part).astype(np.intp)
            for w, sums in zip(weights, cube):
                sums += np.bincount(cell, w, BINS**3).reshape(sums.shape)
    squares = (cubes @ np.ones(BINS)).reshape(*cubes.shape[:2], BINS, BINS)
    return np.stack([squares.sum(3), squares.sum(2), np.ones(BINS**2) @ cubes], 2).swapaxes(0, 1).reshape(len(gradients), -1, BINS)


def grow_by_node(bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, keys: np.ndarray, start: np.ndarray, preset: ModelPreset,
                 seed: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The same trees as ``grow`` for many rows, all in this task."""
    classes, (n, width) = len(start), bins.shape
    columns, scores, weights = np.ascontiguousarray(bins.T), np.repeat(start[:, None], n, 1), weights * _UNIT
    size, counted, change = 2 ** (preset.depth + 1) - 1, preset.min_leaf > 1 or preset.min_split > 2, np.empty(n)
    for step in range(preset.trees):
        p, taken = softmax(scores, 0), drawn(keys, seed + step, preset.row_share)
        feature, cut = np.full((classes, size), -1, "<i2"), np.zeros((classes, size), np.int64)
        value, gains = np.zeros((classes, size)), np.zeros(width)
        for k in range(classes):
            used = np.flatnonzero(drawn(np.arange(width, dtype=np.uint64), seed + classes * step + k + 1_000_003, preset.column_share))
            # The last covariate fills up the last three; of equal splits the first one counts.
            filled = np.append(used, np.full(-len(used) % 3, used[-1])) if len(used) else np.zeros(3, np.int64)
            triples = [(columns[a].astype(np.uint16) * BINS + columns[b]) * BINS + columns[c] for a, b, c in filled.reshape(-1, 3)]
            gradients = [np.rint((p[k] - (labels == k)) * weights), np.rint(2 * p[k] * (1 - p[k]) * weights)] + [np.ones(n)] * counted

            def summed(rows: np.ndarray) -> np.ndarray:
                if len(rows) >= ROWS_BY_THREES:
                    return sums_by_threes(triples, rows, gradients)
                cells = (bins.take(rows, 0).take(filled, 1) + np.arange(len(filled)) * BINS).ravel()
                return np.stack([np.bincount(cells, g[rows].repeat(len(filled)), len(filled) * BINS) for g in gradients]).reshape(-1, len(filled), BINS)

            # Per open node the rows that the round takes, then the others, which only follow.
            nodes, inside = np.zeros(1, np.int64), [(np.flatnonzero(taken), np.flatnonzero(~taken))]
            sums = summed(inside[0][0])[:, None]
            for depth in range(preset.depth):
                f, last, gain, left, total = best_splits(sums, np.full(sums.shape[1:3], len(used) > 0), preset)
                f = filled[f]
                if not depth:
                    value[k, 0] = -preset.rate * total[0, 0] / (total[1, 0] + L2 * _UNIT)
                for i in np.flatnonzero(gain == 0):
                    for rows in inside[i]:
                        change[rows] = value[k, nodes[i]]
                split = np.flatnonzero(gain)
                if not len(split):
                    break
                feature[k, nodes[split]], cut[k, nodes[split]] = f[split], last[split]
                np.add.at(gains, f[split], gain[split])
                sides = np.stack([left[:, split], total[:, split] - left[:, split]], 2)
                values = -preset.rate * sides[0] / (sides[1] + L2 * _UNIT)
                children = 2 * nodes[split, None] + [1, 2]
                value[k, children] = values
                deeper, below = [], np.empty((len(gradients), len(split), 2, *sums.shape[2:]))
                for i, s in enumerate(split):
                    halves = []
                    for rows in inside[s]:
                        right = columns[f[s]].take(rows) > cut[k, nodes[s]]
                        if depth + 1 < preset.depth:
                            halves.append((rows.compress(~right), rows.compress(right)))
                        else:
                            change[rows] = np.where(right, values[i, 1], values[i, 0])
                    if depth + 1 < preset.depth:
                        deeper += zip(*halves)
                        # Only the child with fewer rows is summed up; the other one is what the parent has left.
                        fewer = int(len(halves[0][1]) < len(halves[0][0]))
                        below[:, i, fewer] = summed(halves[0][fewer])
                        below[:, i, 1 - fewer] = sums[:, s] - below[:, i, fewer]
                nodes, inside, sums = children.ravel(), deeper, below.reshape(len(gradients), -1, *sums.shape[2:])
            scores[k] += change
        yield feature, cut, value, gains


def fit_boosted_trees(train: DataFrame, preset: ModelPreset, class_weights: list[float], n_features: int, seed: int) -> BoostedTrees:
    """Fit on rows with ``features`` (array<float>) and ``label_code``.

    ``class_weights`` are the weights of the classes' rows; a class of weight 0 is never
    predicted.  Up to ``ROWS_ALONE`` rows go to one task.  A stage of several needs all its
    tasks running at once, so their number never exceeds the session's default parallelism.
    """
    if preset.depth is None:
        raise ValueError("boosted trees need a depth")
    spark = train.sparkSession
    key = F.xxhash64("id") if "id" in train.columns else F.xxhash64("features", "label_code")
    rows = train.select(F.col("label_code").cast("int").alias("label"), "features", key.alias("key"))
    cuts = cut_points(rows, n_features)
    weights = np.array(class_weights, float)
    start = np.where(weights > 0, 0.0, -1e9)

    def boost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, binned, keys = [np.zeros(0, np.int64)], [np.zeros((0, n_features), np.uint8)], [np.zeros(0, np.uint64)]
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), n_features)
            labels.append(batch.column(0).to_numpy().astype(np.int64))
            binned.append(np.stack([np.searchsorted(c, values[:, i], "right") for i, c in enumerate(cuts)], 1).astype(np.uint8))
            keys.append(batch.column(2).to_numpy().view(np.uint64))
        label = np.concatenate(labels)
        first = BarrierTaskContext.get().partitionId() == 0
        edges = np.zeros((n_features, BINS), "<f4")
        for i, c in enumerate(cuts):
            edges[i, :len(c)] = c
        rows = np.concatenate(binned), label, weights[label], np.concatenate(keys), start, preset, seed
        rounds = grow_by_node(*rows) if tasks == 1 and len(label) >= ROWS_BY_NODE else grow(*rows, over_tasks)
        for step, (feature, cut, value, gains) in enumerate(rounds):
            if first:
                row = (step, feature.tobytes(), edges[feature, cut].tobytes(), value.tobytes(), gains.tobytes())
                yield pa.record_batch([pa.array([v]) if i else pa.array([v], pa.int32()) for i, v in enumerate(row)], ["round", "feature", "threshold", "value", "gain"])

    n_rows = rows.count()
    tasks = 1 if n_rows <= ROWS_ALONE else min(math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)
    trees = sorted(rows.repartition(tasks).mapInArrow(boost, TREES_SCHEMA, barrier=True).collect(), key=lambda r: r["round"])
    return BoostedTrees(*_stacked(trees, len(start)), sum(np.frombuffer(r["gain"]) for r in trees), start)
