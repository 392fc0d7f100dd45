"""Document quality by weighted votes of the most similar labelled documents.

Texts become counts of hashed byte trigrams and of repeated words, which a
singular value decomposition of the labelled sample reduces to a few dozen latent
dimensions.  Every document is compared with every labelled vector by cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashgrid.llm.corpus import packed, document_key, text_of
from ashgrid.sources.tables import read_table

#: Labelled documents that are learned from, at most; more are sampled by a hash of their id.
MAX_LABELLED = 4_000
FEATURES = 4_096
#: Further columns, all alike, that hold the bytes of words repeating the word before them.
REPEAT_COLUMNS = 16
DIMENSIONS = 48
NEIGHBOURS = 25
#: A document is kept from this share of votes on.
ACCEPT = 0.3
_BYTES_AT_ONCE = 1 << 20
_ROWS_AT_ONCE = 512


def text_counts(text: bytes) -> np.ndarray:
    """Counts of the text's byte trigrams, hashed to ``FEATURES`` columns, and of bytes in repeated words."""
    counts = np.zeros(FEATURES + REPEAT_COLUMNS)
    words = text.split()
    counts[FEATURES:] = sum(len(a) + 1 for a, b in zip(words, words[1:]) if a == b)
    for at in range(0, max(0, len(text) - 2), _BYTES_AT_ONCE):
        b = np.frombuffer(text[at:at + _BYTES_AT_ONCE + 2], np.uint8).astype(np.uint32)
        mixed = (b[:-2] * np.uint32(65599) + b[1:-1]) * np.uint32(65599) + b[2:]
        counts[:FEATURES] += np.bincount((mixed * np.uint32(2654435769)) >> np.uint32(20), minlength=FEATURES)
    return counts


def damped(counts: np.ndarray) -> np.ndarray:
    """Logarithms of the counts per thousand trigrams, one row per document."""
    total = np.maximum(counts[:, :FEATURES].sum(axis=1, keepdims=True), 1)
    return np.log1p(counts * (1000 / total)).astype(np.float32)


@dataclass(frozen=True)
class LatentNeighbours:
    """Labelled documents in latent space; a few megabytes at most, whatever the corpus."""

    weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    votes: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> LatentNeighbours:
        """Learn from damped counts, one row per document; ``rows`` is overwritten."""
        weights = np.log((1 + len(rows)) / (1 + np.count_nonzero(rows, axis=0))).astype(np.float32) + 1
        rows *= weights
        rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
        # The leading right singular vectors, by subspace iteration: no square matrix of documents or features.
        some = np.random.default_rng(0).standard_normal((rows.shape[1], min(dimensions + 16, *rows.shape)), np.float32)
        for _ in range(8):
            some = np.linalg.qr(rows.T @ (rows @ some))[0]
        turned, size, _ = np.linalg.svd((rows @ some).T, full_matrices=False)
        basis = some @ turned[:, :dimensions][:, size[:dimensions] > 1e-3]
        # Both labels weigh the same in total, however rare one is.
        share = np.bincount(labels, minlength=2) / max(len(labels), 1)
        votes = np.where(labels == 1, 0.5 / max(share[1], 1e-9), 0.5 / max(share[0], 1e-9))
        return cls(weights, basis.astype(np.float32), _unit(rows @ basis).astype(np.float32),
                   np.stack([votes * (labels == 0), votes * (labels == 1)]).astype(np.float32))

    def score(self, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Share of the neighbours' votes for label 1, weighted by similarity; 0.5 where nothing is similar."""
        near = _unit((damped(counts) * self.weights) @ self.basis) @ self.vectors.T
        k = min(neighbours, near.shape[1])
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, top, axis=1), 0) ** 8
        zero, one = ((weight * v[top]).sum(axis=1) for v in self.votes)
        return np.where(zero + one > 0, one / np.maximum(zero + one, 1e-30), 0.5)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> LatentNeighbours:
    """Learn from documents with a label ``(doc_id, quality)``, at most ``max_labelled`` of them.

    Labels other than 0 and 1 and null ids are ignored; a document that repeats
    with different labels counts once with each.  Without any label every score is 0.5.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int")).distinct()
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled)

    @F.arrow_udf("binary")
    def vector(texts: pa.Array) -> pa.Array:
        return pa.array([damped(text_counts(t.as_buffer().to_pybytes())[None]).astype("<f2").tobytes() for t in texts], pa.binary())

    found = (docs.select("doc_id", text_of().alias("text")).join(F.broadcast(sample), "doc_id")
             .select("doc_id", "quality", vector("text").alias("vector")).toPandas().sort_values(["doc_id", "quality", "vector"]))
    rows = np.zeros((max(len(found), 1), FEATURES + REPEAT_COLUMNS), np.float32)
    for row, values in zip(rows, found["vector"]):
        row[:] = np.frombuffer(values, "<f2")
    return LatentNeighbours.fit(rows, found["quality"].to_numpy(int) if len(found) else np.zeros(1, int))


def scored(docs: DataFrame, model: LatentNeighbours, name: str = "score") -> DataFrame:
    """Add the quality score (0 to 1) of every whole text; null and empty texts score 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for at in range(0, len(texts), _ROWS_AT_ONCE):
            out.append(shared.value.score(np.stack([text_counts(t.as_buffer().to_pybytes()) for t in texts[at:at + _ROWS_AT_ONCE]])))
        return pa.array(np.concatenate(out), pa.float64())

    return packed(docs, score(text_of()).alias("score")).select("row.*", F.col("score").alias(name))


def quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs, labels.where(~held_out))
    return scored(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
