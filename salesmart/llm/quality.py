"""Quality of documents by the votes of their nearest labelled neighbours.

A document becomes a vector of how often its hashed three-byte sequences
occur, with a few signs of repetition. Latent semantic analysis of labelled
documents reduces it to some dozen directions. Every document is compared
with all labelled ones by cosine, in blocks; the labels of the nearest,
weighted by similarity, make its score.

The labelled vectors that every task holds are a sample of fixed size, so
neither their memory nor a document's cost grows with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import joined, pieces, words

TERMS = 2048
SIGNS = 6


def features(texts: pa.Array) -> np.ndarray:
    """A row for each text: damped counts of hashed byte sequences, then signs of repeated words."""
    text, starts = joined(texts)
    n = len(texts)
    out = np.zeros((n, TERMS + SIGNS), np.float32)
    wide = text.astype(np.uint32)
    if len(text) > 2:
        term = (wide[:-2] * np.uint32(0x9E3779B1) ^ wide[1:-1] * np.uint32(0x85EBCA77) ^ wide[2:] * np.uint32(0xC2B2AE3D))
        term = (term * np.uint32(0x27D4EB2F)) >> np.uint32(32 - 11)
        for i in range(n):
            a, b = starts[i], max(starts[i], starts[i + 1] - 2)
            out[i, :TERMS] = np.bincount(term[a:b], minlength=TERMS)
    hashes, begin, end, owner = words(text, starts)
    count = np.bincount(owner, minlength=n).astype(np.float32)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((hashes, owner))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    np.log1p(out, out=out)
    out[:, :TERMS] /= np.maximum(1e-6, np.linalg.norm(out[:, :TERMS], axis=1, keepdims=True))
    most = np.maximum(count, 1)
    repeated = np.bincount(owner[again], minlength=n) / most
    distinct = np.bincount(owner[order][new], minlength=n) / most
    capitals = np.add.reduceat(np.r_[(text >= 65) & (text <= 90), False].astype(np.float32), np.minimum(starts[:-1], len(text))) if len(text) else np.zeros(n)
    length = np.diff(starts)
    capitals = np.where(length > 0, capitals, 0) / np.maximum(length, 1)
    out[:, TERMS:] = np.stack([repeated, 1 - distinct, capitals, count == 0, np.minimum(1, np.log1p(count) / 10), distinct], 1) * 0.5
    return out


@dataclass
class Neighbours:
    """Labelled documents in latent directions, and how to bring others there."""

    mean: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: int

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, directions: int, votes: int) -> Neighbours:
        mean = rows.mean(0) if len(rows) else np.zeros(TERMS + SIGNS, np.float32)
        values, axes = np.linalg.eigh((rows - mean).T @ (rows - mean)) if len(rows) else (None, np.eye(TERMS + SIGNS, dtype=np.float32))
        model = cls(mean, np.ascontiguousarray(axes[:, ::-1][:, :directions], np.float32), np.zeros((0, directions), np.float32), labels, votes)
        model.vectors = model.latent(rows)
        return model

    def latent(self, rows: np.ndarray) -> np.ndarray:
        x = (rows - self.mean) @ self.directions
        return x / np.maximum(1e-9, np.linalg.norm(x, axis=1, keepdims=True))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """0.5 for all where nothing is labelled."""
        if not len(self.labels):
            return np.full(len(rows), 0.5)
        near = self.latent(rows) @ self.vectors.T
        k = min(self.votes, near.shape[1])
        best = np.argpartition(near, near.shape[1] - k, axis=1)[:, -k:]
        weight = np.clip(np.take_along_axis(near, best, 1), 1e-3, 1).astype(np.float64) ** 4
        return np.clip((weight * self.labels[best]).sum(1) / weight.sum(1), 0, 1)


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = 4000, directions: int = 64, votes: int = 15) -> Neighbours:
    """A model from documents (doc_id, text) and their labels (doc_id, quality 0 or 1).

    At most ``most`` labelled documents are used, as many of either label if
    there are enough, drawn by a hash of their id. Rows without a label or an
    id are left out; an id with both labels counts by its smaller one.
    """
    known = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.min("quality").cast("int").alias("quality")))
    drawn = [r for q in (0, 1) for r in known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2).collect()]
    chosen = docs.sparkSession.createDataFrame(drawn, known.schema)

    def vectors(batches):
        for batch in pieces(batches, "text"):
            rows = features(batch.column("text")).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array([r.tobytes() for r in rows], pa.binary())], ["doc_id", "quality", "vector"])

    rows = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", "text").mapInArrow(vectors, "doc_id long, quality int, vector binary").collect())
    rows.sort(key=lambda r: (r.doc_id, r.vector))
    found = np.frombuffer(b"".join(r.vector for r in rows), np.float16).reshape(-1, TERMS + SIGNS).astype(np.float32)
    return Neighbours.fit(found, np.array([r.quality for r in rows], np.float64), directions, votes)


def score_quality(docs: DataFrame, model: Neighbours) -> DataFrame:
    """``docs`` with all its columns and ``quality_score``, from 0 to 1: higher where label 1 is likelier.

    Only ``text`` counts. A null text counts as empty; repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in pieces(batches, "text", 2 << 20):
            values = [shared.value.scores(features(batch.column("text").slice(k, 2000))) for k in range(0, batch.num_rows, 2000)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(values))], [*batch.schema.names, "quality_score"])

    return docs.drop("quality_score").mapInArrow(score, docs.drop("quality_score").schema.add("quality_score", "double"))
