"""Near-duplicate vectors, found through an inverted multi-index.

Each half of the vectors has a codebook of its own; the pairs of code words
form a grid of cells, and every vector lies in one. A vector visits the cells
in the order of their summed distance, as a multi-sequence traversal gives
them, until it has seen so many that a target share of true neighbours would
be found. What it meets is checked exactly, in double precision.

Cells are compared block by block. A block reports for each vector how many
it is linked with, and only as many links as hold a group together, so a
crowd of near copies never turns into all its pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import checkpointed

WORDS = 16
BLOCK = 1024


def nearest_words(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances to the code words, but for the part that is equal for all."""
    return (book * book).sum(1) - 2 * half @ book.T


def codebook(half: np.ndarray, size: int) -> np.ndarray:
    """Means of clusters, from some rounds of k-means that start at rows far apart in order."""
    book = half[np.linspace(0, len(half) - 1, min(size, len(half))).astype(int)].copy()
    for _ in range(12):
        owner = nearest_words(half, book).argmin(1)
        for k in range(len(book)):
            if (owner == k).any():
                book[k] = half[owner == k].mean(0)
    return book


@dataclass
class MultiIndex:
    books: tuple[np.ndarray, np.ndarray]
    visits: int

    @classmethod
    def fit(cls, sample: np.ndarray, least: float, recall: float) -> MultiIndex:
        """Codebooks from unit vectors, and as many visits as reach ``recall`` among their true neighbours; copies count once."""
        sample = sample[np.sort(np.unique(sample.round(9), axis=0, return_index=True)[1])]
        middle = sample.shape[1] // 2
        index = cls((codebook(sample[:, :middle], WORDS), codebook(sample[:, middle:], WORDS)), 1)
        order = index.traversal(sample, len(index.books[0]) * len(index.books[1]))
        home, needed = order[:, 0], []
        for k in range(0, len(sample), BLOCK):
            one, other = np.nonzero(sample[k:k + BLOCK] @ sample.T >= least)
            far = one + k != other
            needed.append((order[one[far] + k] == home[other[far]][:, None]).argmax(1))
        needed = np.sort(np.concatenate(needed)) if needed else np.zeros(0, int)
        index.visits = int(needed[int(np.ceil(recall * len(needed))) - 1]) + 2 if len(needed) else order.shape[1]
        return index

    def traversal(self, vectors: np.ndarray, visits: int) -> np.ndarray:
        """The nearest cells of each vector by summed distance, nearest first."""
        middle = vectors.shape[1] // 2
        first, second = (nearest_words(h, b) for h, b in zip((vectors[:, :middle], vectors[:, middle:]), self.books))
        total = (first[:, :, None] + second[:, None, :]).reshape(len(vectors), -1)
        return np.argsort(total, axis=1, kind="stable")[:, :visits]


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and unit vector of the rows that can have links."""
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    whole = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("v")).where("label IS NOT NULL AND vec_id IS NOT NULL AND size(v) > 1")
    scaled = whole.withColumn("v", F.when(F.forall("v", lambda x: x.isNotNull()), F.col("v"))).withColumn("length", length)
    return scaled.where("length > 0 AND length < double('Infinity')").select("vec_id", F.col("label").cast("int"), F.transform("v", lambda x: x / F.col("length")).alias("v"))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def block_links(a_ids: np.ndarray, a: np.ndarray, b_ids: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many of ``b`` each of ``a`` is linked with, and for each linked row of either the smallest id it is connected with."""
    linked = (a @ b.T >= least) & (a_ids[:, None] != b_ids[None, :])
    counts = linked.sum(1)
    rows, columns = np.nonzero(linked)
    root_a, root_b = a_ids.copy(), b_ids.copy()
    while len(rows):
        low = np.minimum(root_a[rows], root_b[columns])
        if (low == root_a[rows]).all() and (low == root_b[columns]).all():
            break
        np.minimum.at(root_a, rows, low)
        np.minimum.at(root_b, columns, low)
    return counts, root_a, root_b


def vector_links(units: DataFrame, index: MultiIndex, least: float) -> DataFrame:
    """vec_id, number of linked vectors and an id that links lead to, in several rows for each vector."""
    shared = units.sparkSession.sparkContext.broadcast(index)

    def visiting(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 2000):
                part = batch.slice(k, 2000)
                cells = shared.value.traversal(matrix(part.column("v")), shared.value.visits).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]), pa.array(cells.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "cells"])

    placed = checkpointed(units.mapInArrow(visiting, "vec_id long, label int, v array<double>, cells array<int>").withColumn("home", F.col("cells")[0]))
    sizes = placed.groupBy("label", "home").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    held = placed.join(F.broadcast(sizes), ["label", "home"]) if sizes.count() <= 100_000 else placed.join(sizes, ["label", "home"])
    packed = lambda rows, keys: rows.groupBy(*keys).agg(F.collect_list(F.struct("vec_id", "v")).alias("rows"))
    stored = packed(held.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")), ["label", "home", "block"]).withColumnRenamed("home", "cell")
    asking = packed(held.withColumn("asks", F.pmod(F.xxhash64("vec_id", F.lit(1)), "blocks")).withColumn("cell", F.explode("cells")), ["label", "cell", "home", "asks"])
    pairs = asking.select("label", "cell", F.col("rows").alias("a")).join(stored.select("label", "cell", F.col("rows").alias("b")), ["label", "cell"]).select("a", "b")

    def compare(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                (a_ids, a), (b_ids, b) = ((rows.field("vec_id").to_numpy(), matrix(rows.field("v"))) for rows in (batch.column(c)[k].values for c in ("a", "b")))
                counts, root_a, root_b = block_links(a_ids, a, b_ids, b, least)
                here, there = counts > 0, root_b != b_ids
                ids = np.concatenate([a_ids[here], b_ids[there]])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate([counts[here], np.zeros(there.sum(), np.int64)])),
                                                  pa.array(np.concatenate([root_a[here], root_b[there]]))], ["vec_id", "n", "root"])

    return pairs.mapInArrow(compare, "vec_id long, n long, root long")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, recall: float = 0.999, sample: int = 8000) -> DataFrame:
    """One row for each vector (vec_id, embedding, label): its number of links and its group.

    Vectors of equal labels are linked from a cosine of ``least`` on. The
    index learns from at most ``sample`` rows, drawn by a hash of their id,
    and holds them all. ``component_id`` is the smallest vec_id that links
    lead to. Vectors that are null, zero, or hold null or infinite numbers,
    and those without a label, have no links. Repeated rows each get a row and
    don't count as links of each other.
    """
    units = checkpointed(unit_vectors(vectors).dropDuplicates(["vec_id"]))
    drawn = units.orderBy(F.xxhash64("vec_id")).limit(sample).select("v").toArrow().column("v").combine_chunks()
    own = vectors.select(F.col("vec_id").cast("long"))
    if not len(drawn):
        return own.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = checkpointed(vector_links(units, MultiIndex.fit(matrix(drawn), least, recall), least))
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    return (own.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
