"""Which tokens of two tokenizers stand for the same bytes, and how usual each such pair is.

Two tokenizers cut one text at different places. Where tokens of both end, the
text splits into groups that can be translated for themselves. Those places are
found by halving: look for a shared end near the middle, then go on in both
halves; a stretch without one is a group. All texts of a batch are halved at
once.

How many documents hold a pair is counted over the whole corpus. Documents
form blocks, and only each block's different pairs are shuffled, never a row
for every link.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import pieces
from .byte_pairs import ByteTokenizer

BLOCK_BYTES = 4 << 20  # text whose pairs are counted together before the shuffle
ALIGNED = ("block long, doc_id long, n_a long, n_b long, n_groups long, groups string, links array<int>, "
           "pairs array<long>, documents array<int>")


class Aligner:
    """A byte-level tokenizer file (A), whose tokens always spell the text, and a SentencePiece model that puts a blank before the text (B)."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = ByteTokenizer(byte_path, special_tokens=False), SentencePieceProcessor(model_file=piece_path)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.a_sizes = np.array([len(self.a.bytes_of.get(i, b"")) for i in range(max(self.a.bytes_of) + 1)])
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        # Each id with what follows it: more of its side, the other side, or the next group.
        self.written = [f"{i}{sign}" for side, signs in ((self.a_sizes, ",|"), (self.b_sizes, ",;")) for sign in signs for i in range(len(side))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of A for all texts end to end, where each text's start, and the same of B; none for a text that is empty or that B's tokens don't spell."""
        spaced, b = [f" {t}" if t else "" for t in texts], self.b.encode(texts, num_threads=1)
        for i, text in enumerate(spaced):
            if text.encode() != b"".join(map(self.b_bytes.__getitem__, b[i])):
                spaced[i], b[i] = "", []
        b_starts = np.r_[0, np.cumsum([len(ids) for ids in b])]
        return *self.a.encode(spaced), np.fromiter(chain.from_iterable(b), np.int64, b_starts[-1]), b_starts

    def write(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> list[str]:
        """All ids group by group, as ``a1,a2|b1;a3|b2,b3;``, one string for each id; ``_last`` are the groups' last tokens."""
        codes = np.empty(len(a) + len(b), np.int64)
        a_ends, b_ends = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_ends[a_last], b_ends[b_last] = 1, 1
        group_of_a, group_of_b = np.cumsum(a_ends) - a_ends, np.cumsum(b_ends) - b_ends
        codes[np.arange(len(a)) + np.r_[0, b_last + 1][group_of_a]] = a + a_ends * len(self.a_sizes)
        codes[np.arange(len(b)) + a_last[group_of_b] + 1] = 2 * len(self.a_sizes) + b + b_ends * len(self.b_sizes)
        return [self.written[c] for c in codes.tolist()]


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Numbers of the A tokens whose end is also a B token's; both come in order and end at the same place."""
    last = len(a_ends) - 1
    is_b_end = np.zeros(a_ends[last] + 1, bool)
    is_b_end[b_ends] = True
    cuts = [np.array([last])]
    low, high = np.array([-1]), np.array([last])  # stretches between two cuts
    while len(low):
        halves, reach = [], 0
        low, high = (x[high - low > 1] for x in (low, high))
        while len(low):
            away = np.arange(-reach, reach + 1)
            near = ((low + high) // 2)[:, None] + away
            inside = (near > low[:, None]) & (near < high[:, None])
            place = a_ends[np.where(inside, near, last)]
            distance = np.where(inside & is_b_end[place], np.abs(away), len(a_ends))
            best = distance.argmin(axis=1)
            row = np.arange(len(low))
            hit = distance[row, best] < len(a_ends)
            cut = near[row, best][hit]
            cuts.append(cut)
            halves += [(low[hit], cut), (cut, high[hit])]
            wider = ~hit & (high - low > 2 * reach + 2)  # ends further from the middle are left
            low, high, reach = low[wider], high[wider], 4 * reach or 1
        low, high = (np.concatenate([h[k] for h in halves]) if halves else np.zeros(0, np.int64) for k in (0, 1))
    return np.sort(np.concatenate(cuts))


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """Each number once, in order; sorting is several times faster here than the hashing of ``np.unique``."""
    numbers = np.sort(numbers)
    return numbers[np.r_[True, numbers[1:] != numbers[:-1]][:len(numbers)]]


def _aligned(model: Aligner, texts: list[str]) -> tuple[list[np.ndarray], list[str], list[np.ndarray]]:
    """Counts (A tokens, B tokens, groups), written groups and linked pairs of each text."""
    a, a_starts, b, b_starts = model.encode(texts)
    if not len(a):
        return [np.zeros(len(texts), np.int64)] * 3, [""] * len(texts), [np.zeros(0, np.int64)] * len(texts)
    a_ends, b_ends = np.cumsum(model.a_sizes[a]), np.cumsum(model.b_sizes[b])
    a_last = shared_ends(a_ends, b_ends)  # every text ends with a cut
    b_last = np.searchsorted(b_ends, a_ends[a_last])
    strings, bounds = model.write(a, b, a_last, b_last), a_starts + b_starts
    groups = ["".join(strings[start:end])[:-1] for start, end in zip(bounds.tolist(), bounds[1:].tolist())]
    is_end = np.zeros(a_ends[-1] + 1, bool)
    is_end[a_ends] = is_end[b_ends] = True
    places = np.flatnonzero(is_end)  # two tokens overlap in just one stretch between neighbouring ends
    a_at, b_at = np.repeat(a.astype(np.int64), model.a_sizes[a]), np.repeat(b, model.b_sizes[b])  # the token of each byte
    pairs = a_at[places - 1] << 32 | b_at[places - 1]
    text_ends = np.r_[0, a_ends][a_starts]
    links = np.split(pairs, np.searchsorted(places, text_ends[1:-1], side="right"))
    return [np.diff(a_starts), np.diff(b_starts), np.diff(np.searchsorted(a_last, a_starts))], groups, links


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def align_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Every document (doc_id, text) with its groups of tokens, and rows that list the linked pairs of a block of documents.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``. ``links`` are places in the pairs of
    the document's ``block``, which stand in a row of their own: ``pairs`` (the
    A id times 2^32 and the B id) and in how many of its ``documents`` each is
    linked. Texts that are null, empty or not spelt by the tokens have no tokens
    and an empty string. Null doc_ids and repeated rows stay, each row counting
    as a document; other columns are left out; a very long text is a block.
    """

    def block_rows(number: int, ids: list, counts: list, groups: list[str], links: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(x) for x in links])
        pairs = _distinct(np.concatenate(links))
        places = np.searchsorted(pairs, np.concatenate(links))
        held = _distinct(places * len(links) + np.repeat(np.arange(len(links)), sizes)) // len(links)
        lists = lambda values, ends, kind: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))
        nulls, names = lambda n, kind: pa.nulls(n, kind), [field.split()[0] for field in ALIGNED.split(", ")]
        n = len(links)
        yield pa.RecordBatch.from_arrays([
            pa.array([number], pa.int64()), *(nulls(1, pa.int64()) for _ in range(4)), nulls(1, pa.string()), nulls(1, pa.list_(pa.int32())),
            lists(pairs, [0, len(pairs)], pa.int64()), lists(np.bincount(held, minlength=len(pairs)), [0, len(pairs)], pa.int32())], names)
        documents = pa.RecordBatch.from_arrays([
            pa.array(np.full(n, number)), pa.array(ids, pa.int64()), *(pa.array(np.concatenate(c), pa.int64()) for c in zip(*counts)),
            pa.array(groups, pa.string()), lists(places, np.r_[0, np.cumsum(sizes)], pa.int32()),
            nulls(n, pa.list_(pa.int64())), nulls(n, pa.list_(pa.int32()))], names)
        yield from (documents.slice(start, 500) for start in range(0, n, 500))

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, number = aligner(byte_path, piece_path), TaskContext.get().partitionId() << 32
        ids, counts, groups, links, size = [], [], [], [], 0
        for batch in pieces(batches, "text", 1 << 20):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            new_counts, new_groups, new_links = _aligned(model, texts)
            ids += batch.column("doc_id").to_pylist()
            counts.append(new_counts)
            groups += new_groups
            links += new_links
            size += sum(map(len, texts))
            if size >= BLOCK_BYTES:
                yield from block_rows(number, ids, counts, groups, links)
                ids, counts, groups, links, size, number = [], [], [], [], 0, number + 1
        if ids:
            yield from block_rows(number, ids, counts, groups, links)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair, the number of documents that hold it linked, and whether no other pair of its A id has more."""
    counts = (aligned.where(F.col("pairs").isNotNull())
              .select(F.explode(F.arrays_zip("pairs", "documents")).alias("p"))
              .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.documents").alias("documents")))
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a_id")).agg(F.max("documents").alias("highest"))
    return (counts.join(highest, F.shiftright("pair", 32) == F.col("a_id"))
            .select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best")))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """The documents of ``aligned`` with n_links, n_best (links by their A id's most usual pair) and count_sum over their links.

    ``counts`` is what ``pair_counts`` gives, of the same documents or of others
    that hold all their pairs. Both sides meet block by block, so no task holds
    the pairs of the whole corpus.
    """
    wanted = (aligned.where(F.col("pairs").isNotNull()).select("block", F.posexplode("pairs").alias("place", "pair"))
              .join(counts, "pair").select(F.col("block").alias("pair_block"), "place", "documents", "best"))
    documents = aligned.where(F.col("pairs").isNull()).drop("pairs", "documents")
    kept = [c for c in documents.columns if c not in ("block", "links")]
    schema = ", ".join([f"{c} {documents.schema[c].dataType.simpleString()}" for c in kept] + ["n_links long, n_best long, count_sum long"])

    def score(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        order = pairs.column("place").to_numpy()
        value, best = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        value[order], best[order] = pairs.column("documents").to_numpy(), pairs.column("best").to_numpy()
        links = rows.column("links").combine_chunks()
        ends = np.r_[0, np.cumsum(links.value_lengths().to_numpy(zero_copy_only=False))].astype(np.int64)
        places = links.flatten().to_numpy()
        sums = [np.diff(np.r_[0, np.cumsum(x[places])][ends]) for x in (best, value)]
        table = rows.select(kept)
        for name, column in zip(("n_links", "n_best", "count_sum"), (np.diff(ends), *sums)):
            table = table.append_column(name, pa.array(column, pa.int64()))
        return table

    return documents.groupBy("block").cogroup(wanted.groupBy("pair_block")).applyInArrow(score, schema)
