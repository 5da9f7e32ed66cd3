"""Byte strings that occur again later in a corpus, found through suffix arrays.

Every string of 100 bytes picks a seed: the place in it whose short hash is
smallest. Equal strings pick equal seeds, so only texts around seeds that
occur twice can repeat. Neighbouring strings with one seed form a stretch; a
stretch that occurs whole earlier is settled by its checksum. What differs
only in part, at the borders of repeats, is cut out, brought together by seed
and sorted.

The suffix array is built in two stages. Only suffixes smaller than their
successor are sorted directly; scanning them bucket by bucket puts all others
in place. Repeats are neighbours there with a common prefix of 100 bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import joined, pieces
from .merges import mixed
from .passage_dedup import smallest_in_windows
from .storage import stored

SEED = 24
#: Stretches sorted together in one suffix array, about 130 bytes each: on average, and at most for one seed.
USUAL, STRETCHES = 5_000, 20_000
_STEP = 0x9E3779B97F4A7C15


def eights(text: np.ndarray, order: str = "<") -> np.ndarray:
    """At each place, the eight bytes from there on as one number; zeros follow the end."""
    padded = np.zeros(len(text) + 8, np.uint8)
    padded[:len(text)] = text
    return np.ndarray((len(text),), order + "u8", padded, strides=(1,))


def stretches(text: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Seed, checksum, first place and number of the strings that share a seed, and their text's number."""
    none = np.zeros(0, np.int64)
    if len(text) < width:
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    eight = eights(text)
    n = len(text) - SEED + 1
    gram = mixed(eight[:n] + mixed(eight[8:n + 8] + mixed(eight[16:n + 16])))
    seed_at = smallest_in_windows(gram, width - SEED + 1)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:len(seed_at)]
    valid = np.arange(len(seed_at)) + width <= starts[owner + 1]
    begin = np.flatnonzero(valid & np.r_[True, (seed_at[1:] != seed_at[:-1]) | (owner[1:] != owner[:-1])])
    change = np.r_[np.flatnonzero((seed_at[1:] != seed_at[:-1]) | (owner[1:] != owner[:-1]) | (valid[1:] != valid[:-1])) + 1, len(seed_at)]
    count = change[np.searchsorted(change, begin, side="right")] - begin
    powers = np.cumprod(np.full(n, _STEP, np.uint64))
    inverse = np.cumprod(np.full(n, pow(_STEP, -1, 2**64), np.uint64))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(gram * powers, out=total[1:])
    check = mixed((total[begin + count + width - SEED] - total[begin]) * inverse[begin] + count.astype(np.uint64))
    return gram[seed_at[begin]], check, begin - starts[owner[begin]], count, owner[begin]


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a byte later; the last is not."""
    change = np.r_[np.flatnonzero(text[1:] != text[:-1]), len(text) - 1]
    rises = np.r_[text[change[:-1] + 1] > text[change[:-1]], False]
    return np.repeat(rises, np.diff(np.r_[-1, change]))


def sorted_directly(text: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` by the ``depth`` bytes from each on; places with all of them equal stay neighbours."""
    eight = eights(text, ">")
    at = lambda p, d: eight[np.minimum(p + d, len(text) - 1)].astype(np.uint64) * (p + d < len(text))
    first = at(places, 0)
    order = np.argsort(first, kind="stable")
    places, first = places[order], first[order]
    group = np.cumsum(np.r_[False, first[1:] != first[:-1]])
    open_ = np.arange(len(places))
    for d in range(8, depth, 8):
        size = np.bincount(group[open_]) if len(open_) else np.zeros(0, int)
        open_ = open_[size[group[open_]] > 1]
        if not len(open_):
            break
        p, g = places[open_], group[open_]
        differ = np.zeros(len(p), bool)
        for e in range(d, depth, 8):
            key = at(p, e)
            differ[1:] |= (key[1:] != key[:-1]) & (g[1:] == g[:-1])
        mixed_groups = np.bincount(g, weights=differ) > 0
        open_ = open_[mixed_groups[g]]
        p, g = places[open_], group[open_]
        key = at(p, d)
        order = np.lexsort((key, g))
        places[open_], key = p[order], key[order]
        new = np.zeros(len(open_), bool)
        new[1:] = (key[1:] != key[:-1]) & (g[1:] == g[:-1])
        split = np.cumsum(new)  # a group splits into numbers of their own, after all that exist
        group[open_] = np.unique(g * (split[-1] + 1) + split, return_inverse=True)[1] + group.max() + 1
    return places


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All places of ``text``, ordered by at least the first ``depth`` bytes from each on."""
    rising = smaller_than_next(text)
    direct = sorted_directly(text, np.flatnonzero(rising), depth)
    cuts = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([len(text) - 1]))
    out = []
    for byte in range(256):
        queue, done = induced[byte], 0
        while done < len(queue):  # runs of one byte bring in further places of the same bucket
            before = queue[done] - 1
            before = before[before >= 0]
            before = before[(text[before] == byte) & ~rising[before]]
            if len(before):
                queue.append(before)
            done += 1
        bucket = np.concatenate([*queue, direct[cuts[byte]:cuts[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(text[before] > byte) & ~rising[before]]
        order = np.argsort(text[before], kind="stable")
        before = before[order]
        borders = np.flatnonzero(np.diff(text[before])) + 1
        for part in np.split(before, borders) if len(before) else []:
            induced[text[part[0]]].append(part)
    return np.concatenate(out)


def later_occurrences(text: np.ndarray, last_start: np.ndarray, rank: np.ndarray, width: int) -> np.ndarray:
    """Places whose ``width`` bytes also stand at a place of lower rank; ``last_start`` marks places where so many bytes belong together."""
    order = suffix_array(text, width)
    order = order[last_start[order]]
    eight = eights(text)
    same = np.ones(max(0, len(order) - 1), bool)
    for d in [*range(0, width - 8, 8), width - 8]:
        key = eight[order + d]
        same &= key[1:] == key[:-1]
    group = np.cumsum(np.r_[0, ~same]) if len(order) else np.zeros(0, int)
    lowest = np.full(group[-1] + 1 if len(group) else 0, np.iinfo(np.int64).max)
    np.minimum.at(lowest, group, rank[order])
    return order[rank[order] > lowest[group]]


def spans_of(places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of what strings at the sorted places cover, where they touch or overlap."""
    if not len(places):
        return places, places
    new = np.flatnonzero(np.r_[True, places[1:] > places[:-1] + width])
    return places[new], places[np.r_[new[1:] - 1, len(places) - 1]] + width


def repeated_in_stretches(cut: DataFrame, width: int) -> DataFrame:
    """Spans (doc_id, start, end) of the strings in ``cut`` (seed, doc_id, at, bytes) that also start earlier in it."""
    seeds = cut.groupBy("seed").agg(F.count("*").alias("n"))
    crowded = seeds.where(F.col("n") > STRETCHES).select("seed")
    groups = max(1, cut.count() // USUAL)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("at", "ascending")])
        text, starts = joined(table["bytes"].combine_chunks().cast(pa.binary()))
        length = np.diff(starts)
        place = np.arange(len(text))
        full = place + width <= np.repeat(starts[1:], length)
        found = np.sort(later_occurrences(text, full, place, width))
        row = np.searchsorted(starts, found, side="right") - 1
        at = table["at"].to_numpy()[row] + found - starts[row]
        new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)]) if len(found) else found
        last = np.r_[new[1:] - 1, len(found) - 1] if len(found) else found
        return pa.table({"doc_id": table["doc_id"].to_numpy()[row[new]], "start": at[new], "end": at[last] + width})

    def strings(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 5000):
                rows = batch.slice(k, 5000).to_pylist()
                out = [(hashlib.md5(r["bytes"][i:i + width]).digest(), r["doc_id"], r["at"] + i) for r in rows for i in range(len(r["bytes"]) - width + 1)]
                sums, ids, at = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array(sums, pa.binary()), pa.array(ids, pa.int64()), pa.array(at, pa.int64())], ["sum", "doc_id", "at"])

    spans = (cut.join(crowded, "seed", "left_anti").groupBy(F.pmod(F.xxhash64("seed"), F.lit(groups)).alias("together"))
             .applyInArrow(lambda table: compare(table), "doc_id long, start long, end long"))
    if crowded.isEmpty():
        return spans
    single = cut.join(crowded, "seed", "left_semi").select("doc_id", "at", "bytes").mapInArrow(strings, "sum binary, doc_id long, at long")
    earliest = single.groupBy("sum").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = single.join(earliest, "sum").where(F.struct("doc_id", "at") > F.col("first"))
    return spans.unionByName(later.select("doc_id", F.col("at").alias("start"), (F.col("at") + width).alias("end")))


def repeated_spans(docs: DataFrame, width: int) -> DataFrame:
    """Spans (doc_id, start, end) of bytes that strings of ``width`` bytes cover which also start earlier."""

    def find(batches):
        for batch in pieces(batches, "text", 1 << 17):  # small enough for the processor's cache
            text, starts = joined(batch.column("text"))
            seed, check, at, n, owner = stretches(text, starts, width)
            yield pa.RecordBatch.from_arrays([pa.array(seed.view(np.int64)), pa.array(check.view(np.int64)), batch.column("doc_id").take(pa.array(owner)),
                                              pa.array(at.astype(np.int64)), pa.array(n.astype(np.int32))], ["seed", "check", "doc_id", "at", "n"])

    found = docs.mapInArrow(find, "seed long, check long, doc_id long, at long, n int")
    twice = found.groupBy("seed").agg(F.count("*").alias("c")).where("c > 1").select("seed")
    hits = stored(found.join(twice, "seed"))
    firsts = stored(hits.groupBy("seed", "check", "n").agg(F.min(F.struct("doc_id", "at")).alias("first")))
    copies = hits.join(firsts, ["seed", "check", "n"]).where(F.struct("doc_id", "at") > F.col("first"))
    whole = copies.select("doc_id", F.col("at").alias("start"), (F.col("at") + F.col("n") + width - 1).alias("end"))
    varied = firsts.groupBy("seed").agg(F.count("*").alias("c")).where("c > 1").select("seed")
    wanted = (firsts.join(varied, "seed").select("seed", "n", "first.*").groupBy("doc_id").agg(F.collect_list(F.struct("seed", "at", "n")).alias("parts")))

    def cut_out(batches):
        for batch in pieces(batches, "text", 1 << 20):
            rows = [(p["seed"], i, p["at"], text[p["at"]:p["at"] + p["n"] + width - 1])
                    for i, text, parts in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), batch.column("parts").to_pylist()) for p in parts]
            seed, ids, at, text = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(seed, pa.int64()), pa.array(ids, pa.int64()), pa.array(at, pa.int64()), pa.array(text, pa.binary())], ["seed", "doc_id", "at", "bytes"])

    cut = stored(docs.join(wanted, "doc_id").select("doc_id", "text", "parts").mapInArrow(cut_out, "seed long, doc_id long, at long, bytes binary"))
    return whole.unionByName(repeated_in_stretches(cut, width))


def without_repeated_strings(docs: DataFrame, width: int = 100) -> DataFrame:
    """What is left of each document (doc_id, text) as bytes, and how much went.

    A byte goes if a string of ``width`` bytes that covers it also starts
    earlier: in a document of smaller doc_id, or before it in the same. All
    strings are judged on the documents as given. ``kept`` holds the remaining
    UTF-8 bytes. A null text counts as empty. Repeated rows count as one
    document, and each gets the row; documents without an id stay whole.
    """
    own = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    single = own.where(f"doc_id IS NOT NULL AND octet_length(text) >= {width}")
    spans = repeated_spans(single, width).groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def remove(batches):
        for batch in pieces(batches, "text", 1 << 20):
            rows = []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans")):
                gone = np.zeros(len(text) + 1, np.int32)
                if spans.is_valid:
                    np.add.at(gone, np.minimum(spans.values.field("start").to_numpy(), len(text)), 1)
                    np.add.at(gone, np.minimum(spans.values.field("end").to_numpy(), len(text)), -1)
                    gone = np.cumsum(gone)
                away = gone[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~away].tobytes()
                rows.append((len(text), len(text) - len(kept), int((away & ~np.r_[False, away[:-1]]).sum()) if len(text) else 0, kept))
            total, removed, runs, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (own.join(spans, F.col("doc_id") == F.col("cut_id"), "left").drop("cut_id")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
