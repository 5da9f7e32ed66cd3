"""Near-duplicate documents by weighted MinHash signatures.

A document is the collection of its runs of five words, each weighted by how
often it occurs. Hashed darts fall on the regions that the weights span; each
coordinate of the signature keeps its earliest dart. Most darts miss a
document, so a signature costs little more than reading the text. Two
signatures agree in a coordinate as often as their documents are alike.

Documents that agree in a whole band of coordinates are compared word run by
word run, and linked from a likeness of 0.8 on. Equal texts are one from the
start. In a band, each is first compared with the first one only, and where that
leaves several groups, with a few leaders of other groups than its own. Where that leaves a band in several groups, its documents meet
again by their rarest word runs: two texts that are alike enough share one of
these for certain, so no link between the groups is lost.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .batches import joined, pieces, words
from .components import connected_components
from .merges import mixed
from .storage import checkpointed, stored

RUN = 5
BANDS, ROWS = 16, 4
#: Documents of each band that all others in it are compared with at first.
LEADERS = 8


def sort_each(values: np.ndarray, owner: np.ndarray) -> None:
    """Sorts the values of each text in place; a text's values lie together."""
    cuts = np.flatnonzero(owner[1:] != owner[:-1]) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)]):
        values[a:b].sort()


def word_runs(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each run of five words; a shorter text has one run, one without words none.

    A run that occurs again in its text gets another hash each time, so plain
    counts of equal hashes respect how often runs occur.
    """
    word, _, _, owner = words(text, starts)
    if not len(word):
        return word, owner
    run = np.zeros(len(word), np.uint64)
    for k in range(RUN):
        same = np.zeros(len(word), bool)
        same[:len(word) - k] = owner[k:] == owner[:len(word) - k]
        run = mixed(run + np.where(same, np.roll(word, -k), np.uint64(0)) + np.uint64(k))
    first = np.r_[True, owner[1:] != owner[:-1]]
    whole = np.zeros(len(word), bool)
    whole[:max(0, len(word) - RUN + 1)] = owner[RUN - 1:] == owner[:max(0, len(word) - RUN + 1)]
    keep = whole | first
    run, owner = run[keep], owner[keep]
    sort_each(run, owner)
    new = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (owner[1:] != owner[:-1])])
    nth = np.arange(len(run)) - np.repeat(new, np.diff(new, append=len(run)))
    return mixed(run + nth.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)), owner


def signatures(runs: np.ndarray, owner: np.ndarray, documents: int, size: int) -> np.ndarray:
    """For each document and coordinate, the time of the earliest dart; infinite without runs.

    Darts hit the unit region of each run at hashed times, on average one for
    each unit of time. A document is first watched until its regions have
    together caught enough darts for all coordinates, then longer if one is
    still empty.
    """
    out = np.full(documents * size, np.inf)
    weight = np.bincount(owner, minlength=documents)
    until = size * (np.log(size) + 2) / np.maximum(weight, 1)
    number = np.zeros(len(runs), np.uint64)
    wait = lambda i: -np.log((mixed(runs[i] ^ mixed(number[i] * np.uint64(2) + np.uint64(1))) >> np.uint64(11)).astype(np.float64) * 2**-53 + 2**-54)
    time = wait(np.arange(len(runs)))
    active = np.arange(len(runs))
    while len(active):
        active = active[time[active] <= until[owner[active]]]
        if len(active):
            coordinate = (mixed(runs[active] + mixed(number[active] * np.uint64(2))) % np.uint64(size)).astype(np.int64)
            np.minimum.at(out, owner[active] * size + coordinate, time[active])
            number[active] += np.uint64(1)
            time[active] += wait(active)
        else:
            open_ = np.isinf(out.reshape(documents, size)).any(1) & (weight > 0)
            until[open_] *= 2
            active = np.flatnonzero(open_[owner])
    return out.reshape(documents, size)


def band_keys(documents: DataFrame) -> DataFrame:
    """doc_id, a checksum of the text and the hashes of its signature's bands."""

    def sign(batches):
        for batch in pieces(batches, "text", 1 << 20):
            texts = batch.column("text")
            text, starts = joined(texts)
            times = signatures(*word_runs(text, starts), len(texts), BANDS * ROWS)
            bands = mixed(times.view(np.uint64)).reshape(len(texts), BANDS, ROWS)
            keys = np.arange(BANDS, dtype=np.uint64)[None, :]
            for k in range(ROWS):
                keys = mixed(keys + bands[:, :, k])
            none = np.isinf(times[:, 0])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS), pa.array(keys.view(np.int64).ravel()), mask=pa.array(none))
            sums = [hashlib.md5(t or b"").digest() for t in texts.cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sums, pa.binary()), lists], ["doc_id", "text_sum", "bands"])

    return documents.mapInArrow(sign, "doc_id long, text_sum binary, bands array<long>")


def candidate_pairs(nodes: DataFrame, most: int) -> DataFrame:
    """Pairs (a, b), a < b, of nodes that agree in a band but not in their ``component``: each node with the band's first ``most``."""
    buckets = nodes.select("node", "component", F.explode("bands").alias("band"))
    order = Window.partitionBy("band").orderBy("node")
    leaders = buckets.withColumn("n", F.row_number().over(order)).where(F.col("n") <= most).select("band", F.col("node").alias("a"), F.col("component").alias("a_component"))
    return buckets.withColumnRenamed("node", "b").join(leaders, "band").where("a < b AND component <> a_component").select("a", "b").distinct()


def sorted_runs(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The word runs of every node in ``pairs``."""

    def runs_of(batches):
        for batch in pieces(batches, "text", 1 << 20):
            text, starts = joined(batch.column("text"))
            runs, owner = word_runs(text, starts)
            sort_each(runs, owner)
            cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1)) * 8
            data = runs.tobytes()
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())], ["node", "runs"])

    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return checkpointed(documents.join(needed, "node").select("node", "text").mapInArrow(runs_of, "node long, runs binary"))


def compared(pairs: DataFrame, runs: DataFrame, least: float) -> DataFrame:
    """``pairs`` with the exact likeness of their word runs, without those whose lengths rule out ``least``.

    Two texts are at most as alike as the shorter is long beside the longer, so
    the runs of such pairs needn't move.
    """

    def compare(batches):
        for batch in batches:
            out = []
            for x, y in zip(batch.column("runs_a"), batch.column("runs_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                out.append(shared / max(1, len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(out, pa.float64())], ["a", "b", "likeness"])

    side = lambda c: runs.select(F.col("node").alias(c), F.col("runs").alias(f"runs_{c}"))
    size_b = runs.select(F.col("node").alias("b"), F.length("runs").alias("size_b"))
    alike = F.least(F.length("runs_a"), "size_b") / F.greatest(F.length("runs_a"), "size_b") >= least
    return pairs.join(size_b, "b").join(side("a"), "a").where(alike).join(side("b"), "b").select("a", "b", "runs_a", "runs_b").mapInArrow(compare, "a long, b long, likeness double")


def _grouped(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    return nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def pairs_beyond_leaders(nodes: DataFrame, groups: DataFrame, sorted_runs: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b), a < b, that may still link different ``groups`` within bands of more nodes than leaders serve.

    With all runs ordered from rare to frequent, two texts of a likeness of
    ``least`` share one among the first 1 - ``least`` of either. Such a run
    brings together the nodes outside its largest group with all others, so
    neither a large group nor a frequent passage yields all its pairs.
    The first run that two texts share must leave both enough runs for that
    likeness.
    """

    def single_runs(batches):
        for batch in pieces(batches, "runs", 1 << 20):
            runs, starts = joined(batch.column("runs"))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(starts) // 8)
            yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(owner)), pa.array(runs.view(np.int64))], ["node", "run"])

    buckets = _grouped(nodes, groups).select("node", "component", F.explode("bands").alias("band"))
    apart = buckets.groupBy("band").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    open_nodes = buckets.join(apart.where((F.col("n") > LEADERS + 1) & (F.col("low") < F.col("high"))), "band", "left_semi").select("node", "component").distinct()
    open_nodes = checkpointed(open_nodes)
    runs = stored(sorted_runs.join(open_nodes, "node", "left_semi").select("node", "runs").mapInArrow(single_runs, "node long, run long"))
    ordered = runs.join(runs.groupBy("run").agg(F.count("*").alias("n")), "run").groupBy("node").agg(F.sort_array(F.collect_set(F.struct("n", "run"))).alias("runs"))
    rarest = F.slice("runs", F.lit(1), (F.size("runs") - F.ceil(F.size("runs") * least - 1e-6) + 1).cast("int"))
    keyed = stored(ordered.select("node", F.size("runs").alias("size"), F.posexplode(rarest).alias("place", "r")).where("r.n > 1")
                   .select("node", "r.run", (F.col("size") - F.col("place")).alias("left"), "size").join(open_nodes, "node"))
    largest = (keyed.groupBy("run", "component").agg(F.count("*").alias("n")).groupBy("run")
               .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("groups")).where("groups > 1").select("run", "largest"))
    outside = keyed.join(largest, "run").where("component <> largest").select("run", F.col("node").alias("x"), F.col("component").alias("x_component"), F.col("left").alias("x_left"), F.col("size").alias("x_size"))
    enough = F.least("left", "x_left") >= (F.col("size") + F.col("x_size")) * (least / (1 + least)) - 1e-6
    return (outside.join(keyed, "run").where((F.col("component") != F.col("x_component")) & enough)
            .select(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b")).distinct())


def _own_id():
    """The doc_id, or a negative number drawn from the text."""
    text_sum = F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit(""))))
    return F.coalesce(F.col("doc_id").cast("long"), -1 - F.pmod(F.xxhash64(text_sum), F.lit(2**62)))


def _groups(docs: DataFrame, least: float) -> DataFrame:
    own = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    signed = checkpointed(band_keys(own).withColumn("own", F.coalesce("doc_id", -1 - F.pmod(F.xxhash64("text_sum"), F.lit(2**62)))))
    first = signed.groupBy("text_sum").agg(F.min("own").alias("node"))
    nodes = checkpointed(signed.join(first, "text_sum").select("doc_id", "own", "node", F.when(F.col("own") == F.col("node"), F.col("bands")).alias("bands")))
    banded, texts = nodes.where("bands IS NOT NULL").dropDuplicates(["node"]), own.withColumn("node", _own_id())
    pairs = checkpointed(candidate_pairs(banded.withColumn("component", F.col("node")), 1))
    runs = sorted_runs(pairs, texts)  # of all nodes that share a band, so of those in later pairs too
    linked = lambda pairs: checkpointed(compared(pairs, runs, least).where(F.col("likeness") >= least).select("a", "b").distinct())
    links = linked(pairs)
    groups = connected_components(links)
    for further in (lambda: candidate_pairs(_grouped(banded, groups), LEADERS), lambda: pairs_beyond_leaders(banded, groups, runs, least)):
        untried = checkpointed(further().join(pairs, ["a", "b"], "left_anti"))
        more = linked(untried)
        if not more.isEmpty():
            links = links.unionByName(more)
            groups = connected_components(links)
        pairs = pairs.unionByName(untried)
    return nodes.join(groups, "node", "left").withColumn("group_id", F.coalesce("component", "node"))


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row for each document (doc_id, text): its group, and whether it is the one to keep.

    ``same_text_id`` is the smallest doc_id with the very same text,
    ``group_id`` the smallest that links between texts at least ``least``
    alike lead to, ``kept`` marks that one. A null text counts as empty; texts
    without words are only like equal ones. A document without an id takes
    part under a negative number drawn from its text. Repeated rows each get a
    row, all alike.
    """
    return _groups(docs, least).select("doc_id", F.col("node").alias("same_text_id"), "group_id", (F.col("own") == F.col("group_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with one row for each group of near copies: that of the smallest doc_id.

    Of repeated rows one stays. A document without an id goes only if it is
    like another.
    """
    kept = _groups(docs, least).where("own = group_id").select(F.col("own").alias("near_duplicate_key")).distinct()
    keyed = docs.withColumns({"near_duplicate_key": _own_id(), "near_duplicate_sum": F.md5(F.coalesce("text", F.lit("")))})
    return (keyed.join(kept, "near_duplicate_key", "left_semi").dropDuplicates(["near_duplicate_key", "near_duplicate_sum"])
            .drop("near_duplicate_key", "near_duplicate_sum"))
