"""Passages that near-repeat a passage of an earlier document.

Two passages that are alike enough share a long row of five-word runs without
a change. Of each row of that length, the run with the smallest hash is
picked, so both passages pick it. Around picked runs that several documents
have, all rows of that length, and all of a whole passage's, meet the earliest
equal one. So do picked runs that stand close together: where the text on one
side of a change also stands in one earlier document, and that on its other side
in another, the two sides together still lead to the document that has both.

Around such places, all runs of the two documents are compared, so words may
be put in, left out or replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .batches import joined, pieces, words
from .merges import mixed
from .storage import checkpointed

RUN = 5
#: Words that are read and compared as one piece of a source document.
PART = 64
#: With how many of the next shared runs each shared run is paired.
NEXT_HITS = 4
_STEP = 0x9E3779B97F4A7C15


def runs(word: np.ndarray) -> np.ndarray:
    """A hash of each run of five words, also of those that go from one text into the next."""
    n = max(0, len(word) - RUN + 1)
    run = np.zeros(n, np.uint64)
    for k in range(RUN):
        run = mixed(run + word[k:k + n] + np.uint64(k))
    return run


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the leftmost smallest value of each window of ``width`` values; the lowest bits don't count."""
    bits = np.uint64(int(width).bit_length())
    low = values >> bits << bits
    done = 1
    while done < min(width, len(values)):
        step = min(done, width - done)
        low = np.minimum(low[:len(low) - step], low[step:] + np.uint64(step))
        done += step
    return np.arange(len(low)) + (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def compact_windows(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """Rows (left, place, right, text): the value at ``place`` is the smallest, leftmost of equals, from left to right.

    Text k holds the values from ``starts[k]`` to before ``ends[k]``; only
    stretches of at least ``width`` count. The places are those that are
    smallest in some window of that width, as they alone reach so far.
    """
    long = np.flatnonzero(ends - starts >= width)
    if not len(long):
        return np.zeros((0, 4), np.int64)
    at = smallest_in_windows(values, width)
    valid = np.zeros(len(at) + 1, np.int8)
    np.add.at(valid, starts[long], 1)
    np.add.at(valid, ends[long] - width + 1, -1)
    places = np.unique(at[np.cumsum(valid[:-1]) > 0])
    size = (values[places] >> np.uint64(int(width).bit_length())).tolist()
    text = (np.searchsorted(starts[long], places, side="right") - 1).tolist()
    places, starts, ends = places.tolist(), starts[long].tolist(), ends[long].tolist()
    left, right, open_ = [0] * len(places), [0] * len(places), []
    for k, place in enumerate(places):
        while open_ and (text[open_[-1]] != text[k] or size[open_[-1]] > size[k]):
            j = open_.pop()
            right[j] = (place if text[j] == text[k] else ends[text[j]]) - 1
        left[k] = places[open_[-1]] + 1 if open_ else starts[text[k]]
        open_.append(k)
    for j in open_:
        right[j] = ends[text[j]] - 1
    return np.array([left, places, right, long[text]]).T


def sure_runs(least_words: int) -> int:
    """How many runs in a row two passages of ``least_words`` words share at least, if they are 0.8 alike.

    Each place where they differ costs either side four runs or more, so
    passages that differ in k places share at least 32 k runs, in k + 1 rows.
    """
    n = least_words - RUN + 1
    return min(n, *(int(np.ceil(max(32 * k, 0.8 * (n + 4 * k)) / (k + 1))) for k in range(1, n + 1)))


def word_hashes(docs: DataFrame) -> DataFrame:
    """doc_id and ``words``, a hash of 32 bits for each word: shorter than the text where documents have to move."""

    def find(batches):
        for batch in pieces(batches, "text", 1 << 20):
            word, _, _, owner = words(*joined(batch.column("text")))
            data, first = word.astype(np.uint32).tobytes(), np.searchsorted(owner, np.arange(batch.num_rows + 1)) * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([data[a:b] for a, b in zip(first, first[1:])], pa.binary())], ["doc_id", "words"])

    return docs.mapInArrow(find, "doc_id long, words binary")


def seeds(docs: DataFrame, width: int) -> DataFrame:
    """run, doc_id and place of the runs that are the smallest of ``width`` in a row, and how many runs to either side are larger."""

    def find(batches):
        for batch in pieces(batches, "text", 1 << 20):
            text, starts = joined(batch.column("text"))
            word, _, _, owner = words(text, starts)
            first = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            run = runs(word.astype(np.uint32).astype(np.uint64))
            left, at, right, text_no = compact_windows(run, first[:-1], np.maximum(first[:-1], first[1:] - RUN + 1), width).T
            yield pa.RecordBatch.from_arrays([pa.array(run[at].view(np.int64)), batch.column("doc_id").take(pa.array(text_no)), *(pa.array(x.astype(np.int32)) for x in (at - first[text_no], at - left, right - at))],
                                             ["run", "doc_id", "place", "before", "after"])

    return docs.mapInArrow(find, "run long, doc_id long, place int, before int, after int")


def rows_of_runs(docs: DataFrame, hits: DataFrame, widths: tuple[int, ...]) -> DataFrame:
    """A checksum of each row of so many runs whose smallest is among ``hits``, and one of each two hits that stand close together.

    Rows with the same smallest run travel as one ``bundle`` for every 16
    places that it can have in them: ``nth`` is its place in the first of
    ``checks``, which starts at ``place``; each next one starts a run earlier.
    """

    def find(batches):
        for batch in pieces(batches, "words", 1 << 19):
            data, starts = joined(batch.column("words"))
            first = starts // 4
            run = runs(data.view(np.uint32).astype(np.uint64))
            powers, inverse = (np.cumprod(np.full(len(run), x, np.uint64)) for x in (_STEP, pow(_STEP, -1, 2**64)))
            total = np.r_[np.uint64(0), np.cumsum(run * powers)]
            hits = batch.column("hits")
            text_no, hit = np.repeat(np.arange(batch.num_rows), hits.value_lengths().to_numpy()), hits.flatten()
            place, before, after = (hit.field(c).to_numpy().astype(np.int64) for c in ("place", "before", "after"))
            smallest = run[place + first[text_no]]

            def bundles(key, of, nth, start, cuts, checks):
                lists = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(checks.astype(np.uint32).view(np.int32)))
                return pa.RecordBatch.from_arrays([pa.array(mixed(key).view(np.int64)), batch.column("doc_id").take(pa.array(text_no[of])), pa.array(nth.astype(np.int32)), pa.array(start.astype(np.int32)), lists],
                                                  ["bundle", "doc_id", "nth", "place", "checks"])

            for width in widths:
                least, most = np.maximum(width - 1 - after, 0), np.minimum(before, width - 1)
                n = np.maximum(most - least + 1, 0)
                of = np.repeat(np.arange(len(n)), n)
                nth = least[of] + np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
                at = place[of] - nth + first[text_no[of]]
                check = mixed((total[at + width] - total[at]) * inverse[at] + np.uint64(width)) >> np.uint64(32)
                opens = np.flatnonzero(np.diff(of * width + nth // 16, prepend=-1))
                key = smallest[of[opens]] + (width * width + nth[opens] // 16).astype(np.uint64)
                yield bundles(key, of[opens], nth[opens], (place[of] - nth)[opens], np.r_[opens, len(of)], check)
            for step in range(1, NEXT_HITS + 1):
                one, other = np.arange(max(0, len(place) - step)), np.arange(step, max(step, len(place)))
                close = (text_no[one] == text_no[other]) & (smallest[one] != smallest[other]) & (place[other] - place[one] <= max(widths))
                one, other = one[close], other[close]
                yield bundles(mixed(smallest[one]) + smallest[other], one, np.zeros(len(one)), place[one], np.arange(len(one) + 1), np.zeros(len(one)))

    lists = hits.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("place", "before", "after"))).alias("hits"))
    return word_hashes(docs).join(lists, "doc_id").select("doc_id", "words", "hits").mapInArrow(find, "bundle long, doc_id long, nth int, place int, checks array<int>")


def candidates(docs: DataFrame, least_words: int) -> DataFrame:
    """Stretches of words (first, last) that may repeat an earlier document ``source``, ``shift`` words further on."""
    holders = Window.partitionBy("run")
    shared = seeds(docs, sure_runs(least_words)).withColumns({"earliest": F.min("doc_id").over(holders), "latest": F.max("doc_id").over(holders)}).where("earliest < latest")
    rows = rows_of_runs(docs, shared, (sure_runs(least_words), least_words - RUN + 1)).repartition("bundle")
    rows = rows.select("bundle", "doc_id", "nth", "place", F.posexplode("checks").alias("k", "check")).select("bundle", (F.col("nth") + F.col("k")).alias("nth"), "check", "doc_id", (F.col("place") - F.col("k")).alias("place"))
    near = (rows.withColumn("first", F.min(F.struct("doc_id", "place")).over(Window.partitionBy("bundle", "nth", "check"))).where("doc_id > first.doc_id")
            .select("doc_id", "place", F.col("first.doc_id").alias("source"), (F.col("first.place") - F.col("place")).alias("shift")))
    return checkpointed(near.groupBy("doc_id", "source", "shift").agg(F.min(F.col("place") - 2 * least_words).alias("first"), F.max(F.col("place") + 2 * least_words + RUN - 1).alias("last")))


def source_parts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The word hashes of the wanted parts (source, part) of documents."""

    def cut(batches):
        for batch in pieces(batches, "words", 1 << 19):
            data, starts = joined(batch.column("words"))
            rows = [(doc_id, part, data[starts[i] + part * PART * 4:min(starts[i + 1], starts[i] + (part + 1) * PART * 4)].tobytes())
                    for i, (doc_id, parts) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("parts").to_pylist())) for part in parts]
            ids, part, hashes = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(part, pa.int64()), pa.array(hashes, pa.binary())], ["source", "part", "words"])

    lists = wanted.groupBy(F.col("source").alias("doc_id")).agg(F.collect_list("part").alias("parts"))
    return word_hashes(docs).join(lists, "doc_id").select("doc_id", "words", "parts").mapInArrow(cut, "source long, part long, words binary").dropDuplicates(["source", "part"])


def places_held(run: np.ndarray, expected: np.ndarray, held: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where each run stands among the ``held`` ones, which start at ``at``: the place nearest to the expected one, or -1."""
    order = np.lexsort((at, held))
    held, at = held[order], at[order]
    low, high = np.searchsorted(held, run), np.searchsorted(held, run, side="right")
    number = np.cumsum(np.r_[0, held[1:] != held[:-1]]) if len(held) else held.astype(np.int64)
    found = np.flatnonzero(high > low)
    low, high, wanted = low[found], high[found], np.clip(expected[found], 0, 2**31)
    after = np.searchsorted(number << 32 | at, number[low] << 32 | wanted)
    before, after = np.clip(after - 1, low, high - 1), np.clip(after, low, high - 1)
    out = np.full(len(run), -1)
    out[found] = np.where(wanted - at[before] <= at[after] - wanted, at[before], at[after])
    return out


def alike_stretches(place: np.ndarray, source_place: np.ndarray, least_words: int) -> list[tuple[int, int]]:
    """First word and end of all stretches, joined where they overlap, that begin and end with shared runs and are at least 0.8 alike.

    That is so where the shared runs are at least four times those that only
    one side has, which lie in the gaps between the shared ones.
    """
    if not len(place):
        return []
    gaps = np.diff(place) - 1 + np.abs(np.diff(source_place) - 1)
    total = np.arange(len(place)) - 4 * np.cumsum(np.r_[0, gaps])
    best_after = np.maximum.accumulate(total[::-1])[::-1]
    furthest = np.searchsorted(-best_after, 1 - total, side="right") - 1
    out: list[tuple[int, int]] = []
    for first, end in zip(place.tolist(), (place[furthest] + RUN).tolist()):
        if end - first >= least_words:
            if out and first <= out[-1][1]:
                out[-1] = out[-1][0], max(end, out[-1][1])
            else:
                out.append((first, end))
    return out


def repeated_stretches(word: np.ndarray, tests: list[dict], least_words: int) -> list[tuple[int, int, int]]:
    """(first word, end, source) of the stretches that near-repeat a source; each test holds the shifts and words to try."""
    out = []
    word = word.astype(np.uint32).astype(np.uint64)
    for t in tests:
        parts = sorted(t["parts"], key=lambda p: p["part"])
        pieces_held = [np.frombuffer(p["words"], np.uint32).astype(np.uint64) for p in parts]
        at = np.concatenate([p["part"] * PART + np.arange(len(w)) for p, w in zip(parts, pieces_held)])
        held = runs(np.concatenate(pieces_held))
        whole = at[RUN - 1:] - at[:len(held)] == RUN - 1
        held, at = held[whole], at[:len(held)][whole]
        first = max(t["first"], 0)
        run = runs(word[first:t["last"] + 1])
        place = first + np.arange(len(run))
        drift = max(least_words, (t["last"] - first) // 4)  # more words than this can't be put in or left out
        shifts = np.sort(t["shifts"])
        for near in np.split(shifts, np.flatnonzero(np.diff(shifts) > drift) + 1):
            source_place = places_held(run, place + int(np.median(near)), held, at)
            shift = source_place - place
            shared = (source_place >= 0) & (shift >= near[0] - drift) & (shift <= near[-1] + drift)
            out += [(a, b, t["source"]) for a, b in alike_stretches(place[shared], source_place[shared], least_words)]
    return sorted(set(out))


def without_repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``docs`` (doc_id, text and any others) with repeated passages cut out of ``text``, and ``passages``.

    A passage of at least ``least_words`` words goes if its runs of five words
    are at least 0.8 alike (shared ones by all) with those of a passage in a
    document with a smaller doc_id, which keeps it. It begins and ends with
    shared runs. ``passages`` lists first word, end and source of each. Texts
    without any stay as they are, and so do null texts and documents without
    an id. Repeated rows are treated alike.
    """
    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    tests = candidates(own, least_words)
    span = F.sequence(F.floor(F.greatest(F.col("first") + F.col("shift"), F.lit(0)) / PART), F.floor(F.greatest(F.col("last") + F.col("shift"), F.lit(0)) / PART))
    pairs = tests.groupBy("doc_id", "source").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.collect_set("shift").alias("shifts"),
                                                  F.array_distinct(F.flatten(F.collect_list(span))).alias("parts"))
    needs = pairs.withColumn("part", F.explode("parts")).drop("parts")
    parts = source_parts(own, needs.select("source", "part").distinct())
    each = needs.join(parts, ["source", "part"]).repartition("doc_id").groupBy("doc_id", "source").agg(*(F.first(c).alias(c) for c in ("first", "last", "shifts")), F.collect_list(F.struct("part", "words")).alias("parts"))
    names = [c for c in docs.columns if c != "passages"]
    tested_id, tested = (c + "_" * max(map(len, names)) for c in ("id", "tests"))  # longer than any name in use
    lists = each.groupBy(F.col("doc_id").alias(tested_id)).agg(F.collect_list(F.struct("source", "shifts", "first", "last", "parts")).alias(tested))
    at = names.index("text")

    def cut(batches):
        for batch in pieces(batches, "text", 1 << 20):
            texts, found = batch.column(at).to_pylist(), []
            for i, tests in enumerate(batch.column(len(names)).to_pylist()):
                spans = []
                if tests:
                    text = texts[i].encode()
                    word, begin, end, _ = words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
                    spans = repeated_stretches(word, tests, least_words)
                    kept, after = [], 0
                    for a, b, _ in spans:
                        if begin[a] > after:
                            kept.append(text[after:begin[a]])
                        after = max(after, int(end[b - 1]))
                    texts[i] = b"".join([*kept, text[after:]]).decode() if spans else texts[i]
                found.append([{"first_word": a, "end": b, "source": s} for a, b, s in spans])
            columns = [pa.array(texts, pa.string()) if k == at else c for k, c in enumerate(batch.columns[:-1])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.list_(pa.struct([("first_word", pa.int64()), ("end", pa.int64()), ("source", pa.int64())])))],
                                             [*names, "passages"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(names).schema)
    return docs.select(names).join(lists, F.col("doc_id") == F.col(tested_id), "left").drop(tested_id).mapInArrow(cut, schema + ", passages array<struct<first_word: long, end: long, source: long>>")
