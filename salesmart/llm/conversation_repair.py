"""Mending the structure of conversations at the least cost.

A conversation should be an optional system turn and then pairs of a user's
and an assistant's turn, without blank, repeated or cut-off turns. The edits
are K (keep), R (give the turn the role that fits), D (delete) and I (insert
an empty turn).

What a turn may cost depends only on its role and fault, so a conversation is
first written as one letter a turn. Conversations with the same ending share
the states of an automaton that is read from the end: sorted by their reversed
letters, each follows the one it shares most with, and only states that the
last one lacked are worked out. A state knows the least cost to the end, and
the edits that reach it, for each thing that the grammar may expect next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import stored

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs; keeping is free, a cut-off turn that stays costs extra

BLANKS = " \t\n\x0b\f\r"
LEGAL = {"su", "ua", "au"}
MUST_GO = "x"  # the letter of a blank or repeated turn; others are their role's, in capitals if cut off
OTHER = "o"

# What a conversation has had last; it may end at START and after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FITTING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
IMPOSSIBLE = (float("inf"), "", None)

SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, letters string"
AUDITS = SUMMARY.replace("letters", "audit") + ", cost long"
TURNS = "conv_id long, position long, edit string, role string, text string"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType], most: int = 2000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, most)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)


def _map_rows(df: DataFrame, function, schema: str) -> DataFrame:
    """``function`` over the rows of each partition, in their order and without holding them all."""
    names, kinds = zip(*(field.split(" ") for field in schema.split(", ")))
    types = [pa.int64() if kind == "long" else pa.string() for kind in kinds]
    return df.mapInArrow(lambda batches: _batches(function(_rows(batches)), names, types), schema)


def _turns(conversations: DataFrame) -> DataFrame:
    """The rows with what their order needs; null roles and texts count as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"), F.md5(text).alias("text_sum"))


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in one partition each, sorted by turn, nulls first; of one turn's rows, equal ones stand together."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text_sum")


def _summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Counts and letters of each conversation."""
    for conv_id, turns in groupby(rows, itemgetter(0)):
        letters, illegal, before = [], 0, None
        blank = duplicate = truncated = distinct = 0
        lowest = highest = None
        for _, turn, initial, end, repeated in turns:
            if turn is not None and turn != highest:
                distinct, highest = distinct + 1, turn
                lowest = turn if lowest is None else lowest
            illegal += before is not None and before + initial not in LEGAL
            before = initial
            letter = initial if initial in ("s", "u", "a") else OTHER
            if not end or repeated:
                blank, duplicate = blank + (not end), duplicate + bool(end)
                letter = MUST_GO
            elif end not in ".!?":
                truncated += 1
                letter = letter.upper()
            letters.append(letter)
        gaps = 0 if highest is None else highest - lowest + 1 - distinct
        yield conv_id, gaps, blank, duplicate, truncated, illegal, "".join(letters)


def _with_inserts(plain: list[tuple]) -> tuple:
    """The best way on for each state, once turns may be put in here as well. An entry is cost, edit and the entry after it."""
    best = list(plain)
    for state in (USER, ASSISTANT, START, SYSTEM):  # a second insert in a row can only pay off for the last two
        after = (plain if state in ROLES else best)[FITTING[state]]
        best[state] = min(plain[state], (after[0] + INSERT, "I", after), key=itemgetter(0, 1))
    return tuple(best)


END = _with_inserts([(0, "", None), IMPOSSIBLE, IMPOSSIBLE, (0, "", None)])


def _before(letter: str, rest: tuple) -> tuple:
    """The automaton's state for a turn in front of ``rest``. Of equally cheap ways, the first letter tells the smaller: no two share it."""
    ways = []
    for state in range(4):
        options = [(rest[state][0] + DELETE, "D", rest[state])]
        if letter != MUST_GO:
            extra = TRUNCATED if letter.isupper() else 0
            fitting = rest[FITTING[state]]
            options.append((fitting[0] + RELABEL + extra, "R", fitting))
            role = letter.lower()
            if role == "s" and state == START:
                options.append((rest[SYSTEM][0] + extra, "K", rest[SYSTEM]))
            elif role in "ua" and role == ROLES[FITTING[state]][0]:
                options.append((fitting[0] + extra, "K", fitting))
        ways.append(min(options, key=itemgetter(0, 1)))
    return _with_inserts(ways)


def _audits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The cheapest edits of each conversation; the rows come sorted by their reversed letters."""
    states, last = [END], ""
    for conv_id, *counts, reversed_letters in rows:
        shared = len(commonprefix((last, reversed_letters)))
        del states[shared + 1:]
        for letter in reversed_letters[shared:]:
            states.append(_before(letter, states[-1]))
        last = reversed_letters
        entry, edits = states[-1][START], []
        cost = entry[0]
        while entry is not None:
            edits.append(entry[1])
            entry = entry[2]
        yield conv_id, *counts, "".join(edits), cost


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conv_id of (conv_id, turn, role, text): its faults, and the cheapest edits that mend it.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` (role and
    text stand earlier) and ``truncated`` (no end mark) the turns by their
    first fault, ``illegal`` the neighbours whose roles may not follow each
    other. ``audit`` holds the edits in order, the smallest string of equally
    cheap ones, and ``cost`` what they cost. Null texts are blank, null roles
    fit nowhere, null turn numbers come first, a null conv_id is a
    conversation of its own, repeated rows are duplicates, and other columns
    are left out. Texts are neither held nor sorted here, only their checksums.
    """
    seen = Window.partitionBy("conv_id", "role", "text_sum").orderBy("turn")
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    marked = (_turns(conversations).select("conv_id", "turn", "role", "text_sum", end.alias("end")).repartition("conv_id")
              .withColumn("repeated", F.row_number().over(seen) > 1)
              .sortWithinPartitions("conv_id", "turn", "role", "text_sum", "repeated"))
    summaries = stored(_map_rows(marked.select("conv_id", "turn", F.left("role", F.lit(1)), "end", "repeated"), _summaries, SUMMARY))
    # The conv_id splits a very common ending over several tasks.
    by_ending = (summaries.withColumn("letters", F.reverse("letters")).repartitionByRange("letters", "conv_id")
                 .sortWithinPartitions("letters"))
    return _map_rows(by_ending, _audits, AUDITS).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns that an audit leaves; in each conversation, it comes before them."""
    for conv_id, group in groupby(rows, itemgetter(0)):
        before, position = "", 0
        for edit in next(group)[1]:
            role, text = next(group)[2:] if edit != "I" else (None, "")
            if edit == "D":
                continue
            if edit != "K":
                role = "assistant" if before == "u" else "user"
            yield conv_id, position, edit, role, text
            before, position = role[:1], position + 1


def repair_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The mended conversations, one row per turn: conv_id, position from 0, edit, role and text.

    ``audits`` is what ``audit_conversations`` says of the same rows. Each
    partition holds whole conversations in order. Long ones are read turn by
    turn, never held as a whole.
    """
    plans = audits.select("conv_id", F.lit(0).alias("kind"), "audit")
    turns = _turns(conversations).withColumn("kind", F.lit(1))
    ordered = _in_order(turns.unionByName(plans, allowMissingColumns=True), "kind")
    return _map_rows(ordered.select("conv_id", "audit", "role", "text"), _edited, TURNS)


def _checksums(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, turns in groupby(rows, itemgetter(0)):
        total = hashlib.sha256()
        for _, position, _, role, text in turns:
            total.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        yield conv_id, total.hexdigest()


def conversation_checksums(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its ``role:text`` lines, to tell which conversations have changed.

    ``repaired`` comes straight from ``repair_conversations``, whose order this
    relies on. Conversations without turns have no row.
    """
    return _map_rows(repaired, _checksums, "conv_id long, sha256 string")
