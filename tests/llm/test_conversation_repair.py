import hashlib
import random
import re
from itertools import product

from salesmart.llm.conversation_repair import audit_conversations, conversation_checksums, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, audit string"


def table(spark, rows):
    """Made-up turns, with columns whose names clash with results."""
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(3)


def repaired(spark, rows):
    turns = table(spark, rows)
    audits = audit_conversations(turns)
    result = repair_conversations(turns, audits)
    texts = {}
    for r in sorted(result.collect(), key=lambda r: (r.conv_id is None, r.conv_id or 0, r.position)):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    return {r.conv_id: r for r in audits.collect()}, texts, dict(map(tuple, conversation_checksums(result).collect()))


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    return found


def applied(edits, turns, found):
    """Cost and result of some edits, or None if they don't fit the turns or the grammar; R and I take every role in turn."""
    cost, i, kept = 0, 0, []
    for edit in edits:
        if edit == "I":
            cost, kept = cost + 3, kept + [(None, "")]
            continue
        if i == len(turns) or edit != "D" and found[i] in ("blank", "duplicate"):
            return None
        cost += {"K": 0, "R": 3, "D": 4}[edit] + 3 * (edit != "D" and found[i] == "truncated")
        if edit != "D":
            kept = kept + [(turns[i][0] if edit == "K" else None, turns[i][1])]
        i += 1
    if i < len(turns):
        return None
    for roles in product(("user", "assistant"), repeat=sum(role is None for role, _ in kept)):
        free = iter(roles)
        whole = [(next(free) if role is None else role, text) for role, text in kept]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in whole)):
            return cost, whole
    return None


def test_audits_are_the_cheapest_of_all_edits(spark):
    draw = random.Random(3)
    conversations = {i: [(draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), draw.choice(["Yes.", "Yes.", "No!", "cut off", " \n", "Why? "]))
                         for _ in range(draw.randrange(1, 5))] for i in range(80)}
    audits, texts, sums = repaired(spark, [(i, t, role, text) for i, turns in conversations.items() for t, (role, text) in enumerate(turns)])
    assert audits.keys() == conversations.keys()
    for i, turns in conversations.items():
        found = faults(turns)
        ways = [(way[0], "".join(edits), way[1]) for n in range(len(turns), len(turns) + 3)
                for edits in product("DIKR", repeat=n) if (way := applied(edits, turns, found))]
        cost, edits, whole = min(ways, key=lambda way: way[:2])
        assert (audits[i].cost, audits[i].audit) == (cost, edits)
        assert texts.get(i, []) == whole
        assert sums.get(i) == (hashlib.sha256("\n".join(f"{r}:{t}" for r, t in whole).encode()).hexdigest() if whole else None)
        assert [audits[i][f] for f in ("blank", "duplicate", "truncated")] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [role[:1] for role, _ in turns]
        assert audits[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_nulls_gaps_and_repeated_rows(spark):
    rows = [(1, None, "user", "First."), (1, 7, "assistant", "Third."), (1, 3, "user", "Second."), (1, 7, "assistant", "Third."),
            (2, None, None, None), (None, 4, "user", "No id."), (None, 5, "assistant", "None.")]
    audits, texts, _ = repaired(spark, rows)
    assert (audits[1].gaps, audits[1].duplicate, audits[1].illegal, audits[1].audit) == (3, 1, 2, "KIKKD")
    assert texts[1] == [("user", "First."), ("assistant", ""), ("user", "Second."), ("assistant", "Third.")]
    assert (audits[2].gaps, audits[2].blank, audits[2].audit) == (0, 1, "D") and 2 not in texts
    assert (audits[None].cost, audits[None].audit, len(texts[None])) == (0, "KK", 2)


def test_long_and_very_common_conversations(spark):
    """A made-up conversation of 30,001 turns, and one that 3,000 ids share."""
    long = [(0, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(30001)]
    common = [(i, t, role, "Hello there.") for i in range(1, 3001) for t, role in enumerate(("user", "user", "assistant"))]
    audits, texts, _ = repaired(spark, long + common)
    assert audits[0].cost == 3 and len(texts[0]) == 30002
    assert {(a.cost, a.audit) for i, a in audits.items() if i} == {(4, "KDK")}


def test_empty_table(spark):
    assert repaired(spark, []) == ({}, {}, {})
