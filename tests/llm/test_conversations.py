"""Conversation repair against trying all edits, on small made-up conversations."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from tessera.llm import conversations

SOUND = re.compile("(s?(ua)+)?")


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, letters and result of the best edits of (role, text) rows, by trying all."""
    faults, seen = [], set()
    for role, text in rows:
        words = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen
                      else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    options = []
    slots = [["", "Iu", "Ia"]] * (len(rows) + 1)
    for inserts in itertools.product(*slots):
        for edits in itertools.product(*["D" if f in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for f in faults]):
            cost, audit, out = 0, "", []
            for i, insert in enumerate(inserts):
                if insert:
                    cost, audit = cost + 5, audit + "I"
                    out.append(({"u": "user", "a": "assistant"}[insert[1]], ""))
                if i < len(rows):
                    edit = edits[i]
                    audit += edit[0]
                    cost += {"D": 2, "K": 0, "R": 1}[edit[0]] + 5 * (faults[i] == "truncated" and edit != "D")
                    if edit != "D":
                        out.append(({"K": rows[i][0], "Ru": "user", "Ra": "assistant"}[edit], rows[i][1]))
            if SOUND.fullmatch("".join(role[:1] or "?" for role, _ in out)):
                options.append((cost, audit, out))
    return min(options)


def sample(n: int, rng: random.Random) -> list[tuple[str, str]]:
    roles = ["system", "user", "assistant", "user", "assistant", " ", "tool", ""]
    return [(rng.choice(roles), rng.choice(["Yes.", "No! ", "and then", "", " \n", f"Text {i}?", f"Open {i}"]))
            for i in range(n)]


def test_edits_match_trying_all(spark):
    rng = random.Random(3)
    talks = {i: sample(rng.randint(1, 4), rng) for i in range(60)}
    talks[60], talks[None] = [("", "A.")] * 3, [("user", "Hello."), ("assistant", "Hi.")]
    rows = [(i, None if t == 0 else 3 * t, *row, "clash") for i, talk in talks.items() for t, row in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    repaired = conversations.repair(conversations.with_faults(turns.repartition(3)))
    found = {r.conv_id: r for r in conversations.report(repaired).collect()}
    assert len(found) == len(talks)
    for i, talk in talks.items():
        cost, audit, out = cheapest(talk)
        text = "\n".join(f"{role}:{text}" for role, text in out)
        assert (found[i].cost, found[i].audit) == (cost, audit), talk
        assert found[i].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert found[i].gaps == max(0, 2 * (len(talk) - 2))


@pytest.mark.parametrize("roles", [["tool"], ["user", "assistant", "user", "tool", "system"]])
def test_parts_of_a_conversation_are_repaired_alike(roles):
    rng = random.Random(5)
    rows = [(rng.choice(roles)[:1], rng.choice([None, None, "truncated", "blank"])) for _ in range(300)]
    whole = conversations.Search()
    expected = "".join(e for i, f in rows for e, _ in whole.add(i, f, None)) + "".join(e for e, _ in whole.finish())
    parts = [rows[:1], rows[1:90], rows[90:91], rows[91:250], rows[250:]]
    costs = []
    for part in parts:
        by_entry = {}
        for entry in conversations.STATES:
            search = conversations.Search(entry)
            for i, f in part:
                list(search.add(i, f, None))
            by_entry[entry] = {q: (cost, rank) for q, (cost, rank, _) in search.survivors.items()}
        costs.append(by_entry)
    found = ""
    for part, (entry, leave) in zip(parts, conversations.chain(costs)):
        search = conversations.Search(entry)
        found += "".join(e for i, f in part for e, _ in search.add(i, f, None))
        found += "".join(e for e, _ in search.finish(leave))
    assert found == expected


def test_final_edits_leave_the_memory():
    search, most = conversations.Search(), 0
    for i in range(3000):
        list(search.add("ua"[i % 2], None, i))
        depth, node = 0, search.root
        while node.children:
            depth, node = depth + 1, node.children[0]
        most = max(most, depth)
    assert most < 10


def test_a_long_conversation_spans_partitions(spark):
    rng = random.Random(8)
    rows = [(5, t, rng.choice(["user", "assistant", "tool"]), f"Text {t % 900}.") for t in range(4000)]
    rows += [(i, 0, "user", "Hi.") for i in range(10) if i != 5]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, False)
    try:
        ordered = conversations.with_faults(turns.repartition(8))
    finally:
        spark.conf.unset(setting)
    assert ordered.where("conv_id = 5").selectExpr("spark_partition_id() p").distinct().count() > 1
    found = {r.conv_id: r for r in conversations.report(conversations.repair(ordered)).collect()}
    search, seen, audit = conversations.Search(), set(), ""
    for _, _, role, text in rows[:4000]:
        fault = "duplicate" if (role, text) in seen else None
        seen.add((role, text))
        audit += "".join(e for e, _ in search.add(role[0], fault, None))
    assert found[5].audit == audit + "".join(e for e, _ in search.finish())
    assert len(seen) < 4000 and found[5].duplicate == 4000 - len(seen)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repaired = conversations.repair(conversations.with_faults(turns))
    assert conversations.report(repaired).collect() == []
