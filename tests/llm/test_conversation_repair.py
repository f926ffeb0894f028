"""Repairs of conversations against a search through all lists of edits. The turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from chatstats.llm import conversation_repair as repair

REGULAR = re.compile("(s?(ua)+)?")


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    found = []
    for at, (role, text) in enumerate(turns):
        kept = re.sub(r"[\x20\x09-\x0D]", "", text)
        blank, duplicate = not kept, (role, text) in turns[:at]
        found.append("blank" if blank else "duplicate" if duplicate else "" if kept[-1] in ".!?" else "truncated")
    return found


def all_edits(turns: list[tuple[str, str]], max_inserts: int) -> tuple[int, str, list[tuple[str, str]]]:
    """The first cheapest list of edits, by trying every one."""
    faults, best = faults_of(turns), None
    choices = []
    for (role, text), fault in zip(turns, faults):
        late = 3 if fault == "truncated" else 0
        options = [(4, "D", None)]
        if fault not in ("blank", "duplicate"):
            options += [(late, "K", (role, text)), (3 + late, "R", ("user", text)), (3 + late, "R", ("assistant", text))]
        choices.append(options)
    inserted = [list(product([("user", ""), ("assistant", "")], repeat=n)) for n in range(max_inserts + 1)]
    gaps = [gap for some in inserted for gap in some]
    for picked in product(*choices):
        for between in product(gaps, repeat=len(turns) + 1):
            cost = sum(option[0] for option in picked) + 3 * sum(map(len, between))
            if best and cost > best[0]:
                continue
            audit, result = "I" * len(between[0]), list(between[0])
            for option, gap in zip(picked, between[1:]):
                audit += option[1] + "I" * len(gap)
                result += [option[2]] * (option[2] is not None) + list(gap)
            if REGULAR.fullmatch("".join(role[:1] or "?" for role, _ in result)):
                best = min(best or (cost, audit, result), (cost, audit, result))
    return best


def edits_by_table(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and audit by keeping the best list of edits for every turn and state."""
    best = {"": (0, "")}
    follow = {"": ["s", "u"], "s": ["u"], "u": ["a"], "a": ["u"]}

    def with_inserts(states: dict) -> dict:
        for _ in range(3):
            for state, (cost, audit) in list(states.items()):
                for after in set(follow[state]) - {"s"}:
                    states[after] = min(states.get(after, (10**9, "")), (cost + 3, audit + "I"))
        return states

    for (role, _), fault in zip(turns, faults_of(turns)):
        after_turn: dict[str, tuple[int, str]] = {}
        late = 3 if fault == "truncated" else 0
        for state, (cost, audit) in with_inserts(best).items():
            options = [(state, cost + 4, audit + "D")]
            if fault not in ("blank", "duplicate"):
                options += [(after, cost + late, audit + "K") for after in follow[state] if after == role[:1]]
                options += [(after, cost + late + 3, audit + "R") for after in follow[state] if after != "s"]
            for after, *found in options:
                after_turn[after] = min(after_turn.get(after, (10**9, "")), tuple(found))
        best = after_turn
    return min(found for state, found in with_inserts(best).items() if state in ("", "a"))


def made_turns(source: random.Random, size: int) -> list[tuple[str, str]]:
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", *(f"Number {n}." for n in range(3 * size))]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return [(source.choice(roles), source.choice(texts)) for _ in range(size)]


def report_of(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[str, str]]]:
    faults = faults_of(turns)
    kinds = []
    for (role, _), fault in zip(turns, faults):
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        kinds.append("-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    steps = [repair.turn_step(kind) for kind in kinds]
    kept = [turn for turn, kind in zip(turns, kinds) if kind != "-"]
    return repair.repaired_turns("".join(kinds), kept, repair.START, repair.final_state(steps), True)


def test_edits_are_the_first_cheapest():
    source = random.Random(3)
    for size in [1, 2, 2, 2, 3, 3, 3, 3, 3, 3]:
        for _ in range(6):
            turns = made_turns(source, size)
            _, audit, result = all_edits(turns, 2 if size < 3 else 1)
            assert report_of(turns) == (audit, result), turns
    for _ in range(300):
        turns = made_turns(source, source.randrange(1, 60))
        assert report_of(turns)[0] == edits_by_table(turns)[1], turns


@pytest.mark.parametrize("block_turns", [1 << 12, 3])
def test_repaired_conversations(spark, monkeypatch, block_turns):
    monkeypatch.setattr(repair, "BLOCK_TURNS", block_turns)
    source = random.Random(8)
    rows, expected = [], {}
    for conv_id in range(40):
        turns = made_turns(source, source.randrange(1, 30))
        numbers = sorted(source.sample(range(60), len(turns)))
        unnumbered = source.randrange(2)  # the first turn may have no number
        listed = [(conv_id, None if at < unnumbered else n, *turn) for at, (n, turn) in enumerate(zip(numbers, turns))]
        if conv_id % 4 == 0:
            listed += listed[-1:] * 5
            turns += turns[-1:] * 5
        rows += listed
        faults = faults_of(turns)
        cost, audit = edits_by_table(turns)
        initials = [role[:1] for role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        used = [n for _, n, _, _ in listed if n is not None]
        gaps = used[-1] - used[0] + 1 - len(set(used)) if used else 0
        text = "\n".join(f"{role}:{said}" for role, said in report_of(turns)[1])
        counts = (faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, gaps, cost)
        expected[conv_id] = (*counts, audit, hashlib.sha256(text.encode()).hexdigest())
    source.shuffle(rows)
    rows.append((None, 1, "user", "of no conversation"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    table = table.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c in ("role", "text") else c for c in table.columns])
    table = table.withColumn("part", F.lit("x")).withColumn("new", F.lit("x"))
    found = repair.repair_report(repair.repair_conversations(table))
    assert {row[0]: tuple(row)[1:] for row in found.collect()} == expected
    assert repair.repair_report(repair.repair_conversations(table.where("false"))).count() == 0
