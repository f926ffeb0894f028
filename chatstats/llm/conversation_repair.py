"""The cheapest edits that turn damaged conversations into regular ones.

A regular conversation is empty, or alternates between user and assistant,
beginning with a user, ending with an assistant, and perhaps with a system turn
ahead. Edits are named by their initials: Keep a turn, Rerole it to user or
assistant, Delete it, Insert an empty turn. Of the cheapest lists of edits, the
first in ASCII order counts.

The search has four states: no turn yet, or the last turn was by the system,
the user or the assistant. Costs from the front and from the back meet in the
middle of a conversation, where the best crossing is chosen, and so on in both
halves. So only the states at the crossings are held, never a table of choices.
Long conversations are cut into blocks; a block is a step like a turn, and the
same search finds the crossings between blocks first, then within each.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import groupby
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatstats.llm.chat_format import batches_of, streamed_rows
from chatstats.session import materialize

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ["", "system", "user", "assistant"]
FOLLOWING = [USER, USER, ASSISTANT, USER]  # the turn that may follow each state, but for a first system turn
CLOSING = [0, 2, 1, 0]  # turns to insert at the end of a conversation that stops in each state

BLANK = re.compile(r"[\x20\x09-\x0D]*")
CUT_OFF = re.compile(r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\Z")
BLOCK_TURNS = 1 << 12
BLOCK_CHARS = 1 << 20

# A step holds, for each state before it and each after it, the cost of the
# cheapest edits between them and their rank in ASCII order among the edits
# from the same state. Edits that end in different states are never equal, nor
# is one the beginning of the other, so ranks decide between longer lists too.
Step = tuple[tuple[tuple[float, str | int], ...], ...]
Costs = tuple[tuple[float, int], ...]


@cache
def turn_step(kind: str) -> Step:
    """The step over one turn: ``kind`` is ``-`` if it must go, else its role's initial, upper-case if truncated."""
    step = []
    for before in range(4):
        best = [(inf, "")] * 4
        state, cost, edits = before, 0, ""
        for _ in range(3):  # more than two turns inserted in a row only repeat a state
            options = [(state, DELETE, "D")]
            if kind != "-":
                extra = TRUNCATED if kind.isupper() else 0
                following = FOLLOWING[state]
                options.append((following, REROLE + extra, "R"))
                if kind.lower() == ROLES[following][0]:
                    options.append((following, extra, "K"))
                if kind.lower() == "s" and state == START:
                    options.append((SYSTEM, extra, "K"))
            for after, more, edit in options:
                best[after] = min(best[after], (cost + more, edits + edit))
            state, cost, edits = FOLLOWING[state], cost + INSERT, edits + "I"
        step.append(tuple(best))
    return tuple(step)


@lru_cache(1 << 14)
def forward(costs: Costs, step: Step) -> tuple[float, Costs]:
    """Costs and ranks after ``step``, less the smallest cost, which comes first."""
    best = [min((costs[p][0] + step[p][s][0], costs[p][1], step[p][s][1]) for p in range(4)) for s in range(4)]
    reached = sorted((rank, edits, s) for s, (cost, rank, edits) in enumerate(best) if cost < inf)
    place = {s: at for at, (_, _, s) in enumerate(reached)}
    least = min(cost for cost, _, _ in best)
    return least, tuple((cost - least, place.get(s, 4)) for s, (cost, _, _) in enumerate(best))


@lru_cache(1 << 14)
def backward(costs: tuple[float, ...], step: Step) -> tuple[float, ...]:
    """Costs from before ``step`` to the end, less the smallest."""
    found = [min(step[p][s][0] + costs[s] for s in range(4)) for p in range(4)]
    return tuple(cost - min(found) for cost in found)


def only(state: int) -> Costs:
    return tuple((0, 0) if s == state else (inf, 4) for s in range(4))


def crossings(steps: list[Step], start: int, end: int) -> list[int]:
    """The state after each step of the first cheapest way from ``start`` to ``end``."""
    states = [end] * len(steps)
    open_parts = [(0, len(steps), start, end)]
    while open_parts:
        low, high, before, after = open_parts.pop()
        if high - low < 2:
            continue
        middle = (low + high) // 2
        ahead = only(before)
        for step in steps[low:middle]:
            _, ahead = forward(ahead, step)
        behind = tuple(0 if s == after else inf for s in range(4))
        for step in reversed(steps[middle:high]):
            behind = backward(behind, step)
        crossing = min(range(4), key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
        states[middle - 1] = crossing
        open_parts += [(low, middle, before, crossing), (middle, high, crossing, after)]
    return states


def joined_step(steps: list[Step]) -> Step:
    """One step that stands for all of ``steps``."""
    joined = []
    for start in range(4):
        total, costs = 0, only(start)
        for step in steps:
            least, costs = forward(costs, step)
            total += least
        joined.append(tuple((total + cost, rank) for cost, rank in costs))
    return tuple(joined)


def final_state(steps: list[Step]) -> int:
    """Where the first cheapest way through a whole conversation ends, before turns are inserted at its end."""
    costs = only(START)
    for step in steps:
        _, costs = forward(costs, step)
    return min(range(4), key=lambda s: (costs[s][0] + INSERT * CLOSING[s], costs[s][1]))


def repaired_turns(
    kinds: str, turns: Iterable[tuple[str, str]], start: int, end: int, closes: bool
) -> tuple[str, list[tuple[str, str]]]:
    """Edits and remaining turns of a block; ``turns`` has those that may stay."""
    steps = [turn_step(kind) for kind in kinds]
    waiting, edits, kept, state = iter(turns), [], [], start

    def insert(count: int) -> None:
        nonlocal state
        for _ in range(count):
            state = FOLLOWING[state]
            kept.append((ROLES[state], ""))

    for kind, step, after in zip(kinds, steps, crossings(steps, start, end)):
        edit = step[state][after][1]
        edits.append(edit)
        insert(edit.count("I"))
        turn = None if kind == "-" else next(waiting)
        if not edit.endswith("D"):
            kept.append(turn if edit.endswith("K") else (ROLES[after], turn[1]))
        state = after
    if closes:
        edits.append("I" * CLOSING[state])
        insert(CLOSING[state])
    return "".join(edits), kept


TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
COUNTS = ["blank", "duplicate", "truncated", "illegal", "gaps"]


def counted_turns(conversations: DataFrame) -> DataFrame:
    """Equal rows as one, with their number ``copies`` and whether the text is ``new`` in its conversation."""
    rows = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.col("turn").isNotNull().alias("numbered"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("digest", F.md5("text"))
    place = ["conv_id", "numbered", "turn", "role", "digest"]
    counted = rows.groupBy(*place).agg(F.min("text").alias("text"), F.count("*").alias("copies"))
    firsts = rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("numbered", "turn")).alias("first"))
    firsts = firsts.select("conv_id", "first.*", "role", "digest", F.lit(True).alias("new"))
    return counted.join(firsts, place, "left")


def turn_blocks(conversations: DataFrame) -> DataFrame:
    """Conversations in blocks of successive turns, each with its faults and its step."""
    schema = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("part", pa.int64()),
            ("kinds", pa.string()),
            ("turns", TURNS),
            ("step", pa.list_(pa.float64())),
            ("initials", pa.list_(pa.string())),
            ("numbers", pa.list_(pa.int64())),
            *[(name, pa.int64()) for name in COUNTS],
        ]
    )

    def each_turn(rows: Iterable[dict]) -> Iterator[tuple]:
        for row in rows:
            number = row["turn"] if row["numbered"] else None
            blank = BLANK.fullmatch(row["text"]) is not None
            for copy in range(row["copies"]):
                fault = "blank" if blank else "duplicate" if copy or not row["new"] else None
                if fault is None and CUT_OFF.search(row["text"]):
                    fault = "truncated"
                yield number, row["role"], row["text"], fault

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        part = TaskContext.get().partitionId() << 32
        for conv_id, rows in groupby(streamed_rows(batches), itemgetter("conv_id")):
            kinds, turns, chars = [], [], 0
            initials, numbers, counts = [], [], dict.fromkeys(COUNTS, 0)

            def block() -> tuple:
                steps = [turn_step(kind) for kind in kinds]
                step = [value for row in joined_step(steps) for pair in row for value in pair]
                ends = [initials[0], initials[-1]], [numbers[0], numbers[-1]] if numbers else []
                return conv_id, part, "".join(kinds), turns, step, *ends, *counts.values()

            for number, role, text, fault in each_turn(rows):
                initial = role[:1]
                if initials:
                    counts["illegal"] += initials[-1] + initial not in ("su", "ua", "au")
                    initials[1:] = [initial]
                else:
                    initials = [initial]
                if number is not None:
                    if numbers:
                        counts["gaps"] += max(number - numbers[-1] - 1, 0)
                        numbers[1:] = [number]
                    else:
                        numbers = [number]
                if fault:
                    counts[fault] += 1
                if fault in ("blank", "duplicate"):
                    kinds.append("-")
                else:
                    known = initial if initial in ("s", "u", "a") else "x"
                    kinds.append(known.upper() if fault else known)
                    turns.append((role, text))
                    chars += len(text)
                if len(kinds) >= BLOCK_TURNS or chars >= BLOCK_CHARS:
                    yield block()
                    part += 1
                    kinds, turns, chars = [], [], 0
                    initials, numbers, counts = [], [], dict.fromkeys(COUNTS, 0)
            if kinds:
                yield block()
                part += 1

    order = ["conv_id", "numbered", "turn", "role"]
    turns = counted_turns(conversations)
    ordered = turns.repartitionByRange(*order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text")
    return ordered.select(*order, "text", "copies", "new").mapInArrow(
        lambda batches: batches_of(blocks(batches), schema, 16),
        "conv_id long, part long, kinds string, turns array<struct<role string, text string>>, step array<double>, "
        f"initials array<string>, numbers array<long>, {', '.join(f'{name} long' for name in COUNTS)}",
    )


def chosen_ways(blocks: DataFrame) -> DataFrame:
    """The states between which each block is to be repaired, its cost, and its faults with those at its front edge."""
    names = ["conv_id", "part", "start", "end", "closes", "cost", *COUNTS]
    schema = pa.schema([(name, pa.bool_() if name == "closes" else pa.int64()) for name in names])

    def ways(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(streamed_rows(batches), itemgetter("conv_id")):
            blocks = list(rows)
            steps = []
            for block in blocks:
                pairs = list(zip(block["step"][::2], map(int, block["step"][1::2])))
                steps.append(tuple(tuple(pairs[at : at + 4]) for at in range(0, 16, 4)))
            before, initial, number = START, None, None
            for at, (block, step, after) in enumerate(zip(blocks, steps, crossings(steps, START, final_state(steps)))):
                closes = at == len(blocks) - 1
                first, last = block["initials"][0], block["initials"][-1]
                block["illegal"] += initial is not None and initial + first not in ("su", "ua", "au")
                if block["numbers"]:
                    block["gaps"] += max(block["numbers"][0] - number - 1, 0) if number is not None else 0
                    number = block["numbers"][-1]
                cost = int(step[before][after][0]) + closes * INSERT * CLOSING[after]
                yield conv_id, block["part"], before, after, closes, cost, *[block[name] for name in COUNTS]
                before, initial = after, last

    ordered = blocks.drop("kinds", "turns").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(
        lambda batches: batches_of(ways(batches), schema),
        ", ".join(f"{name} {'boolean' if name == 'closes' else 'long'}" for name in names),
    )


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Repaired conversations in parts: ``conv_id``, ``part``, ``audit``, ``turns``, ``cost`` and counts of faults.

    Takes a row per turn: ``conv_id``, ``turn``, ``role``, ``text``. Turns are
    in the order of ``turn``, null ones first, equal ones by role and text.
    Null roles and texts are empty; rows without ``conv_id`` are left out.

    A turn is ``blank`` without a character other than white space,
    ``duplicate`` if its role and text came before in the conversation (so of
    repeated rows the first stays), else ``truncated`` if it ends in none of
    ``.!?``. Blank and duplicate turns have to go; a truncated one that stays
    costs extra. ``illegal`` counts neighbours whose roles cannot follow each
    other, ``gaps`` the numbers that ``turn`` skips.

    ``audit`` has the initials of the edits and ``turns`` the turns after them.
    A conversation's parts are numbered in their order; their counts add up.
    Up to 4,096 turns make a part, and one task chooses the crossings between
    all parts of a conversation, at a few hundred bytes each.
    """
    blocks = materialize(turn_blocks(conversations))
    schema = pa.schema(
        [("conv_id", pa.int64()), ("part", pa.int64()), ("audit", pa.string()), ("turns", TURNS), ("cost", pa.int64())]
        + [(name, pa.int64()) for name in COUNTS]
    )

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for at in range(len(batch)):
                (row,) = batch.slice(at, 1).to_pylist()
                turns = [(turn["role"], turn["text"]) for turn in row["turns"]]
                audit, kept = repaired_turns(row["kinds"], turns, row["start"], row["end"], row["closes"])
                yield row["conv_id"], row["part"], audit, kept, row["cost"], *[row[name] for name in COUNTS]

    texts = blocks.select("conv_id", "part", "kinds", "turns")
    return texts.join(chosen_ways(blocks), ["conv_id", "part"]).mapInArrow(
        lambda batches: batches_of(repair(batches), schema, 16),
        "conv_id long, part long, audit string, turns array<struct<role string, text string>>, cost long, "
        + ", ".join(f"{name} long" for name in COUNTS),
    )


def repair_report(repaired: DataFrame) -> DataFrame:
    """A row per conversation: its faults, ``cost``, whole ``audit``, and ``repaired_sha256``.

    The digest is that of ``role:text`` of all turns, joined by line feeds. A
    conversation's parts pass through one task as a stream.
    """
    names = [*COUNTS, "cost"]
    schema = pa.schema(
        [("conv_id", pa.int64()), *[(name, pa.int64()) for name in names], ("audit", pa.string()), ("repaired_sha256", pa.string())]
    )

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(streamed_rows(batches), itemgetter("conv_id")):
            totals, audit, digest, between = dict.fromkeys(names, 0), [], hashlib.sha256(), ""
            for row in rows:
                audit.append(row["audit"])
                for name in names:
                    totals[name] += row[name]
                for turn in row["turns"]:
                    digest.update(f"{between}{turn['role']}:{turn['text']}".encode())
                    between = "\n"
            yield conv_id, *totals.values(), "".join(audit), digest.hexdigest()

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(
        lambda batches: batches_of(report(batches), schema),
        f"conv_id long, {', '.join(f'{name} long' for name in names)}, audit string, repaired_sha256 string",
    )
