"""Repair the turn structure of conversations with the cheapest edits.

A well-formed conversation is an optional system turn, then user and assistant
turns in alternation, the assistant's last; one without turns is well-formed too.
Turns can be kept, given the other role, deleted or inserted, each at a price, and
every conversation gets the cheapest sequence of edits, its audit.

Conversations are dealt out by id and their turns sorted, so a task reads one turn
after another and carries, from batch to batch, the best way into each of four
states. A conversation may be of any length: besides those four ways only their
steps are kept, four bytes a turn, and these go to disk beyond some megabytes.
"""

from __future__ import annotations

import functools
import hashlib
import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

#: Faults of a turn, the first that applies.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
WHITE = " \t\n\x0b\x0c\r"

#: The turn that came last: none yet, the system's, a user's, an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
MAY_FOLLOW = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
#: What a turn after each state becomes if it is inserted or gets another role.
DUE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
#: Inserts that end a conversation properly after each state.
CLOSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
#: A state that costs more than the cheapest by this much never wins: a deletion
#: and two inserted turns lead from any state to any continuation.
HOPELESS = DELETE_COST + 2 * INSERT_COST

#: Bytes of steps that one conversation keeps in memory.
STEPS_IN_MEMORY = 8 << 20
READ_BACK = 1 << 20

REPAIRED = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
            "illegal bigint, cost bigint, audit string, repaired_sha256 string")


def inserted_turns(state: int, count: int) -> tuple[int, str]:
    """The state after inserting ``count`` turns, and their lines."""
    lines = ""
    for _ in range(count):
        lines += f"\n{DUE[state]}:"
        state = STATE_OF[DUE[state][0]]
    return state, lines


@functools.cache
def next_steps(costs: tuple, ranks: tuple, initial: str, fault: int) -> tuple:
    """The best ways into each state over one more turn.

    ``costs`` holds what each state costs above the cheapest (None: out of reach);
    ``ranks`` orders the audits that lead there. Two such audits never begin with
    each other, so the order of longer ones follows from the ranks and the new
    letters. Few combinations occur, so nearly every turn is a look-up. Returns the
    rise of the least cost, costs, ranks, the packed steps, and per state where it
    comes from, the lines inserted before the turn, and its role (None: deleted).
    """
    best = {}
    for state, cost in enumerate(costs):
        for inserts in range(3) if cost is not None else ():
            at, lines = inserted_turns(state, inserts)
            paid = cost + INSERT_COST * inserts
            ways = [(paid + DELETE_COST, DELETE, at, None)]
            if fault in (SOUND, TRUNCATED):
                paid += TRUNCATED_COST if fault == TRUNCATED else 0
                ways.append((paid + REROLE_COST, REROLE, STATE_OF[DUE[at][0]], DUE[at]))
                if initial and initial in MAY_FOLLOW[at]:
                    ways.append((paid, KEEP, STATE_OF[initial], ""))
            for total, letter, to, role in ways:
                way = (total, ranks[state], INSERT * inserts + letter)
                if to not in best or way < best[to][0]:
                    best[to] = way, state, lines, role
    least = min(way[0] for way, *_ in best.values())
    best = {to: found for to, found in best.items() if found[0][0] <= least + HOPELESS}
    order = sorted(best, key=lambda to: best[to][0][1:])
    new_costs = tuple(best[to][0][0] - least if to in best else None for to in range(4))
    new_ranks = tuple(order.index(to) if to in best else None for to in range(4))
    packed = bytes(pack_step(best[to][1], best[to][0][2]) if to in best else 0 for to in range(4))
    return least, new_costs, new_ranks, packed, tuple((to, *found[1:]) for to, found in best.items())


def pack_step(state: int, letters: str) -> int:
    return state * 9 + (len(letters) - 1) * 3 + "DKR".index(letters[-1])


STEPS = {pack_step(state, INSERT * n + letter): (state, (INSERT * n + letter)[::-1].encode())
         for state in range(4) for n in range(3) for letter in "DKR"}


def spill_folder() -> str | None:
    """Where Spark lets this worker spill; Python's default outside of Spark."""
    return os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None


@dataclass
class Repair:
    """One conversation while its turns pass by."""

    conv_id: int
    costs: tuple = (0, None, None, None)
    ranks: tuple = (0, None, None, None)
    cost: int = 0
    faults: list = field(default_factory=lambda: [0] * 4)
    illegal: int = 0
    initial: str | None = None
    turns: int = 0
    first_turn: int | None = None
    last_turn: int | None = None
    texts: dict = field(default_factory=lambda: {START: hashlib.sha256()})
    steps: tempfile.SpooledTemporaryFile = field(
        default_factory=lambda: tempfile.SpooledTemporaryFile(STEPS_IN_MEMORY, dir=spill_folder()))

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.faults[fault] += 1
        rise, self.costs, self.ranks, packed, ways = next_steps(
            self.costs, self.ranks, initial if initial in STATE_OF else "", fault)
        self.cost += rise
        self.steps.write(packed)
        texts = {}
        for to, state, lines, new_role in ways:
            if new_role is not None:
                lines += f"\n{new_role or role}:{text}"
            texts[to] = self.longer(state, lines)
        self.texts = texts

    def longer(self, state: int, lines: str):
        """The hash of a state's text with further lines; the first has no line feed before it."""
        if not lines:
            return self.texts[state]
        out = self.texts[state].copy()
        out.update(lines[state == START:].encode("utf-8", "surrogatepass"))
        return out

    def finish(self) -> tuple:
        """The conversation's row of the result."""
        cost, _, _, state = min((cost + INSERT_COST * CLOSING[s], self.ranks[s], INSERT * CLOSING[s], s)
                                for s, cost in enumerate(self.costs) if cost is not None)
        text = self.longer(state, inserted_turns(state, CLOSING[state])[1])
        audit = bytearray(INSERT.encode() * CLOSING[state])
        end = self.steps.tell()
        while end:
            start = max(0, end - READ_BACK)
            self.steps.seek(start)
            block = self.steps.read(end - start)
            for at in range(len(block) - 4, -1, -4):
                state, letters = STEPS[block[at + state]]
                audit += letters
            end = start
        self.steps.close()
        audit.reverse()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults[1:], self.illegal, self.cost + cost,
                audit.decode(), text.hexdigest())


def repair_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repair conversations whose turns come one after another, over any number of batches."""
    names = [column.split()[0] for column in REPAIRED.split(", ")]
    open_one = None
    for batch in batches:
        done = []
        for conv_id, no_turn, turn, role, text, fault in zip(*(batch[c].tolist() for c in batch.columns)):
            if open_one is None or open_one.conv_id != conv_id:
                if open_one is not None:
                    done.append(open_one.finish())
                open_one = Repair(conv_id)
            open_one.add(None if no_turn else turn, role, text, fault)
        if done:
            yield pd.DataFrame(done, columns=names)
    if open_one is not None:
        yield pd.DataFrame([open_one.finish()], columns=names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Audit and repair conversations; ``turns`` has conv_id, turn, role and text.

    Turns are taken in order of ``turn``, nulls first, those of equal number by role
    and text. A null role or text counts as one space; rows without a conv_id belong
    to no conversation. A turn is blank without a character other than white space, a
    duplicate if an earlier one has its role and text, truncated if no ``.``, ``!`` or
    ``?`` ends it. Blank and duplicate turns are deleted; keeping a truncated one has
    a price. Of equally cheap audits the first in ASCII order is taken.

    One row per conversation: turn numbers missing, turns with each fault, neighbours
    whose roles may not follow each other, cost, the edits in order (K, R, D, I), and
    the SHA-256 of the repaired ``role:text`` lines. Repeated rows are duplicates;
    further columns are ignored; no rows give none.
    """
    ship_package(turns.sparkSession)
    space = F.lit(" ")
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    said = F.rtrim("text", F.lit(WHITE))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    # both sorts use the one exchange by conversation
    rows = rows.repartition("conv_id").withColumn("earlier", F.row_number().over(same) > 1)
    fault = (F.when(said == "", BLANK).when(F.col("earlier"), DUPLICATE)
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    rows = rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return rows.select(
        "conv_id", F.isnull("turn").alias("no_turn"), F.coalesce("turn", F.lit(0)).alias("turn"),
        "role", "text", fault.alias("fault")).mapInPandas(repair_sorted, REPAIRED)
