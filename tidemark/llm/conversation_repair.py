"""Cheapest repair of damaged conversations: a Viterbi search that runs on pieces in parallel.

A repaired conversation has an optional system turn and then user and assistant turns in
alternation. Each turn may be kept, given another role or deleted, and turns may be inserted;
the least cost from a turn to the end depends only on which role came before it. Such a cost
vector is needed at the end of every piece before that piece can be searched. All pieces start
from a guess at once; passes then rerun the pieces whose guess was wrong, each only until its
vector differs from the earlier one by a constant. After that nothing can change, because only
differences decide. Usually one or two passes are enough, however long the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.scratch import saved
from tidemark.llm.streams import map_rows

# What came last: nothing, a system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The turn that may follow: a conversation goes on with a user turn except after one.
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1

# What a turn allows, by its letter: the state that keeping it leads to (none for other roles), whether
# it is truncated. A turn that must go is a "-".
LETTERS = {"s": (SYSTEM, 0), "u": (USER, 0), "a": (ASSISTANT, 0), "o": (None, 0)}
LETTERS |= {letter.upper(): (state, TRUNCATED_COST) for letter, (state, _) in LETTERS.items()}

SPACE = r"\x20\x09-\x0D"

EDITS = (
    StructType()
    .add("conv_id", "long")
    .add("step", "long")
    .add("edit", "string")
    .add("turn", "long")
    .add("given_role", "string")
    .add("fault", "string")
    .add("role", "string")
    .add("text", "string")
    .add("cost", "long")
)


def _choices(letter: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in alphabetical order: (edit, cost, state after it)."""
    yield "D", DELETE_COST, state
    if letter != "-":
        own, extra = LETTERS[letter]
        if own == FOLLOWING[state] or (own == SYSTEM and state == START):
            yield "K", extra, own
        yield "R", REROLE_COST + extra, FOLLOWING[state]


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs when up to two turns may be inserted first; more would only come back to the same state."""
    for _ in range(2):
        costs = [min(cost, INSERT_COST + costs[FOLLOWING[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


#: Cost vector at the end of a conversation. A repaired one is empty or ends with an assistant turn.
END = _with_inserts([0, 9, 9, 0])


def _level(costs: tuple[int, ...]) -> tuple[int, ...]:
    least = min(costs)
    return tuple(cost - least for cost in costs)


#: Vectors found so far, by the turn's letter and the vector after it. Few different ones exist.
_VECTORS: dict[tuple[str, tuple[int, ...]], tuple[int, ...]] = {}


def _before(letter: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost vector before a turn from the one after it, less a constant."""
    found = _VECTORS.get((letter, after))
    if found is None:
        costs = [min(cost + after[then] for _, cost, then in _choices(letter, state)) for state in range(4)]
        found = _VECTORS[letter, after] = _level(_with_inserts(costs))
    return found


def first_vector(letters: str, end: str, known_end: str | None = None, known_first: str | None = None) -> str:
    """The cost vector before a piece from the one at its end, both as digits.

    With the result `known_first` of an earlier guess `known_end`, the piece is rerun only until
    the two vectors agree.
    """
    now = tuple(map(int, end))
    then = tuple(map(int, known_end)) if known_end else None
    for letter in reversed(letters):
        if now == then:
            return known_first
        now = _before(letter, now)
        then = _before(letter, then) if then else None
    return "".join(map(str, now))


def marked_turns(turns: DataFrame, piece: int) -> DataFrame:
    """The turns with their place, piece, first fault and letter."""
    order = [F.asc_nulls_first("turn"), "role", "text"]
    text = F.coalesce("text", F.lit(""))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(*order)) > 1
    fault = (
        F.when(~text.rlike(f"[^{SPACE}]"), "blank")
        .when(F.col("_seen"), "duplicate")
        .when(~text.rlike(rf"[.!?][{SPACE}]*\z"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    return (
        turns.select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.col("turn").cast("long").alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            text.alias("text"),
        )
        .withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)))
        .withColumn("_seen", seen)
        .withColumn("fault", fault)
        .withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), "-").otherwise(letter))
        .withColumn("piece", F.floor((F.col("place") - 1) / piece))
        .drop("_seen")
    )


def piece_ends(marked: DataFrame) -> DataFrame:
    """The cost vector at the end of every piece: conv_id, piece, vector."""
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda t: t["letter"]), "")
    end = "".join(map(str, END))
    pieces = marked.groupBy("conv_id", "piece").agg(letters.alias("letters")).withColumn("vector", F.lit(end))
    search = F.udf(lambda *piece: first_vector(*piece), "string")
    guessed = saved(pieces.withColumn("first", search("letters", "vector")), "pieces")
    in_order = Window.partitionBy("conv_id").orderBy("piece")
    while True:
        follows = guessed.withColumn("true_vector", F.coalesce(F.lead("first").over(in_order), F.lit(end)))
        if follows.where("vector <> true_vector").isEmpty():
            return guessed.select("conv_id", "piece", "vector")
        rerun = search("letters", "true_vector", "vector", "first")
        fixed = F.when(F.col("vector") == F.col("true_vector"), F.col("first")).otherwise(rerun)
        guessed = saved(
            follows.select("conv_id", "piece", "letters", F.col("true_vector").alias("vector"), fixed.alias("first")),
            "pieces",
        )


def repair_conversations(turns: DataFrame, piece: int = 64) -> DataFrame:
    """The edits that repair every conversation at least cost, in order: one row per turn given or inserted.

    Takes conv_id, turn, role and text. `edit` is K (kept), R (given another role), D (deleted) or I
    (inserted, without text); `role` is the role after it, null if deleted. The roles that remain are
    an optional system turn, then pairs of a user and an assistant turn. Roles count by their first
    letter, and a role that begins with none of s, u and a cannot stay. `fault` is a turn's first of:
    blank (nothing but white space), duplicate (role and text seen earlier) and truncated (last
    character not one of .!?). Blank and duplicate turns are deleted. Of several cheapest repairs the
    one whose edits come first in the alphabet counts.

    Turns are ordered by number, nulls first, equal numbers by role and text; repeated rows are turns
    of their own. A null text or role counts as empty. Turns without a conv_id form one conversation.
    An empty table gives no rows. A conversation's turns come out together and in order. They pass
    through a task in pieces of `piece` turns, so that a conversation may be larger than memory.
    """
    marked = saved(marked_turns(turns, piece), "marked-turns")
    columns = ["conv_id", "piece", "place", "turn", "role", "text", "fault", "letter"]
    ends = piece_ends(marked).select(
        "conv_id", "piece", F.lit(0).alias("place"), F.col("vector").alias("letter")
    )

    def edits(rows: Iterator[tuple]) -> Iterator[tuple]:
        conversation, state, step, vector, held = None, START, 0, None, []

        def finish(last: bool) -> Iterator[tuple]:
            """Trace the held piece forward along its costs."""
            nonlocal state, step
            costs = [vector]
            for row in reversed(held):
                costs.append(_before(row[-1], costs[-1]))
            costs.reverse()
            for k, (turn, role, text, fault, letter) in enumerate(held):
                while True:
                    # Costs to go, this turn first or an insert first. Constants left out shift all alike.
                    options = [(cost + costs[k + 1][then], edit, cost, then) for edit, cost, then in _choices(letter, state)]
                    after, inserted = state, 0
                    for _ in range(2):
                        after, inserted = FOLLOWING[after], inserted + INSERT_COST
                        options += [
                            (inserted + cost + costs[k + 1][then], "I", 0, 0) for _, cost, then in _choices(letter, after)
                        ]
                    _, edit, cost, then = min(options)
                    if edit != "I":
                        break
                    state = FOLLOWING[state]
                    yield conversation, step, "I", None, None, None, ROLES[state], "", INSERT_COST
                    step += 1
                state = then
                after_role = {"D": None, "K": role}.get(edit, ROLES.get(state))
                yield conversation, step, edit, turn, role, fault, after_role, text, cost
                step += 1
            while last and state not in (START, ASSISTANT):
                state = FOLLOWING[state]
                yield conversation, step, "I", None, None, None, ROLES[state], "", INSERT_COST
                step += 1

        started = False
        for conv_id, _, place, *turn in rows:
            if place == 0:  # the costs at the end of the piece that follows
                if started:
                    yield from finish(conv_id != conversation)
                if not started or conv_id != conversation:
                    conversation, state, step = conv_id, START, 0
                started, vector, held = True, tuple(map(int, turn[-1])), []
            else:
                held.append(turn)
        if started:
            yield from finish(True)

    both = marked.select(columns).unionByName(ends, allowMissingColumns=True)
    return map_rows(both.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "place"), edits, EDITS)


REPAIRS = (
    StructType()
    .add("conv_id", "long")
    .add("gaps", "long")
    .add("blank", "long")
    .add("duplicate", "long")
    .add("truncated", "long")
    .add("illegal", "long")
    .add("cost", "long")
    .add("audit", "string")
    .add("repaired_sha256", "string")
)


def digest_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of `repair_conversations`: its faults, cost, edits and repaired text.

    `gaps` counts the turn numbers missing between the first and the last, `illegal` the neighbours
    among the given turns whose roles may not follow each other. `repaired_sha256` covers the
    repaired turns as role, colon and text, joined by line feeds. `edits` must come straight from
    `repair_conversations`, whose order is used.
    """

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, started = None, False
        for conv_id, _, edit, turn, given, fault, role, text, price in rows:
            if not started or conv_id != current:
                if started:
                    yield current, gaps, *faults.values(), illegal, cost, "".join(audit), repaired.hexdigest()
                current, started, gaps, illegal, cost, audit = conv_id, True, 0, 0, 0, []
                faults = {"blank": 0, "duplicate": 0, "truncated": 0}
                repaired, joint, last_turn, last_role = hashlib.sha256(), "", None, None
            audit.append(edit)
            cost += price
            if edit != "I":
                if turn is not None:
                    gaps += 0 if last_turn is None else max(0, turn - last_turn - 1)
                    last_turn = turn
                illegal += last_role is not None and last_role[:1] + given[:1] not in ("su", "ua", "au")
                last_role = given
                if fault:
                    faults[fault] += 1
            if role is not None:
                repaired.update(f"{joint}{role}:{text}".encode("utf-8", "surrogatepass"))
                joint = "\n"
        if started:
            yield current, gaps, *faults.values(), illegal, cost, "".join(audit), repaired.hexdigest()

    return map_rows(edits, digests, REPAIRS)
