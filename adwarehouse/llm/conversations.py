"""Cheapest repair of conversations whose turns are lost, blank, repeated, cut off or out of role.

Every turn becomes one letter for its role and fault. The letters of a
conversation, read from the end, are sorted among those of all others, so
conversations with a common ending lie side by side and share the nodes of one
acyclic word graph: a node stands for one ending, whoever has it. For each node
and state of the role grammar the least cost to the end and the best edits are
found once. A task keeps only the nodes of the conversation it is at.

The grammar is an optional system turn, then pairs of user and assistant.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adwarehouse.sources.checkpoints import materialize

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: For each state (start, after system, after user, after assistant) the roles that may follow, and the state they lead to.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\v\f\r"
EDITS = "id bigint, step bigint, edit string, as string, position bigint, cost bigint"
BATCH = 50_000


class Choice(NamedTuple):
    """The best edits for one ending, from one state of the grammar.

    ``edits`` are insertions and then what happens to the turn, ``roles`` what
    they yield, ``state`` where they lead; ``order`` ranks the whole rest of the
    edits among those of the other states of the node.
    """

    cost: int
    edits: str
    order: int
    roles: str
    state: int


def _ranked(choices: list[Choice]) -> list[Choice]:
    rests = sorted({c[1:3] for c in choices})
    return [c._replace(order=rests.index(c[1:3])) for c in choices]


def _insertions(state: int) -> Iterator[tuple[str, int]]:
    """Roles of up to two inserted turns, and the state they lead to."""
    roles = ""
    for _ in range(3):
        yield roles, state
        role = next(r for r in NEXT[state] if r in ROLES)
        roles, state = roles + role, NEXT[state][role]


def ending() -> list[Choice]:
    """The node of the empty ending."""
    return _ranked([min(Choice(INSERT * len(roles), "I" * len(roles), 0, roles, at) for roles, at in _insertions(state) if at in ENDS)
                    for state in range(len(NEXT))])


def node(letter: str, rest: list[Choice]) -> list[Choice]:
    """The node of ``letter`` followed by the ending of the node ``rest``."""
    found, role, late = [], letter.lower(), CUT_OFF * letter.isupper()
    for start in range(len(NEXT)):
        options = []
        for new, at in _insertions(start):
            results = [("D", DELETE, "-", at)]
            if letter != "d":
                results += [("K", late, r, to) if r == role else ("R", REROLE + late, r, to) for r, to in NEXT[at].items() if r == role or r in ROLES]
            options += [Choice(INSERT * len(new) + cost + rest[to].cost, "I" * len(new) + edit, rest[to].order, new + result, to)
                        for edit, cost, result, to in results]
        found.append(min(options))
    return _ranked(found)


def _edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nodes, known, steps, out = [ending()], None, [], []
    for batch in batches:
        for conversation, tail in zip(*(c.to_pylist() for c in batch.columns)):
            if tail != known:
                del nodes[len(commonprefix((known or "", tail))) + 1:]
                for letter in tail[len(nodes) - 1:]:
                    nodes.append(node(letter, nodes[-1]))
                known, steps, state = tail, [], 0
                for left in range(len(tail), -1, -1):
                    best = nodes[left][state]
                    steps += [(edit, role, None if edit == "I" else len(tail) - left + 1, best.cost) for edit, role in zip(best.edits, best.roles)]
                    state = best.state
            for at in range(0, len(steps), BATCH):
                out += [(conversation, at + k, *step) for k, step in enumerate(steps[at:at + BATCH])]
                if len(out) >= BATCH:
                    yield _rows(out)
                    out = []
    if out:
        yield _rows(out)


def _rows(steps: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*steps), kinds)], ["id", "step", "edit", "as", "position", "cost"])


def find_faults(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                text_column: str = "text") -> DataFrame:
    """Per row of ``turns``: ``id``, ``position``, ``turn``, ``role``, ``text``, ``fault`` and ``misplaced``.

    Positions count from 1 by turn number, NULL first; rows that share one are
    ordered by role and text. ``fault`` is the first that applies of ``blank``
    (NULL, empty or ASCII white space), ``duplicate`` (role and text stand
    earlier in the conversation), ``truncated`` (the text does not end in a
    full stop, exclamation or question mark), else NULL. ``misplaced`` marks a turn whose
    role may not follow the one before. Rows with a NULL id are one conversation.
    """
    rows = turns.select(*(F.col(c).alias(n) for c, n in ((id_column, "id"), (turn_column, "turn"), (role_column, "role"), (text_column, "text"))))
    order = Window.partitionBy("id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    pair = F.concat(F.lag(F.coalesce(F.left("role", F.lit(1)), F.lit(" "))).over(order), F.coalesce(F.left("role", F.lit(1)), F.lit(" ")))
    fault = (F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (rows.withColumns({"position": F.row_number().over(order).cast("bigint"), "misplaced": F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False))})
            .withColumn("copy", F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("position")))
            .select("id", "position", "turn", "role", "text", fault.alias("fault"), "misplaced"))


def repair(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
           text_column: str = "text") -> DataFrame:
    """The edits that make each conversation well formed at the least cost, one row per turn kept, removed or added.

    Columns: ``id_column``, ``step`` (order of the edits, from 0), ``edit``,
    ``role`` and ``text`` after the edit, ``cost`` from here to the end of the
    conversation, and ``turn``, ``fault`` and ``misplaced`` of the original row
    (see ``find_faults``). Edits are ``K`` (keep), ``R`` (give it the role user or assistant), ``D``
    (delete) and ``I`` (insert an empty turn). Blank and duplicate turns must go,
    truncated ones cost extra when they stay. Of equally cheap repairs the one
    whose edits come first in the alphabet is taken. The rows without ``D``, by ``step``, are the repaired conversation.

    Only one letter per turn of a conversation meets in one row, never its texts. Conversation ids
    must be integers; other columns are ignored.
    """
    rows = materialize(find_faults(turns, id_column, turn_column, role_column, text_column))
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    tails = (rows.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("position", letter.alias("letter"))), asc=False).alias("turns"))
             .select(F.col("id").cast("bigint").alias("id"), F.array_join("turns.letter", "").alias("tail")))
    # Equal tails may be very many, so ids help to part them; what parts of the graph two tasks share is found in both.
    edits = materialize(tails).repartitionByRange("tail", "id").sortWithinPartitions("tail").mapInArrow(_edits, EDITS).alias("e")
    same = F.col("e.id").eqNullSafe(F.col("r.id")) & (F.col("e.position") == F.col("r.position"))
    new = F.when(F.col("e.as") == "u", ROLES["u"]).when(F.col("e.as") == "a", ROLES["a"])
    return edits.join(rows.alias("r"), same, "left").select(
        F.col("e.id").alias(id_column), "e.step", "e.edit", F.when(F.col("e.edit").isin("R", "I"), new).otherwise(F.col("r.role")).alias("role"),
        F.when(F.col("e.edit") == "I", "").otherwise(F.col("r.text")).alias("text"), "e.cost", "r.turn", "r.fault", "r.misplaced")


def repair_report(repaired: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation of what ``repair`` returns: faults found, cost, edits and a checksum of the result.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``audit`` strings the edits together, and the checksum is over lines of
    ``role:text``.
    """
    line = F.concat_ws(":", F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" ")))
    count = lambda condition: F.count_if(F.coalesce(condition, F.lit(False)))
    kept = F.filter("steps", lambda s: s["edit"] != "D")
    return (repaired.groupBy(id_column).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("bigint").alias("gaps"),
        *(count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")), count(F.col("misplaced")).alias("illegal"),
        F.max("cost").alias("cost"), F.sort_array(F.collect_list(F.struct("step", "edit", F.when(F.col("edit") != "D", line).alias("line")))).alias("steps"))
        .withColumn("audit", F.array_join("steps.edit", ""))
        .withColumn("repaired_sha256", F.sha2(F.array_join(F.transform(kept, lambda s: s["line"]), "\n"), 256)).drop("steps"))
