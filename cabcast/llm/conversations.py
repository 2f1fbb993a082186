"""Repairs the structure of chat conversations with the fewest edits.

A sound conversation may open with a system turn, and then users and assistants
take turns, the assistant last. Blank and repeated turns must go. Any other turn
may be kept, given another role or deleted, and empty turns may be inserted.

The turns are aligned by Wagner and Fischer's method to every target of the form
``(s)uaua...ua`` whose length is feasible. Targets of different lengths end alike,
so one table, filled from the end, serves them all. A plain repair gives a first
cost; as in Ukkonen's method, only the band of the table that could beat it is
filled. The edits are then traced for all cheapest lengths at once.

A row is one byte there: ``u``, ``a``, ``s`` or ``x`` for its role, in capitals
if its text is cut short, or ``-`` if it must go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabcast.llm.shared import stored

DELETE, INSERT, REROLE, CUT_SHORT = 3, 2, 2, 1
WHITE_SPACE = " \t\n\x0b\x0c\r"
_NEVER = 1 << 30
#: Table rows that are held at a time; of the others, every such one is kept and the rest computed again.
_BLOCK = 1024
_ROWS_AT_ONCE = 4096


def _plain_repair(turns: str) -> int:
    """Cost of inserting a missing turn wherever a role comes too early."""
    cost, due = 0, "u"
    for turn in turns:
        if turn == "-":
            cost += DELETE
            continue
        role = turn.lower()
        cost += CUT_SHORT * turn.isupper()
        if role not in "ua":
            cost, role = cost + REROLE, due
        cost += INSERT * (role != due)
        due = "a" if role == "u" else "u"
    return cost + INSERT * (due == "a")


class _Table:
    """Least costs of aligning the turns from each one on with each rest of a target.

    A row has two lines: for rests of users and assistants, and for those that
    still begin with the system turn. Their columns are ``steps``: how many more
    turns the rest has than there are turns left that need not go.
    """

    def __init__(self, turns: str):
        self.turns = turns
        self.left = np.append(np.cumsum([t != "-" for t in reversed(turns)], dtype=int)[::-1], 0)
        least = sum(DELETE if t == "-" else CUT_SHORT * t.isupper() for t in turns)
        # Each step aside costs an insertion, or a deletion instead of a turn cut short: two at least.
        half = (_plain_repair(turns) - least) // 2 + 1
        self.steps = np.arange(-half, half + 1)
        end = np.full((2, len(self.steps)), _NEVER)
        end[0, half:] = INSERT * self.steps[half:]
        self.kept = {len(turns): end}
        self.start, self.rows = len(turns), [end]
        while self.start:
            self._fill(max(self.start - _BLOCK, 0), self.start)
            self.kept[self.start] = self.rows[0]

    def _fill(self, start: int, stop: int) -> None:
        """Holds the rows ``start`` to ``stop``, computed from the one kept for ``stop``."""
        rows = [self.kept[stop]]
        for i in range(stop - 1, start - 1, -1):
            turn, below = self.turns[i], rows[-1]
            if turn == "-":
                row = below + DELETE
            else:
                row = np.pad(below[:, 1:], ((0, 0), (0, 1)), constant_values=_NEVER) + DELETE
                stay = below[0] + CUT_SHORT * turn.isupper()
                row[0] = np.minimum(row[0], stay + REROLE * ~self.fits(i, self.steps))
                if turn in "sS":
                    row[1] = np.minimum(row[1], stay)
            row[0, self.left[i] + self.steps <= 0] = _NEVER
            if self.left[i] <= -self.steps[0]:  # nothing is left of the target: the other turns go
                row[0, -self.steps[0] - self.left[i]] = DELETE * (len(self.turns) - i)
            row[0] = np.minimum.accumulate(row[0] - INSERT * self.steps) + INSERT * self.steps
            rows.append(np.minimum(row, _NEVER))
        self.start, self.rows = start, rows[::-1]

    def fits(self, i: int, steps: np.ndarray) -> np.ndarray:
        """Whether rests begin with the role of turn ``i``; odd ones begin with an assistant."""
        odd = (self.left[i] + steps) % 2 == 1
        return odd if self.turns[i] in "aA" else ~odd & (self.turns[i] in "uU")

    def row(self, i: int) -> np.ndarray:
        """Row ``i``; as rows are asked for in order, or the one before again, each block is computed once more."""
        if i >= self.start + len(self.rows):
            self._fill(i - 1, min(stop for stop in self.kept if stop >= i))
        return self.rows[i - self.start]


@lru_cache(1 << 16)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair: ``K`` keep, ``R`` other role, ``D`` delete, ``I`` insert, in order.

    Of equally cheap repairs, that with the least audit in ASCII order counts.
    """
    table = _Table(turns)
    steps, top = table.steps, table.row(0)
    lengths = table.left[0] + steps
    whole = np.stack([(lengths % 2 == 0) & (lengths >= 0), (lengths % 2 == 1) & (lengths >= 3)])
    cost = left = int(top[whole].min())
    # All targets that are still equal, by line and column; their audits so far are the same.
    line, at = np.nonzero(whole & (top == cost))
    i, audit = 0, []
    while i < len(turns) or left:
        here = table.row(i)
        inserted = (line == 0) & (here[0, at - 1] == left - INSERT) & (table.left[i] + steps[at] > 0)
        options = [("I", inserted, INSERT, 0)]
        if i < len(turns):
            below, turn = table.row(i + 1), turns[i]
            free = int(turn != "-")
            options.insert(0, ("D", below[line, at + free] == left - DELETE, DELETE, 1))
            if free:
                short = CUT_SHORT * turn.isupper()
                in_place = np.where(line == 0, table.fits(i, steps[at]), turn in "sS")
                more = (line == 1) | (table.left[i] + steps[at] > 0)
                options.append(("K", more & in_place & (below[0, at] == left - short), short, 1))
                options.append(("R", more & ~in_place & (line == 0) & (below[0, at] == left - short - REROLE), short + REROLE, 1))
        edit, chosen, price, taken = next(option for option in options if option[1].any())
        line, at = line[chosen], at[chosen]
        if edit == "D":
            at = at + free
        elif edit == "I":
            at = at - 1
        else:
            line = np.zeros_like(line)
        left, i = left - price, i + taken
        audit.append(edit)
    return cost, "".join(audit)


def _fault(text: Column, repeated: Column) -> Column:
    """``blank``, ``duplicate`` or ``truncated``, whichever comes first; null for a sound text."""
    end = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    return F.when(end == "", "blank").when(repeated, "duplicate").when(~end.isin(".", "!", "?"), "truncated")


def _with_faults(turns: DataFrame) -> DataFrame:
    """The turns with their place ``at`` in the conversation, from 1, and what is wrong with them."""
    texts = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *texts)
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    initial = F.left("role", F.lit(1))
    pair = F.concat(F.lag(initial).over(in_order), initial)
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))
    placed = rows.select(
        "*", F.row_number().over(in_order).alias("at"), F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"), new_turn.alias("new_turn")
    )
    repeated = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("at")) > 1
    role = F.when(initial.isin("u", "a", "s"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    return placed.withColumn("fault", _fault(F.col("text"), repeated)).withColumn("letter", letter)


def _by_conversation(rows: DataFrame) -> DataFrame:
    """Rows of a conversation together and in order; a task reads them one after the other."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "at")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _each_conversation(rows: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], columns: str) -> DataFrame:
    """``work`` on each conversation's rows, which must lie together in a partition.

    It gets the rows as tuples that begin with ``conv_id`` and gives tuples of ``columns``.
    """
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = ((conv_id, *row) for conv_id, turns in groupby(_rows(batches), itemgetter(0)) for row in work(turns))
        for part in batched(made, _ROWS_AT_ONCE):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), arrow.types, strict=True)], schema=arrow)

    return rows.mapInArrow(run, schema)


def _audits(rows: DataFrame) -> DataFrame:
    """``conv_id, cost, audit`` from each turn's letter."""
    letters = _by_conversation(rows.select("conv_id", "letter", "at"))
    return _each_conversation(letters, lambda turns: [cheapest_edits("".join(letter for _, letter, _ in turns))], "cost long, audit string")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Findings and repaired turns of all conversations in ``turns`` (``conv_id, turn, role, text``).

    The findings have a row for each conversation: ``gaps`` (missing turn
    numbers), the turns that are ``blank``, ``duplicate`` or ``truncated``
    (the first that holds), ``illegal`` (neighbours whose roles can't follow each other),
    and the ``cost`` and ``audit`` of the cheapest repair. The repaired turns are
    ``conv_id, place, role, text, edit``; a conversation's turns stay together
    and in order within a partition.

    Turns are ordered by number, nulls first, then by role and text. A null role
    or text counts as a space. Rows without a ``conv_id`` are one conversation.
    Memory holds one letter a turn of a conversation, never its texts.
    """
    rows = stored(_with_faults(turns), "turns")
    number = lambda condition: F.count_if(condition).alias
    counts = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *[number(F.col("fault") == fault)(fault) for fault in ("blank", "duplicate", "truncated")],
        number(F.col("illegal"))("illegal"),
    )
    audits = stored(_audits(rows), "audits")
    known = audits.withColumnRenamed("conv_id", "known")
    findings = counts.join(known, F.col("conv_id").eqNullSafe(F.col("known"))).drop("known")
    return findings, _edited(rows, audits)


def _edited(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits; each conversation's audit is read just before its turns."""

    def edited(turns: Iterator[tuple]) -> Iterator[tuple]:
        audit = next(turns)[-1]
        place, due = 0, ("user", "assistant")
        for edit in audit:
            _, _, role, text = next(turns) if edit != "I" else (None, None, None, "")
            if edit == "D":
                continue
            if edit != "K":
                role = due[0]
            place += 1
            yield place, role, text, edit
            if edit != "K" or role[0] != "s":
                due = due[::-1]

    first = audits.select("conv_id", F.lit(0).alias("at"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = first.unionByName(rows.select("conv_id", "at", "role", "text"))
    return _each_conversation(_by_conversation(both), edited, "place long, role string, text string, edit string")


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, as :func:`repair` returns them.

    Conversations without turns have no row.
    """

    def digest(turns: Iterator[tuple]) -> Iterator[tuple[str]]:
        found, line_break = hashlib.sha256(), ""
        for _, role, text in turns:
            found.update(f"{line_break}{role}:{text}".encode())
            line_break = "\n"
        yield (found.hexdigest(),)

    return _each_conversation(repaired.select("conv_id", "role", "text"), digest, "sha256 string")
