"""Repair the structure of conversations: an optional system turn, then user and assistant in turn.

A conversation's turns are aligned to the strings that this grammar allows, at every feasible length,
by edit distance (Wagner and Fischer), within bands that the cost of the best alignment so far permits
(Ukkonen). Of equally cheap alignments the one with the first audit in ASCII order wins. An audit
names the edits in order: (K)eep, give a new (R)ole, (D)elete, (I)nsert an empty turn.

Long conversations are aligned in sections from the last to the first: only the cost of what follows,
for each role that may come next, passes from one to the other. So time grows with the number of turns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from runcost.llm.text_columns import map_batches
from runcost.llm.turns import record_batch, turn_order

REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
#: Faults of a turn; only the first that applies counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
SPACES = " \t\n\x0b\x0c\r"
#: Rows aligned at once.
SECTION_ROWS = 64
#: Repaired turns are passed on when they hold this many characters together.
BATCH_CHARS = 4 << 20

_OTHER = {"u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
#: What came last: nothing yet, the system turn, a user turn or an assistant turn.
NOTHING, SYSTEM = "", "s"
#: Costs after the last row: the grammar ends after nothing or an assistant turn.
_END = ((NOTHING, 0), ("a", 0))


def _table(rows: tuple[tuple[str, int], ...], last_role: str, after: int, at_end: bool, most: int) -> list[dict[int, tuple[int, str]]]:
    """Per row i and number n of roles still to come: the least cost and audit from row i on.

    The roles alternate and end in ``last_role``. Cells that cost over ``most`` in any case are left out.
    """
    lower, upper = most // DELETE, most // INSERT
    below = {0: (after, "")}
    if at_end:
        for n in range(1, upper + 1):
            below[n] = (after + INSERT * n, "I" * n)
    table = [below]
    for left, (role, fault) in enumerate(reversed(rows), 1):
        cells: dict[int, tuple[int, str]] = {}
        for n in range(max(0, left - lower), left + upper + 1):
            options = []
            if n in below:
                cost, audit = below[n]
                options.append((cost + DELETE, "D" + audit))
            if n and n - 1 in below and fault not in (BLANK, DUPLICATE):
                wanted = last_role if n % 2 else _OTHER[last_role]
                cost, audit = below[n - 1]
                cost += CUT_SHORT * (fault == TRUNCATED)
                options.append((cost, "K" + audit) if role == wanted else (cost + REROLE, "R" + audit))
            if n - 1 in cells:
                cost, audit = cells[n - 1]
                options.append((cost + INSERT, "I" + audit))
            if options:
                cells[n] = min(options)
        table.append(cells)
        below = cells
    return table[::-1]


@lru_cache(maxsize=1 << 14)
def align_section(rows: tuple[tuple[str, int], ...], after: tuple[tuple[str, int], ...], before: tuple[str, ...], at_end: bool) -> dict[str, tuple[int, str, str]]:
    """Per last role before the section: the least cost to the end, the audit, and the section's last role.

    ``rows`` holds each turn's role initial and fault, ``after`` the cost of what follows per last role.
    """
    following, size = dict(after), len(rows)
    most = 10
    while True:
        tables = {role: _table(rows, role, following[role], at_end, most) for role in _OTHER if role in following}
        best = {}
        for came in before:
            first = "a" if came == "u" else "u"
            options = [(DELETE * size + following[came], "D" * size, came)] if came in following else []
            for role, table in tables.items():
                options += [(*cell, role) for n, cell in table[0].items() if n and (role if n % 2 else _OTHER[role]) == first]
            if came == NOTHING:
                for i, (own, fault) in enumerate(rows):
                    if own != SYSTEM or fault in (BLANK, DUPLICATE):
                        continue
                    cost, audit = DELETE * i + CUT_SHORT * (fault == TRUNCATED), "D" * i + "K"
                    if SYSTEM in following:
                        left = size - i - 1
                        options.append((cost + DELETE * left + following[SYSTEM], audit + "D" * left, SYSTEM))
                    for role, table in tables.items():
                        options += [(cost + c, audit + a, role) for n, (c, a) in table[i + 1].items() if n and (role if n % 2 else _OTHER[role]) == "u"]
            best[came] = min(options, default=(math.inf, "", ""))
        incumbent = max(cost for cost, *_ in best.values()) - min(following.values())
        if incumbent <= most:
            return best
        most = 2 * most if incumbent == math.inf else incumbent


def cheapest_audit(rows: list[tuple[str, int]], section_rows: int = SECTION_ROWS) -> tuple[int, str]:
    """The cost and audit of the cheapest repair of turns given by role initial and fault."""
    after, parts = _END, []
    for start in reversed(range(0, len(rows), section_rows)):
        before = (NOTHING, SYSTEM, "u", "a") if start else (NOTHING,)
        part = align_section(tuple(rows[start : start + section_rows]), after, before, not parts)
        after = tuple((came, cost) for came, (cost, *_) in part.items())
        parts.append(part)
    came, audit = NOTHING, []
    for part in reversed(parts):
        _, edits, came = part[came]
        audit.append(edits)
    return dict(after)[NOTHING], "".join(audit)


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def audit_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair its structure.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` (role and text occurred before) and
    ``truncated`` (no final ``.``, ``!`` or ``?``) count turns by their first fault; ``illegal`` counts
    neighbours whose roles may not follow each other. ``cost`` and ``audit`` describe the repair, in
    which blank and duplicate turns go. A null role or text counts as empty, and null turn numbers come
    first. Texts are not shuffled, only their digests.
    """
    role_text, body = F.coalesce(F.col(f"`{role}`"), F.lit("")), F.coalesce(F.col(f"`{text}`"), F.lit(""))
    trimmed = F.rtrim(body, F.lit(SPACES))
    fault = F.when(trimmed == "", BLANK).when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    light = rows.select(
        F.col(f"`{conversation}`").alias("conversation"),
        F.col(f"`{turn}`").cast("long").alias("turn"),
        role_text.alias("role"),
        F.md5(body.cast("binary")).alias("digest"),
        fault.alias("fault"),
    ).repartition("conversation")
    order = [F.col("turn").asc_nulls_first(), "role", "digest"]
    seen = F.row_number().over(Window.partitionBy("conversation", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    light = light.withColumn("fault", F.when(seen & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")))
    light = light.sortWithinPartitions("conversation", *order).select("conversation", "turn", F.left("role", F.lit(1)).alias("role"), "fault")
    schema = StructType([StructField(conversation, light.schema["conversation"].dataType)] + [StructField(c, LongType()) for c in _COUNTS] + [StructField("audit", StringType())])

    def audit(held: list[tuple[str, int]], numbers: tuple[int, int, int]) -> list:
        faults = [fault for _, fault in held]
        illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(held, held[1:], strict=False))
        lowest, highest, distinct = numbers
        gaps = highest - lowest + 1 - distinct if distinct else 0
        return [gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_audit(held)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, numbers = None, [], (0, 0, 0)
        for batch in batches:
            done = []
            for own, number, initial, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and own != current:
                    done.append([current, *audit(held, numbers)])
                    held, numbers = [], (0, 0, 0)
                current = own
                held.append((initial, fault))
                if number is not None:
                    lowest, highest, distinct = numbers
                    numbers = (lowest, number, distinct + (number != highest)) if distinct else (number, number, 1)
            if done:
                yield record_batch(done, schema)
        if held:
            yield record_batch([[current, *audit(held, numbers)]], schema)

    return map_batches(light, run, schema)


def repair_conversations(rows: DataFrame, audits: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns left after the edits that ``audits``, from :func:`audit_conversations`, name.

    Each has its conversation, ``position`` from 1, ``role``, ``text`` and ``edit`` (K, R or I).
    Conversations stay whole and in order within a partition. Each audit travels ahead of its
    conversation's rows, so that turns are repaired one by one as they stream past.
    """
    key = F.col(f"`{conversation}`").alias("conversation")
    role_text, body = F.coalesce(F.col(f"`{role}`"), F.lit("")), F.coalesce(F.col(f"`{text}`"), F.lit(""))
    turns = rows.select(key, F.lit(1).alias("kind"), F.col(f"`{turn}`").cast("long").alias("turn"), role_text.alias("role"), body.alias("text"))
    ahead = audits.select(key, F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = ahead.union(turns).repartition("conversation")
    both = both.sortWithinPartitions("conversation", "kind", *turn_order(F.col("turn"), F.col("role"), F.col("text")))
    schema = StructType(
        [StructField(conversation, both.schema["conversation"].dataType), StructField("position", LongType())]
        + [StructField(c, StringType()) for c in ("role", "text", "edit")]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, position, system = "", 0, 0, False
        done, chars = [], 0
        for batch in batches:
            kinds, keys, roles = (batch.column(c).to_pylist() for c in ("kind", "conversation", "role"))
            for i, kind in enumerate(kinds):
                if kind == 0:
                    audit, at, position, system = batch.column("text")[i].as_py(), 0, 0, False
                else:
                    edit = audit[at]
                    at += 1
                    if edit != "D":
                        own = roles[i]
                        system = system or (position == 0 and edit == "K" and own[:1] == SYSTEM)
                        if edit == "R":
                            own = _ROLES["ua"[(position - system) % 2]]
                        position += 1
                        body = batch.column("text")[i].as_py()
                        done.append((keys[i], position, own, body, edit))
                        chars += len(body)
                # turns to insert before the next row, or after the last one
                while at < len(audit) and audit[at] == "I":
                    done.append((keys[i], position + 1, _ROLES["ua"[(position - system) % 2]], "", "I"))
                    at, position = at + 1, position + 1
                if chars > BATCH_CHARS:
                    yield record_batch(done, schema)
                    done, chars = [], 0
            if done:
                yield record_batch(done, schema)
                done, chars = [], 0

    return map_batches(both, run, schema)
