"""Repairing the turns of conversations so that user and assistant alternate, at the least cost.

A repaired conversation is empty or has an optional system turn and then pairs of a
user and an assistant turn. Turns may be kept, given another role, deleted or inserted.
The least cost of what is left to repair depends on how the repaired part ends, so it
is a vector with one cost per ending. Less its smallest entry, a vector is one of a few;
tables made beforehand hold, for each of them and every row of three turns, the vector
before those turns. A conversation is costed from its end, a table entry at a time.
Edits are then traced from its beginning, each row of three turns being worked out
anew from the vector behind it.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLOCK = 3

# How the repaired part ends. A complete conversation is empty or ends with the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ENDINGS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
# The only turn that may be inserted or renamed to after each ending.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)

# A turn is a number: its fault times 4, plus the ending that its role makes, 0 for other roles.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
MUST_GO = 4 * BLANK
LEGAL_PAIRS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

WHITE_SPACE = " \t\n\x0b\x0c\r"
BATCH_ROWS = 2000


def edits(turn: int, ending: int) -> Iterator[tuple[str, int, int]]:
    """What may be done with a turn after an ending: the edit, its cost and the ending it leaves."""
    yield DELETE, DELETE_COST, ending
    if turn < MUST_GO:
        extra, role = TRUNCATED_COST * (turn // 4 == TRUNCATED), turn % 4
        if role == NEXT[ending] or (role == SYSTEM and ending == NOTHING):
            yield KEEP, extra, role
        yield RENAME, RENAME_COST + extra, NEXT[ending]


def before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least costs from a turn on, by ending before it, given those behind it."""
    costs = [min(cost + after[left] for _, cost, left in edits(turn, ending)) for ending in range(4)]
    for ending in (USER, ASSISTANT, NOTHING, SYSTEM):
        costs[ending] = min(costs[ending], INSERT_COST + costs[NEXT[ending]])
    return tuple(costs)


@lru_cache(maxsize=1)
def block_tables() -> tuple[list[tuple[int, ...]], list[dict[bytes, tuple[int, int]]]]:
    """All vectors, smallest entry 0, and for each the vector before every row of ``BLOCK`` turns, with what it lost."""
    vectors, number, tables = [AT_END], {AT_END: 0}, []
    for vector in vectors:
        table = {}
        for block in product(range(MUST_GO + 1), repeat=BLOCK):
            costs = vector
            for turn in reversed(block):
                costs = before(turn, costs)
            least = min(costs)
            costs = tuple(cost - least for cost in costs)
            if costs not in number:
                number[costs] = len(vectors)
                vectors.append(costs)
            table[bytes(block)] = number[costs], least
        tables.append(table)
    return vectors, tables


@lru_cache(maxsize=100_000)
def trace(block: bytes, behind: tuple[int, ...], ending: int) -> tuple[str, int]:
    """The cheapest edits of a few turns after an ending, of equals the first in the alphabet, and the ending they leave."""
    costs = [behind]
    for turn in reversed(block):
        costs.append(before(turn, costs[-1]))
    done = []
    for turn in block:
        here, after = costs.pop(), costs[-1]
        while True:
            options = [(edit, left) for edit, cost, left in edits(turn, ending) if cost + after[left] == here[ending]]
            if INSERT_COST + here[NEXT[ending]] == here[ending]:
                options.append((INSERT, NEXT[ending]))
            edit, ending = min(options)
            done.append(edit)
            if edit != INSERT:
                break
    return "".join(done), ending


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The least cost of repairing a conversation, and its edits in order; of equally cheap ones, the first in the alphabet."""
    vectors, tables = block_tables()
    turns = turns.translate(bytes(min(turn, MUST_GO) for turn in range(256)))
    first = len(turns) % BLOCK
    at, cost, behind = 0, 0, array("H")
    for start in range(len(turns) - BLOCK, first - 1, -BLOCK):
        behind.append(at)
        at, more = tables[at][turns[start:start + BLOCK]]
        cost += more
    costs = vectors[at]
    for turn in reversed(turns[:first]):
        costs = before(turn, costs)
    done, ending = trace(turns[:first], vectors[at], NOTHING)
    parts = [done]
    for start in range(first, len(turns), BLOCK):
        done, ending = trace(turns[start:start + BLOCK], vectors[behind.pop()], ending)
        parts.append(done)
    parts.append(INSERT * (AT_END[ending] // INSERT_COST))
    return cost + costs[NOTHING], "".join(parts)


def repaired(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The roles and texts that the edits make of a conversation's turns, taken one by one."""
    ending, turns = NOTHING, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == KEEP:
            ending = ENDINGS[role[0]]
            yield role, text
        elif edit != DELETE:
            ending = NEXT[ending]
            yield ROLE_NAMES[ending], text


def examined(turns: DataFrame) -> DataFrame:
    """All turns in order, each conversation twice: first what its turns are like, then their texts.

    So a conversation's edits are known before its first text arrives, and no text
    is held. Turns with one number are ordered by a digest of role and text.
    Equal turns of one conversation are told by that digest, counted before they
    are shuffled by conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.col("conv_id").alias("conversation"), "turn", role.alias("role"), text.alias("text"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("digest"))
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    initial = F.left("role", F.lit(1))
    ending = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    seen_before = F.row_number().over(Window.partitionBy("conversation", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    kinds = (
        rows.select("conversation", "turn", "digest", (4 * fault + ending).alias("kind"))
        .groupBy("conversation", "turn", "digest", "kind").agg(F.count("*").alias("copies"))
        .withColumn("again", seen_before)
    )
    both = kinds.withColumn("has_text", F.lit(False)).unionByName(rows.withColumn("has_text", F.lit(True)), allowMissingColumns=True)
    return (
        both.repartition("conversation")
        .sortWithinPartitions("conversation", "has_text", F.col("turn").asc_nulls_first(), "digest")
        .select("conversation", "has_text", "turn", "kind", "copies", "again", "role", "text")
    )


def conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, dict, Iterator[tuple[str, str]]]]:
    """Each conversation of ``examined`` rows with its report and, while it is the current one, its repaired turns."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conversation, own in groupby(rows, itemgetter(0)):
        parts = groupby(own, itemgetter(1))
        kinds, numbers, lowest, highest = bytearray(), 0, None, None
        for _, _, turn, kind, copies, again, _, _ in next(parts)[1]:
            repeat = kind if kind >= MUST_GO else 4 * DUPLICATE + kind % 4
            kinds.append(repeat if again else kind)
            kinds.extend(bytes([repeat]) * (copies - 1))
            if turn is not None and turn != highest:
                lowest, highest, numbers = turn if lowest is None else lowest, turn, numbers + 1
        cost, audit = cheapest_edits(bytes(kinds))
        roles = kinds.translate(bytes(kind % 4 for kind in range(256)))
        faults = kinds.translate(bytes(kind // 4 for kind in range(256)))
        report = {
            "gaps": highest - lowest + 1 - numbers if numbers else 0,
            "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
            "illegal": sum(pair not in LEGAL_PAIRS for pair in zip(roles, roles[1:])), "cost": cost, "audit": audit}
        yield conversation, report, repaired(audit, ((role, text) for *_, role, text in next(parts)[1]))


def in_batches(rows: Iterable[tuple], columns: StructType) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded length."""
    schema, rows = to_arrow_schema(columns), iter(rows)
    while held := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def reports(turns: DataFrame) -> DataFrame:
    """For each conversation of ``turns`` (``conv_id, turn, role, text``) its faults and its cheapest repair.

    ``gaps`` are turn numbers missing between the smallest and the largest. A turn's
    first fault counts: ``blank``; ``duplicate``, when role and text were seen earlier;
    ``truncated``, when no full stop, question or exclamation mark ends it. Blank and
    duplicate turns have to be deleted. ``illegal`` counts neighbours other than system
    and user, user and assistant, or assistant and user, told by their initials.
    ``audit`` has a letter for each edit in order: keep, rename the role, delete, insert.
    ``repaired_sha256`` is the digest of the repaired turns as lines ``role:text``.

    Null numbers come first and make no gaps; null roles and texts count as empty.
    Equal rows are copies of one turn. An empty table gives no rows.
    """
    columns = StructType([turns.schema["conv_id"]]).add("gaps", "long").add("blank", "long").add("duplicate", "long")
    columns = columns.add("truncated", "long").add("illegal", "long").add("cost", "long").add("audit", "string").add("repaired_sha256", "string")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, report, kept in conversations(batches):
            digest = hashlib.sha256()
            separator = ""
            for role, text in kept:
                digest.update(f"{separator}{role}:{text}".encode("utf-8", "surrogatepass"))
                separator = "\n"
            yield conversation, *report.values(), digest.hexdigest()

    return examined(turns).mapInArrow(lambda batches: in_batches(rows(batches), columns), columns)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns that the cheapest repair leaves: ``conv_id, turn, role, text``, numbered anew from 0.

    See ``reports`` for what is repaired. Inserted turns have an empty text, to be
    filled or left out of training. Conversations with nothing left have no rows.
    """
    columns = StructType([turns.schema["conv_id"]]).add("turn", "long").add("role", "string").add("text", "string")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, _, kept in conversations(batches):
            for place, (role, text) in enumerate(kept):
                yield conversation, place, role, text

    return examined(turns).mapInArrow(lambda batches: in_batches(rows(batches), columns), columns)
