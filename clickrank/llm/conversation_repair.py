"""Repair the turn structure of conversations with the fewest edits.

A sound conversation has role initials ``(s?(ua)+)?``: perhaps a system turn, then
user and assistant in turns. Its turns aren't blank, don't repeat an earlier turn
and end like a sentence.

A conversation's turns are aligned (Wagner-Fischer) with the alternating string of roles
of every feasible length. The cheapest alignment so far bounds the diagonals that the
next one has to fill (Ukkonen), and the edits traced back from equally cheap ones are compared
as text. Long conversations are aligned a block of turns at a time, once
for each role that can come before the block, so their cost grows with their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What edits cost. Keeping a turn is free, but an unfinished one that stays adds `UNFINISHED`.
DELETE, REROLE, INSERT, UNFINISHED = 3, 2, 2, 1
#: Turns that are aligned at once.
BLOCK_TURNS = 24
#: Characters of text in the conversations of one output batch.
BATCH_CHARACTERS = 4_000_000

WHITE_SPACE = " \t\n\x0b\x0c\r"
_NEVER = 1 << 60
_ROLES = {"u": "user", "a": "assistant"}
#: Edits that complete a conversation whose last role is the key.
_ENDINGS = {"": "", "a": "", "u": "I", "s": "II"}

_TURNS = "array<struct<role: string, text: string>>"
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _following(role: str) -> str:
    return "a" if role == "u" else "u"


def _pairing(turn: str, role: str) -> int:
    """The cost of giving a turn, coded as in `_code`, a role."""
    if turn == "x":
        return _NEVER
    unfinished = UNFINISHED if turn.isupper() else 0
    if turn.lower() == role:
        return unfinished
    return unfinished + REROLE if role in _ROLES else _NEVER


def _shift(turns: int) -> int:
    """The least cost of having so many turns too many (or, below 0, missing)."""
    return DELETE * turns if turns > 0 else -INSERT * turns


def _align(turns: str, target: str, bound: int) -> tuple[int, str] | None:
    """The least cost of turning ``turns`` into ``target``, and the edits that do so (the
    least in ASCII order), or None if that costs more than ``bound``. Nothing is inserted after the last turn."""
    rows, columns = len(turns), len(target)
    table: list[dict[int, int]] = [{} for _ in turns] + [{columns: 0}]
    for row in range(rows - 1, -1, -1):
        end = columns - rows + row
        low = max(0, row - bound // DELETE, end - bound // INSERT)
        high = min(columns, row + bound // INSERT, end + bound // DELETE)
        here, below = table[row], table[row + 1]
        for column in range(high, low - 1, -1):
            cost = below.get(column, _NEVER) + DELETE
            if column < columns:
                cost = min(cost, below.get(column + 1, _NEVER) + _pairing(turns[row], target[column]))
                if target[column] in _ROLES:
                    cost = min(cost, here.get(column + 1, _NEVER) + INSERT)
            here[column] = cost
    total = table[0].get(0, _NEVER)
    if total > bound:
        return None
    edits, row, column, left = [], 0, 0, total
    while row < rows:
        if table[row + 1].get(column, _NEVER) + DELETE == left:
            edits.append("D")
            row += 1
        elif column < columns and target[column] in _ROLES and table[row].get(column + 1, _NEVER) + INSERT == left:
            edits.append("I")
            column += 1
        else:
            edits.append("K" if turns[row].lower() == target[column] else "R")
            row, column = row + 1, column + 1
        left = table[row].get(column, _NEVER)
    return total, "".join(edits)


@lru_cache(maxsize=100_000)
def _align_block(turns: str, before: str) -> dict[str, tuple[int, str]]:
    """The cheapest edits of a block that comes after the role ``before``, by the last role after them."""
    best: dict[str, tuple[int, str]] = {}
    openings = ["", "s"] if not before else [""]
    # More than two insertions in a row would only add a pair that could be left out.
    for length in sorted(range(2 * len(turns) + 3), key=lambda n: (abs(n - len(turns)), n)):
        for opening in openings:
            alternating = "ua" * length if _following(before or opening) == "u" else "au" * length
            target = (opening + alternating)[:length]
            last = target[-1:] or before
            bound = best[last][0] if last in best else DELETE * len(turns) + INSERT * length
            if _shift(len(turns) - length) <= bound and (found := _align(turns, target, bound)):
                best[last] = min(best.get(last, found), found)
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The cost and the edits (K, R, D and I in order) that repair a conversation, whose turns are coded as in `_code`."""
    # By last role: cost, place among the states in order of their edits, and the blocks' edits as a linked list.
    states: dict[str, tuple[int, int, tuple | None]] = {"": (0, 0, None)}
    for start in range(0, len(turns), BLOCK_TURNS):
        found: dict[str, tuple[int, int, str, tuple | None]] = {}
        for before, (cost, place, edits) in states.items():
            for last, (more, block) in _align_block(turns[start:start + BLOCK_TURNS], before).items():
                option = (cost + more, place, block, edits)
                found[last] = min(found.get(last, option), option, key=itemgetter(0, 1, 2))
        order = sorted(found, key=lambda last: found[last][1:3])
        states = {last: (found[last][0], order.index(last), (found[last][3], found[last][2])) for last in found}
    cost, _, last = min((cost + INSERT * len(_ENDINGS[last]), place, last) for last, (cost, place, _) in states.items())
    blocks, link = [_ENDINGS[last]], states[last][2]
    while link:
        link, block = link
        blocks.append(block)
    return cost, "".join(reversed(blocks))


def _apply(turns: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    repaired, source, last = [], iter(turns), ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(source)
        if edit == "D":
            continue
        if edit != "K":
            role = _ROLES[_following(last)]
        repaired.append({"role": role, "text": text})
        last = role[:1]
    return repaired


def _code(role: str, fault: str | None) -> str:
    """A turn as one letter: its role's initial (``o`` for other roles), upper case if
    it is unfinished, or ``x`` if it has to go."""
    if fault in ("blank", "duplicate"):
        return "x"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return initial.upper() if fault else initial


def repair(rows: list[tuple[int | None, str, str]]) -> dict:
    """Audit and repair one conversation, given its turns ``(turn, role, text)`` in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(WHITE_SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    initials = [role[:1] for _, role, _ in rows]
    cost, edits = cheapest_edits("".join(_code(role, fault) for (_, role, _), fault in zip(rows, faults)))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(initials, initials[1:])),
        "cost": cost, "audit": edits, "repaired": _apply([(role, text) for _, role, text in rows], edits),
    }


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Audit and repair every conversation.

    Returns one row per value of ``conversation``, NULL included:

    * ``gaps``: turn numbers missing between the first and the last;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault (no text, role and
      text seen earlier, no ``.``, ``!`` or ``?`` at the end);
    * ``illegal``: neighbouring turns whose roles may not follow each other;
    * ``cost`` and ``audit``: the cheapest repair, an initial for every edit (Keep, Rerole, Delete, Insert);
    * ``repaired``: the turns after it, each with ``role`` and ``text``.

    Turns are taken by number, NULL first; those of equal number by role, then text. A NULL
    role or text counts as one space. Other columns are ignored. A conversation is read by one task
    and returned in one row, so its text has to fit in a row.
    """
    key = turns.schema[conversation]
    schema = (f"`{conversation}` {key.dataType.simpleString()}, " + ", ".join(f"{name} bigint" for name in _COUNTS)
              + f", audit string, repaired {_TURNS}")

    def conversations(batches) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        return groupby(rows, key=itemgetter(0))

    def run(batches):
        kind, found, size = None, [], 0

        def batch() -> pa.RecordBatch:
            names = [*_COUNTS, "audit", "repaired"]
            types = [*[pa.int64()] * len(_COUNTS), pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
            return pa.RecordBatch.from_arrays(
                [pa.array([name for name, _ in found], kind), *(pa.array([x[name] for _, x in found], t) for name, t in zip(names, types))],
                [conversation, *names])

        def typed(batches):
            nonlocal kind
            for part in batches:
                kind = part.schema.field(0).type
                yield part

        for name, rows in conversations(typed(batches)):
            rows = [row[1:] for row in rows]
            found.append((name, repair(rows)))
            size += 100 * len(rows) + sum(len(x) for _, _, x in rows)
            if size > BATCH_CHARACTERS:
                yield batch()
                found, size = [], 0
        if found:
            yield batch()

    filled = turns.select(F.col(conversation), F.col(turn).cast("bigint").alias("turn"),
                          *(F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in (role, text)))
    order = [F.col(conversation), F.col("turn").asc_nulls_first(), F.col(role), F.col(text)]
    return filled.repartition(conversation).sortWithinPartitions(*order).mapInArrow(run, schema)
