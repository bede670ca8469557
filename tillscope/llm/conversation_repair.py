"""Conversations brought back to the form that chat training expects, by the cheapest edits.

A repaired conversation is a system turn at most, then user and assistant in turn,
ending with the assistant; or nothing. Edits are steps through a lattice: a node
is the number of turns dealt with and the role that was written last. An auction
finds the distances to the end: a path grows along the arc that is cheapest at
current prices and draws back whenever the node at its tip has to raise its own.
Nodes are taken from the end on, so a path only grows until it meets a finished
one, and the work is in proportion to the turns. Once prices are final, every
arc whose cost equals the difference of its prices lies on a cheapest way on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3

_SPACE = " \t\n\v\f\r"
#: What was written last, and the role that has to follow.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWING = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLE = {_SYSTEM: "system", _USER: "user", _ASSISTANT: "assistant"}

#: Signs of a turn: its role's initial (x: any other), as a capital if it is cut off; REJECTED if it has to go.
REJECTED = "-"
_INITIALS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}

#: Conversations whose signs were seen before are not solved again, up to so many turns.
REMEMBERED_TURNS = 64
#: Repaired conversations are handed on when they hold so many characters.
OUTPUT_CHARS = 16 << 20


def _arcs(sign: str, last: int) -> list[tuple[str, int, int, int]]:
    """Edits at a turn, by initial: cost, turns dealt with and what is then written last. An empty sign is the end."""
    following = _FOLLOWING[last]
    arcs = [("I", INSERT, 0, following)]
    if sign:
        arcs.append(("D", DELETE, 1, last))
    if sign and sign != REJECTED:
        own, extra = _INITIALS.get(sign.lower()), CUT_OFF if sign.isupper() else 0
        if own == following or (own == _SYSTEM and last == _START):
            arcs.append(("K", extra, 1, own))
        arcs.append(("R", REROLE + extra, 1, following))
    return sorted(arcs)


_ARCS = {sign: [_arcs(sign, last) for last in range(4)] for sign in ["", REJECTED, *"suaxSUAX"]}


def prices(signs: str) -> list[int]:
    """Least cost from each node to the end; node ``4 * turns + last``.

    Nodes of a turn start at the lowest price of the next one, which no way to the end can undercut.
    """
    price = [0] * (4 * len(signs) + 4)
    final = [False] * len(price)
    for last in (_START, _ASSISTANT):
        final[4 * len(signs) + last] = True
    for origin in range(len(price) - 1, -1, -1):
        if origin % 4 == 3 and origin + 1 < len(price):
            price[origin - 3 : origin + 1] = [min(price[origin + 1 : origin + 5])] * 4
        path = [origin]
        while not final[path[-1]]:
            node = path[-1]
            turn, last = divmod(node, 4)
            offers = _ARCS[signs[turn : turn + 1]][last]
            cost, best = min((cost + price[4 * (turn + step) + then], 4 * (turn + step) + then) for _, cost, step, then in offers)
            if cost == price[node]:
                path.append(best)
            else:
                price[node] = cost
                if len(path) > 1:
                    path.pop()
        for node in path:
            final[node] = True
    return price


def cheapest_edits(signs: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits: Delete, Insert, Keep, Rerole; of several the first in the alphabet."""
    price, node, edits = prices(signs), 0, []
    while node not in (4 * len(signs) + _START, 4 * len(signs) + _ASSISTANT):
        turn, last = divmod(node, 4)
        for edit, cost, step, then in _ARCS[signs[turn : turn + 1]][last]:
            following = 4 * (turn + step) + then
            if price[node] == cost + price[following]:
                break
        edits.append(edit)
        node = following
    return price[0], "".join(edits)


_remembered_edits = lru_cache(maxsize=1 << 16)(cheapest_edits)


def _sign(role: str, text: str, seen: set[tuple[str, str]]) -> tuple[str, str | None]:
    """Sign of a turn and its first fault."""
    body = text.rstrip(_SPACE)
    if not body:
        return REJECTED, "blank"
    if (role, text) in seen:
        return REJECTED, "duplicate"
    initial = role[:1] if role[:1] in _INITIALS else "x"
    return (initial, None) if body[-1] in ".!?" else (initial.upper(), "truncated")


def _edited(turns: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    rest, last, out = iter(turns), _START, []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        last = _INITIALS[role[:1]] if edit == "K" else _FOLLOWING[last]
        out.append({"role": role if edit == "K" else _ROLE[last], "text": text})
    return out


def repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, given its ``turn, role, text`` in order."""
    seen, signs = set(), []
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        sign, fault = _sign(role, text, seen)
        seen.add((role, text))
        signs.append(sign)
        if fault:
            faults[fault] += 1
    initials = [role[:1] for _, role, _ in turns]
    numbers = {turn for turn, _, _ in turns if turn is not None}
    cost, edits = (_remembered_edits if len(signs) <= REMEMBERED_TURNS else cheapest_edits)("".join(signs))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **faults,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": edits,
        "turns": _edited([(role, text) for _, role, text in turns], edits),
    }


_FOUND = pa.schema(
    [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)
_FOUND_DDL = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns array<struct<role: string, text: string>>"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations whose rows follow each other."""
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema([pa.field("conversation", first.schema.field(0).type), *_FOUND])
    rows = (row for part in ([first], batches) for row in _rows(part))
    out, chars = [], 0
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        found = repair([row[1:] for row in turns])
        out.append({"conversation": conversation, **found})
        chars += 100 + sum(len(turn["text"]) for turn in found["turns"])
        if chars >= OUTPUT_CHARS:
            yield pa.RecordBatch.from_pylist(out, schema)
            out, chars = [], 0
    yield pa.RecordBatch.from_pylist(out, schema)


def repair_conversations(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired ``turns``.

    Turns follow their number, those without one first; equal numbers follow role
    and text. Each turn counts under its first fault: ``blank``, ``duplicate`` (of
    an earlier one with the same role and text) or ``truncated`` (no ``.``, ``!`` or
    ``?`` at its end). ``gaps`` counts missing numbers and ``illegal`` neighbouring
    roles that cannot follow each other.

    Keeping a turn is free, giving it another role costs 3, deleting it 4 and
    inserting an empty one 3; a truncated turn that stays costs 3 more. Blank and
    duplicate turns have to go. ``audit`` lists the initials of the edits. A null
    role or text is one space, a null id is an id of its own. Other columns are
    not read, and no rows give no conversations.

    A conversation is repaired in one task, which has to hold its text.
    """
    filled = lambda name: F.coalesce(F.col(name), F.lit(" "))
    turns = rows.select(F.col(id_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"), filled(role_col).alias("role"), filled(text_col).alias("text"))
    ordered = turns.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
    id_type = turns.schema["conversation"].dataType.simpleString()
    return ordered.mapInArrow(_repair_sorted, f"conversation {id_type}, {_FOUND_DDL}").withColumnRenamed("conversation", id_col)
