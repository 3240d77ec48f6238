"""Chat formatting: repair the order of roles at the least cost, then render the turns.

A legal conversation follows an automaton: an optional system turn, then user and assistant
in turn, the assistant last. Dynamic programming over its states finds the cheapest way to
make a conversation legal: merge a turn into the one before, give it another role, or put
an empty turn in between.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Roles that may follow each role; "" is the start of a conversation.
FOLLOWS = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
LAST = "assistant"
ROLES = ("system", "user", "assistant")
#: Empty turns that let a role follow another, the fewest there are.
BRIDGES = {
    (state, role): next(
        bridge
        for bridge in ((), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user"), None)
        if bridge is None or all(b in FOLLOWS[a] for a, b in zip((state, *bridge), (*bridge, role)))
    )
    for state in FOLLOWS
    for role in ROLES
}


@dataclass(frozen=True)
class RepairCosts:
    """Relabelling costs most: it puts words into another speaker's mouth."""

    merge: float = 1.0
    insert: float = 3.0
    relabel: float = 4.0
    name_unknown: float = 0.5


def repair_roles(roles: list[str | None], costs: RepairCosts = RepairCosts()) -> tuple[float, list[tuple[str, int | None]]]:
    """The least cost, and the repaired turns as ``(role, number of the given turn)``.

    An inserted turn has the number None; a merged turn has the role of the one before and
    follows it with its own number. Of equally cheap repairs the first in the order of
    ``ROLES`` wins. No turns stay no turns.
    """
    if not roles:
        return 0.0, []
    best: dict[str, float] = {"": 0.0}
    steps: list[dict[str, tuple[str, tuple[str, ...]]]] = []
    for given in roles:
        reached: dict[str, float] = {}
        step: dict[str, tuple[str, tuple[str, ...]]] = {}
        for role in ROLES:
            named = 0.0 if given == role else costs.relabel if given in ROLES else costs.name_unknown
            for state, cost in best.items():
                ways = [(costs.merge, ())] if state == role else []
                if (bridge := BRIDGES[state, role]) is not None:
                    ways.append((costs.insert * len(bridge), bridge))
                for extra, bridge in ways:
                    if cost + named + extra < reached.get(role, float("inf")):
                        reached[role] = cost + named + extra
                        step[role] = (state, bridge)
        best = reached
        steps.append(step)
    ends = {role: cost + (0 if role == LAST else costs.insert * (1 + len(BRIDGES[role, LAST]))) for role, cost in best.items()}
    role = min(ends, key=ends.__getitem__)
    total = ends[role]
    turns: list[tuple[str, int | None]] = []
    if role != LAST:
        turns = [(r, None) for r in (LAST, *reversed(BRIDGES[role, LAST]))]
    for number in range(len(roles) - 1, -1, -1):
        before, bridge = steps[number][role]
        turns += [(role, number), *((r, None) for r in reversed(bridge))]
        role = before
    return total, turns[::-1]


def render(turns: list[tuple[str, int | None]], texts: list[str | None]) -> str:
    """Turns between start and end marks; marks inside a text are broken up by a blank."""
    parts, last = [], None
    for role, number in turns:
        text = "" if number is None else (texts[number] or "").replace("<|", "< |")
        if role == last and parts:
            parts[-1] += "\n" + text
        else:
            parts.append(f"<|{role}|>\n{text}")
        last = role
    return "".join(part + "<|end|>\n" for part in parts)


def format_conversations(turns: DataFrame, costs: RepairCosts = RepairCosts()) -> DataFrame:
    """One row for each conversation: ``conv_id, n_turns, cost, roles, rendered``.

    ``turns`` needs ``conv_id, turn, role, text``. Turns go by number, NULL first, equal numbers by
    role and text; exact repeats of a turn count once. Role names are compared in lower case
    without blanks around them. A turn without a conversation is one by itself.
    """

    @F.pandas_udf("cost double, roles array<string>, rendered string")
    def formatted(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for roles, texts in batches:
            rows = []
            for own_roles, own_texts in zip(roles, texts):
                cost, repaired = repair_roles(list(own_roles), costs)
                shown = [r for i, (r, _) in enumerate(repaired) if i == 0 or repaired[i - 1][0] != r]
                rows.append((cost, shown, render(repaired, list(own_texts))))
            yield pd.DataFrame(rows, columns=["cost", "roles", "rendered"])

    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    said = F.struct("turn", F.lower(F.trim("role")).alias("role"), "text")
    whole = (
        turns.select("conv_id", alone.alias("alone"), said.alias("said"))
        .groupBy("conv_id", "alone")
        .agg(F.array_sort(F.collect_set("said")).alias("said"))
    )
    found = whole.withColumn("found", formatted("said.role", "said.text"))
    return found.select("conv_id", F.size("said").alias("n_turns"), "found.*")
