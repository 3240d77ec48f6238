"""Role repair against all possible repairs. All chat turns are made up for the tests."""

import itertools

import pytest

from bankpulse.llm.chat_format import FOLLOWS, ROLES, RepairCosts, format_conversations, repair_roles


def empty_turns(state, role):
    """The fewest turns that must stand between two roles, by a search over all that may follow."""
    reached, n = set(FOLLOWS[state]), 0
    while role not in reached:
        reached, n = {r for x in reached for r in FOLLOWS[x]}, n + 1
        if n > 5:
            return float("inf")
    return n


def least_cost(given, costs):
    best = float("inf")
    for roles in itertools.product(ROLES, repeat=len(given)):
        cost, state = 0.0, ""
        for old, new in zip(given, roles):
            cost += 0 if old == new else costs.relabel if old in ROLES else costs.name_unknown
            gap = costs.insert * empty_turns(state, new)
            cost += min(gap, costs.merge) if state == new else gap
            state = new
        best = min(best, cost if state == "assistant" else cost + costs.insert * (1 + empty_turns(state, "assistant")))
    return best


@pytest.mark.parametrize("costs", [RepairCosts(), RepairCosts(merge=5, insert=1, relabel=1.5)])
def test_no_repair_is_cheaper(costs):
    for n in range(1, 5):
        for given in itertools.product((*ROLES, None), repeat=n):
            cost, turns = repair_roles(list(given), costs)
            assert cost == pytest.approx(least_cost(given, costs)), given
            assert [i for _, i in turns if i is not None] == list(range(n))
            shown = [""]
            for role, number in turns:
                if role != shown[-1]:
                    assert role in FOLLOWS[shown[-1]]
                    shown.append(role)
            assert shown[-1] == "assistant"


def test_conversations(spark):
    rows = [
        (1, 2, "assistant", "Hello.", "x"), (1, 1, " User ", "Hi <|end|>", "x"), (1, 1, " User ", "Hi <|end|>", "x"),
        (2, 1, "user", "One", "x"), (2, 2, "user", None, "x"), (2, 3, "assistant", "", "x"),
        (None, 1, "user", "Alone", "x"), (3, None, None, None, None),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, said string")
    found = {r["conv_id"]: r for r in format_conversations(turns).collect()}
    assert found[1]["rendered"] == "<|user|>\nHi < |end|><|end|>\n<|assistant|>\nHello.<|end|>\n"
    assert (found[1]["n_turns"], found[1]["cost"]) == (2, 0.0)
    assert found[2]["rendered"] == "<|user|>\nOne\n<|end|>\n<|assistant|>\n<|end|>\n"
    assert found[None]["roles"][-1] == "assistant"
    assert found[3]["roles"][-1] == "assistant"
    assert format_conversations(turns.limit(0)).collect() == []
