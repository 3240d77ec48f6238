"""Linked identities checked against a brute-force union-find over the same edges."""

import pytest

from bankpulse.operators import identity

CONTRACTS = "customer_id bigint, contract_number string"
TXNS = "customer_id bigint, contract_number string"


def brute_force_links(contracts, txns):
    """Nodes with component (smallest customer id) and component size, by union-find."""
    edges = set()
    for customer, number in list(contracts) + [t for t in txns if t[0] is not None]:
        key = None if number is None else number.strip(" \t\r\n").lower()
        if customer is not None and key:
            edges.add((customer, key))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for customer, user in edges:
        a, b = find(("customer", customer)), find(("username", user))
        if a != b:
            parent[a] = b
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    rows = []
    for nodes in members.values():
        label = min(n[1] for n in nodes if n[0] == "customer")
        for kind, value in nodes:
            rows.append((kind, str(value), label, len(nodes)))
    return sorted(rows)


def run(spark, contracts, txns):
    df = identity.username_customer_links(
        spark, spark.createDataFrame(contracts, CONTRACTS), spark.createDataFrame(txns, TXNS)
    )
    return sorted(tuple(r) for r in df.collect())


def test_components_match_union_find(spark):
    # Customer ids and contract numbers are made up for the test.
    contracts = [
        (5, "u1"), (3, " U1 "), (3, "u2"), (9, "u3"),
        (7, None), (8, ""), (8, "  "), (None, "orphan"),
        (11, "u4"), (11, "u4"),
    ]
    txns = [
        (9, "u2"), (None, "u3"), (12, "U5\n"), (13, "u5"), (13, "u6"), (14, "u6"),
    ]
    assert run(spark, contracts, txns) == brute_force_links(contracts, txns)


def test_long_chain_collapses_to_the_smallest_id(spark):
    # A path c0 - u0 - c1 - u1 - ... with ids descending along it, so labels must
    # travel the whole length.
    n = 40
    contracts = [(n - i, f"u{i}") for i in range(n)] + [(n - i - 1, f"u{i}") for i in range(n - 1)]
    got = run(spark, contracts, [])
    assert got == brute_force_links(contracts, [])
    assert {r[2] for r in got} == {1}
    assert {r[3] for r in got} == {2 * n}


def test_hot_username_joins_many_customers(spark):
    # One shared username carries most edges, as a shared branch login would.
    contracts = [(i, "shared") for i in range(1, 300)] + [(i, f"own{i}") for i in range(1, 300, 7)] + [(1000, "alone")]
    got = run(spark, contracts, [])
    assert got == brute_force_links(contracts, [])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_union_find(spark, seed):
    import random

    rng = random.Random(seed)
    contracts = [(rng.randint(1, 60), f"u{rng.randint(1, 80)}") for _ in range(120)]
    txns = [(rng.choice([None, rng.randint(1, 60)]), rng.choice([None, f" U{rng.randint(1, 80)}"])) for _ in range(60)]
    assert run(spark, contracts, txns) == brute_force_links(contracts, txns)


def test_chain_that_starts_at_the_smallest_id_and_descends(spark):
    ids = [0, *range(99, 0, -1)]
    contracts = [(c, f"u{i}") for i, c in enumerate(ids)] + [(c, f"u{i}") for i, c in enumerate(ids[1:])]
    got = run(spark, contracts, [])
    assert {r[2] for r in got} == {0}
    assert {r[3] for r in got} == {200}
