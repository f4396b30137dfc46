import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from cardwarden.fraud.rings import (
    find_co_occurring_card_groups,
    find_fraud_rings,
    meetings,
)
from cardwarden.operators.graphs import (
    connected_components,
    multi_source_bfs,
    bipartite_pagerank,
)
from cardwarden.plans.shared_sql import HITS, TRANSACTIONS_WITH_OWNER
from cardwarden.schemas import TRANSACTIONS
from tests.support.results import as_rows, assert_same_rows, parametrize_plans, run_sql
from tests.support.tables import create_df


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return neighbours


def reference_bfs(edges, sources):
    neighbours, visited, frontier = (
        build_adjacency(edges),
        {},
        {node: (0, node) for node in sources},
    )
    while frontier:
        visited |= frontier
        candidates = [
            ((distance + 1, source), neighbour)
            for node, (distance, source) in frontier.items()
            for neighbour in neighbours[node]
        ]
        frontier = {
            node: label
            for label, node in sorted(candidates, reverse=True)
            if node not in visited
        }
    return visited


def reference_pagerank(edges, sources, iterations):
    neighbours = build_adjacency(edges)
    sources = sources & neighbours.keys()
    ranks = initial_ranks = {
        node: 1 / len(sources) if node in sources else 0 for node in neighbours
    }
    for _ in range(iterations):
        ranks = {
            node: 0.15 * initial_ranks[node]
            + 0.85 * sum(ranks[n] / len(neighbours[n]) for n in adjacent)
            for node, adjacent in neighbours.items()
        }
    return ranks


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(1001, 1200)),
        (400, 401),
        (401, 402),
        (402, 400),
        (401, 400),
        (500, 500),
    ]
    members = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, "src int, dst int", edges)
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(chain),
        {400, 401, 402},
        set(range(1000, 1200)),
    ]


def test_bfs_has_no_depth_limit_and_breaks_ties_by_smallest_source(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(32)] + [
        (rng.randrange(50, 90), rng.randrange(50, 90)) for _ in range(45)
    ]
    sources = [0, 32, 50, 51, 52, 999]
    distances_df = multi_source_bfs(
        create_df(spark, "src int, dst int", edges),
        create_df(spark, "node int, source int", zip(sources, sources)),
    )
    assert_same_rows(
        distances_df,
        [(node, *label) for node, label in reference_bfs(edges, sources).items()],
    )


@pytest.mark.parametrize(
    ("iterations", "sources"), [(1, [1]), (3, [1, 2, 77]), (2, [])]
)
def test_pagerank_distinguishes_src_and_dst_nodes_with_same_id(
    spark, iterations, sources
):
    edges = [(1, 1), (1, 1), (1, 2), (2, 2), (3, 2), (4, 5)]
    ranks_df = bipartite_pagerank(
        create_df(spark, "src int, dst int", edges),
        create_df(spark, "node int", zip(sources)),
        0.85,
        iterations,
    )
    expected = reference_pagerank(
        [(("src", a), ("dst", b)) for a, b in edges],
        {("src", n) for n in sources},
        iterations,
    )
    assert {
        (side, node): rank for side, node, rank in ranks_df.collect()
    } == pytest.approx(expected)


@parametrize_plans("card_terminal_risk", on=["awkward_dir"])
def test_risk_propagates_from_cards_of_blacklisted_clients(data_dir, result):
    transactions = run_sql(
        data_dir,
        "select card_num, terminal from card_transactions where card_num || terminal is not null",
    )
    blacklisted = run_sql(
        data_dir,
        f"with {TRANSACTIONS_WITH_OWNER} select card_num from owned join passport_blacklist using (passport_num)",
    )
    edges = [
        (("card", txn["card_num"]), ("terminal", txn["terminal"]))
        for txn in transactions
    ]
    risks = {(kind, node): risk for kind, node, risk in as_rows(result)}
    assert risks == pytest.approx(
        reference_pagerank(
            edges, {("card", row["card_num"]) for row in blacklisted}, 20
        ),
        rel=1e-9,
    )
    assert sum(risks.values()) == pytest.approx(1)


def test_finds_rings_without_linking_through_busy_terminal_or_shared_card(spark):
    start = datetime(2024, 1, 1)
    minute = timedelta(minutes=1)
    ring_txns = [
        (card, f"atm{day}", start + (1440 * day + n) * minute)
        for day in range(3)
        for n, card in enumerate("abc")
    ]
    busy_terminal_txns = [
        ("pool" if n % 2 else f"s{n // 2 % 30}", "till", start + 10 * n * minute)
        for n in range(1440)
    ]
    unflagged_txns = [
        ("clean", terminal, time + minute / 2) for _, terminal, time in ring_txns
    ]
    transactions = [
        dict(trans_id=n, card_num=card, terminal=terminal, trans_date=time)
        for n, (card, terminal, time) in enumerate(
            ring_txns + busy_terminal_txns + unflagged_txns
        )
    ]
    cards = {txn["card_num"] for txn in transactions} | {"d", "second"}
    owners = [
        (
            card,
            "s1" if card == "second" else card,
            None,
            "shared" if card in "cd" else "",
        )
        for card in cards
    ]

    rings_df = find_fraud_rings(
        create_df(spark, "card_num string", zip(cards - {"clean"})),
        create_df(spark, TRANSACTIONS, transactions),
        create_df(
            spark,
            "card_num string, client_id string, passport_num string, phone string",
            owners,
        ),
    )
    assert_same_rows(
        rings_df,
        [
            ("a", card, card, 1, companions, 4, 4, 4)
            for card, companions in zip("abcd", (2, 2, 2, 0))
        ],
    )


def create_transactions_df(spark, transactions):
    rows = [
        dict(zip(("card_num", "terminal", "trans_date"), txn), trans_id=n)
        for n, txn in enumerate(transactions)
    ]
    return create_df(spark, TRANSACTIONS, rows)


def test_finds_ring_with_members_reordered_and_interleaved_with_unrelated_flagged_cards(
    spark,
):
    rng, transactions = random.Random(1), []
    for day in range(10):
        card_order = [
            card
            for member in rng.sample("abc", 3)
            for card in (member, f"stranger {day}{member}")
        ]
        transactions += [
            (card, f"atm{day}", datetime(2024, 1, 1 + day, 9, day + 2 * n))
            for n, card in enumerate(card_order)
        ]
    cards = {card for card, *_ in transactions}
    owners_df = create_df(
        spark,
        "card_num string, client_id string, passport_num string, phone string",
        zip(*[cards] * 4),
    )
    rings_df = find_fraud_rings(
        owners_df.select("card_num"),
        create_transactions_df(spark, transactions),
        owners_df,
    )
    assert_same_rows(
        rings_df.select("ring_id", "card_num", "companions"),
        [("a", card, 2) for card in "abc"],
    )
    assert_same_rows(
        find_co_occurring_card_groups(create_transactions_df(spark, transactions)),
        [("a", card, 2, 20, 3) for card in "abc"],
    )


@pytest.mark.parametrize("cards_per_piece", [256, 2])
def test_co_occurrences_match_brute_force_pairwise_comparison(spark, cards_per_piece):
    rng = random.Random(2)
    max_gap = timedelta(minutes=15)
    minutes = range(0, 60, 5)
    times = [
        datetime(2024, 1, day, 9, minute, 0, micros)
        for day in (1, 2)
        for minute in minutes
        for micros in (0, 1)
    ]
    transactions = sorted(
        (str(rng.randrange(40)), rng.choice("AAB"), rng.choice(times))
        for _ in range(150)
    )
    co_occurrences = defaultdict(set)
    for (a, terminal, time), (b, other_terminal, other_time) in combinations(
        transactions, 2
    ):
        if a != b and terminal == other_terminal and abs(time - other_time) <= max_gap:
            co_occurrences[a, b].add((terminal, time.day))
    expected = [
        (*pair, len(terminal_days), len(dict(terminal_days)))
        for pair, terminal_days in co_occurrences.items()
    ]
    assert_same_rows(
        meetings(create_transactions_df(spark, transactions), max_gap, cards_per_piece),
        expected,
    )


@parametrize_plans("travelling_card_crews", on=["sample_dir"])
def test_groups_cards_that_co_occur_at_many_terminals(data_dir, result):
    card_pairs = run_sql(
        data_dir,
        """select a.card_num as a, b.card_num as b, count(distinct terminal) as terminals
        from network_transactions a join network_transactions b using (terminal)
        where a.card_num < b.card_num and abs(epoch(a.trans_date - b.trans_date)) <= 900 group by all""",
    )
    group_ids = {row.card_num: row.crew_id for row in as_rows(result)}
    assert group_ids and group_ids.keys() <= {
        pair[side] for pair in card_pairs if pair["terminals"] >= 4 for side in "ab"
    }
    assert all(
        group_ids[pair["a"]] == group_ids[pair["b"]]
        for pair in card_pairs
        if pair["terminals"] >= 6
    )


@parametrize_plans("fraud_ring_communities", on=["awkward_dir"])
def test_rings_contain_only_flagged_cards_and_never_split_shared_passport(
    data_dir, result
):
    flagged = run_sql(
        data_dir,
        f"with {HITS} select card_num, client_id, passport, count(*) as hits from hits group by all",
    )
    members = {row.card_num: row for row in as_rows(result)}
    assert {(card, row.hits) for card, row in members.items()} <= {
        (row["card_num"], row["hits"]) for row in flagged
    }
    shared_passport_rows = [row for row in flagged if row["passport"] == "p1"]
    assert len({row["client_id"] for row in shared_passport_rows}) > 1
    assert len({members[row["card_num"]].ring_id for row in shared_passport_rows}) == 1
    assert all(row.ring_clients > 1 for row in members.values())
