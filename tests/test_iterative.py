"""Check chain ranking, connected components, outlier clipping and fuzzy joins against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tallygate.operators.chains import rank_chains
from tallygate.operators.clipping import clip_outliers
from tallygate.operators.components import connected_components
from tallygate.operators.fuzzy import join_within_two_edits
from tallygate.queries import ledger, profiling
from tallygate.schemas import COUNT, TEXT, schema
from tallygate.sources.small import create_small_dataframe
from tests.support import assert_same_rows, read_table_rows, collect_tuples


@pytest.fixture(params=["usual_data", "awkward_data"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def expected_chain_positions(
    predecessors: dict[str, str | None],
) -> dict[str, tuple[str, int, int]]:
    """Traverse every chain and return each node's (head, position, chain length)."""
    successors = {
        prev_node: node
        for node, prev_node in predecessors.items()
        if prev_node is not None
    }
    positions = {}
    for head in [
        *(node for node in predecessors if predecessors[node] is None),
        *sorted(predecessors),
    ]:
        if head not in positions:
            chain = [head]
            while successors.get(chain[-1], head) != head:
                chain.append(successors[chain[-1]])
            positions |= {
                node: (head, n, len(chain)) for n, node in enumerate(chain, start=1)
            }
    return positions


@pytest.mark.parametrize("blocks", [1, 3, 1000])
def test_ranks_chains_and_cycles_for_any_length_and_block_count(spark, blocks):
    rng, predecessors = random.Random(blocks), {}
    node_ids = (rng.choice("aＡ😀") + str(n) for n in rng.sample(range(10**6), 2000))
    for length, is_cycle in product([1, 2, 3, 4, 5, 8, 9, 64, 301], [False, True]):
        chain = [next(node_ids) for _ in range(length)]
        predecessors[chain[0]] = chain[-1] if is_cycle and length > 1 else None
        predecessors |= {node: prev_node for prev_node, node in pairwise(chain)}
    links = [
        (node, prev_node, rng.randrange(blocks))
        for node, prev_node in predecessors.items()
    ]
    ranked_df = rank_chains(
        create_small_dataframe(
            spark, links, schema(node=TEXT, previous=TEXT, block=COUNT)
        )
    )
    assert_same_rows(
        ranked_df,
        [
            (node, *position)
            for node, position in expected_chain_positions(predecessors).items()
        ],
    )


def test_posting_order_matches_brute_force(spark, folder, either_scale):
    rows = [
        r
        for r in read_table_rows(folder, "stored_transactions")
        if r["balance_after"] is not None
    ]

    def get_balance_before(row: dict):
        sign = 1 if row["transaction_type"] == "CREDIT" else -1
        return row["balance_after"] - sign * row["amount"]

    edges = [
        (a["transaction_id"], b["transaction_id"])
        for a, b in product(rows, rows)
        if a is not b
        and a["account_id"] == b["account_id"]
        and a["balance_after"] == get_balance_before(b)
    ]
    out_degree = Counter(a for a, _ in edges)
    in_degree = Counter(b for _, b in edges)
    accounts = {row["transaction_id"]: row["account_id"] for row in rows}
    predecessors = dict.fromkeys(accounts) | {
        b: a for a, b in edges if out_degree[a] == in_degree[b] == 1
    }
    expected = [
        (node, accounts[node], *position)
        for node, position in expected_chain_positions(predecessors).items()
    ]
    assert max(length for *_, length in expected) > 2
    assert_same_rows(ledger.recover_posting_order(spark, folder), expected)


@pytest.mark.parametrize("remnant_edges", [0, 40])
def test_finds_connected_components_of_long_paths_stars_and_rings(
    spark, either_scale, remnant_edges
):
    node_ids = [str(number) for number in random.Random(0).sample(range(10**6), 532)]
    path = node_ids[:200]
    star = node_ids[200:500]
    ring = node_ids[500:530]
    pair = node_ids[530:]
    edges = [
        *pairwise(path),
        *((star[0], leaf) for leaf in star[1:]),
        *pairwise(ring + ring),
        pair,
    ]
    components = defaultdict(list)
    edges_df = create_small_dataframe(spark, edges, schema(a=TEXT, b=TEXT))
    for node, component_id in collect_tuples(
        connected_components(edges_df, remnant_edges)
    ):
        components[component_id].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [path, star, ring, pair])
    )


def clip(values: list) -> tuple[int, int, float, float]:
    """Apply 3-sigma clipping in exact fractions; return (iterations, retained count, mean, stddev)."""
    retained, iterations = [Fraction(value) for value in values], 0
    while True:
        mean = sum(retained) / len(retained)
        variance = sum((value - mean) ** 2 for value in retained) / len(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            return iterations, len(retained), float(mean), math.sqrt(variance)
        retained, iterations = inliers, iterations + 1


@pytest.mark.parametrize("cells", [4, 2**20])
def test_clipping_is_exact_at_any_histogram_resolution(spark, cells):
    rng = random.Random(0)
    groups = {
        "single": [5],
        "equal": [7] * 30,
        "exactly three deviations": [10] * 9 + [110],
        "just over three": [10] * 10 + [110],
        "extreme": [999_999_999_999] * 40 + [999_999_999_998, -999_999_999_999],
        "long tails": [
            int(rng.choice([-9, 99]) * rng.paretovariate(1)) for _ in range(400)
        ],
    }
    pairs = [(name, value) for name, values in groups.items() for value in values]
    df = create_small_dataframe(spark, pairs, schema(name=TEXT, cents=COUNT))
    expected = [(name, len(values), *clip(values)) for name, values in groups.items()]
    assert_same_rows(
        clip_outliers(df, F.col("name"), F.col("cents"), cells=cells), expected
    )


def test_amount_limits_per_category_match_brute_force(spark, folder):
    amounts, expected = defaultdict(list), []
    for row in read_table_rows(folder, "stored_transactions"):
        amounts[row["merchant_category"]].append(row["amount"])
    amounts.pop(None, None)
    for category, values in amounts.items():
        iterations, retained_count, mean, stddev = clip(values)
        outlier_count = len(values) - retained_count
        upper_limit = mean + 3 * stddev
        expected.append(
            (
                category,
                iterations,
                retained_count,
                outlier_count,
                mean,
                stddev,
                upper_limit,
            )
        )
    assert_same_rows(profiling.clipped_amount_limits(spark, folder), expected)


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_costs[j] + (source_char != target_char)
            costs.append(min(substitution_cost, prev_costs[j + 1] + 1, costs[-1] + 1))
    return costs[-1]


def test_fuzzy_join_finds_all_pairs_within_two_edits(spark):
    texts = [
        "".join(chars) for size in range(8) for chars in product("a😀", repeat=size)
    ]
    df = create_small_dataframe(spark, [(text,) for text in texts], schema(text=TEXT))
    matches_df = join_within_two_edits(
        df, "text", df.toDF("listed"), "listed"
    ).distinct()
    pairs = [(a, b, edit_distance(a, b)) for a, b in product(texts, texts)]
    assert_same_rows(matches_df, [pair for pair in pairs if pair[2] <= 2])


def test_merchant_names_match_nearest_profile_merchant(spark, folder):
    def normalize_name(name: str) -> str:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), name)
        return re.sub("[ \t]+", " ", lowered).strip(" ")

    known_merchants = [
        (normalize_name(merchant), merchant, profile["merchant_category"])
        for profile in read_table_rows(folder, "merchant_profiles")
        for merchant in profile["merchants"]
        if merchant is not None
    ]
    categories_by_merchant = defaultdict(list)
    expected = []
    for row in read_table_rows(folder, "stored_transactions"):
        categories_by_merchant[row["merchant_name"]].append(row["merchant_category"])
    categories_by_merchant.pop(None, None)
    for name, categories in categories_by_merchant.items():
        text = normalize_name(name)
        candidates = [
            (edit_distance(text, t), m, c)
            for t, m, c in known_merchants
            if abs(len(t) - len(text)) < 3
        ]
        distance, merchant, category = min(candidates, default=(3, None, None))
        match = (
            merchant,
            category,
            distance,
            len(categories) - categories.count(category),
        )
        expected.append(
            (name, len(categories), *(match if distance <= 2 else [None] * 4))
        )
    assert_same_rows(profiling.match_merchant_profiles(spark, folder), expected)
