"""URL filtering and rule mining tests. All URLs and labels are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

from tallygate.llm import queries, url_filter
from tests.llm.corpus import write_tables
from tests.support import assert_same_rows, get_physical_plan, collect_tuples

# Each case is a URL followed by its expected host, path, matching rule and verdict.
CASES = [
    ("http://EXAMPLE.org/es/1?x=/", "example.org", "/es/1", "example.org/es/", "block"),
    (
        "a://m.example.org/en/17#b",
        "m.example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    ("https://m.example.org/en/27", "m.example.org", "/en/27", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://example.org", "example.org", "", None, "allow"),
    ("https://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x?y://com/de/\n://z/", "com", "/de/\n://z/", "com/de/", "block"),
    ("http://Ä.Com/DE/", "Ä.com", "/DE/", None, "allow"),
    ("http://a.com?q=/de/", "a.com", "", None, "allow"),
    (
        "http://a.com/fr/" + "x/" * 50_000,
        "a.com",
        "/fr/" + "x/" * 50_000,
        "com/fr/",
        "allow",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs, labelled as blocked if they contain "casino" or both "free" and "pills"."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        site = rng.choice(["news", "free", "shop", "casino"])
        topic = rng.choice(["pills", "books", "games"])
        is_blocked = site == "casino" or (site, topic) == ("free", "pills")
        rows.append((f"http://{site}.example.net/{topic}/{seed}x{i}", is_blocked))
    return rows


def test_site_rules_handle_edge_case_urls(spark, tmp_path):
    page_ids = [*range(len(CASES)), 0, None]
    cases = list(zip(page_ids, [*CASES, CASES[0], CASES[1]], strict=True))
    data_dir = write_tables(
        tmp_path, pages=[(page_id, case[0], None) for page_id, case in cases]
    )
    actual_df = queries.url_verdicts(spark, data_dir).drop("mined_rule", "confidence")
    assert_same_rows(actual_df, [(page_id, *case[1:]) for page_id, case in cases])
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD", get_physical_plan(actual_df)
    )


def test_mined_rules_are_minimal_and_generalize_to_held_out_urls(spark, tmp_path):
    training = generate_labelled_urls(1, 600)
    token_sets = [
        {f"host:{word}" for word in url.split("/")[2].split(".")}
        | {f"path:{url.split('/')[3]}"}
        for url, _ in training
    ]
    expected_rules = {}
    for items in (
        c for n in range(1, 5) for c in combinations(sorted(set.union(*token_sets)), n)
    ):
        labels = [
            row[1]
            for row, tokens in zip(training, token_sets, strict=True)
            if tokens >= set(items)
        ]
        is_redundant = any(
            set(rule_items) < set(items) for rule_items in expected_rules
        )
        if sum(labels) >= 10 and sum(labels) >= 0.95 * len(labels) and not is_redundant:
            expected_rules[items] = sum(labels)
    edge_case_rows = [(None, True), ("http://news.example.net/", None), training[0]]
    labelled_df = spark.createDataFrame(
        training + edge_case_rows, "url string, is_blocked boolean"
    )
    rules_df = url_filter.mine_rules(labelled_df)
    assert set(expected_rules) == {("host:casino",), ("host:free", "path:pills")}
    assert {
        tuple(items): n
        for items, n in collect_tuples(rules_df.select("items", "blocked"))
    } == expected_rules

    held_out = generate_labelled_urls(2, 200)
    data_dir = write_tables(
        tmp_path,
        pages=[(page_id, url, "") for page_id, (url, _) in enumerate(held_out)],
    )
    allow_rule = url_filter.SiteRule("allow", "casino.example.net", "/books/")
    actual_df = url_filter.classify_pages(
        queries.read_table(spark, data_dir, "pages"), [allow_rule], rules_df
    )
    expected = [
        (page_id, "block" if is_blocked and allow_rule.name not in url else "allow")
        for page_id, (url, is_blocked) in enumerate(held_out)
    ]
    assert_same_rows(actual_df.select("page_id", "verdict"), expected)


def test_mined_rules_match_brute_force_with_many_frequent_tokens(spark, either_scale):
    rng, rows = random.Random(3), []
    blocked_counts = Counter()
    total_counts = Counter()
    for i in range(400):
        site = rng.choice(["free", "shop", "news"])
        topic = rng.choice(["pills", "books", "games"])
        site = "casino" if i % 20 == 0 else site
        is_blocked = site == "casino" or (site, topic) == ("free", "pills")
        # Individually, these words predict the label better than "free" or "pills" does.
        words = [*"abcdefgh", *rng.sample("xyz", 2)] if is_blocked or i % 9 == 0 else []
        rows.append((f"http://{site}/{topic}?{'&'.join(words)}#{i}", is_blocked))
        tokens = sorted(
            [f"host:{site}", f"path:{topic}", *(f"query:{word}" for word in words)]
        )
        itemsets = [
            items
            for n in range(1, len(tokens) + 1)
            for items in combinations(tokens, n)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets if is_blocked else [])
    expected = []
    for items in sorted(blocked_counts, key=len):
        confidence = blocked_counts[items] / total_counts[items]
        is_redundant = any(set(rule[0]) < set(items) for rule in expected)
        if blocked_counts[items] >= 10 and confidence >= 0.95 and not is_redundant:
            rarest_token = min(items, key=lambda token: (total_counts[(token,)], token))
            expected.append((items, rarest_token, blocked_counts[items], confidence))
    assert {("host:casino",), ("host:free", "path:pills")} == {
        rule[0] for rule in expected
    }
    rules_df = url_filter.mine_rules(
        spark.createDataFrame(rows, "url string, is_blocked boolean")
    )
    assert sorted(
        (tuple(items), *rest) for items, *rest in collect_tuples(rules_df)
    ) == sorted(expected)
    pages_df = spark.createDataFrame(
        [(1, "http://free/pills")], "page_id long, url string"
    )
    assert url_filter.classify_pages(pages_df, [], rules_df).first().verdict == "block"


def test_mines_one_rule_per_token_in_long_shared_query_string(spark):
    words = [f"w{i}" for i in range(60)]
    query = "&".join(words)
    cases = [(f"free/?{query}", True), (f"shop/?{query}", False), ("free/", False)]
    rows = [
        (f"http://{address}#{n}", is_blocked)
        for address, is_blocked in cases
        for n in range(12)
    ]
    rules_df = url_filter.mine_rules(
        spark.createDataFrame(rows, "url string, is_blocked boolean")
    )
    actual = sorted(
        tuple(items) for (items,) in collect_tuples(rules_df.select("items"))
    )
    assert actual == sorted(("host:free", f"query:{word}") for word in words)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert queries.url_verdicts(spark, empty_corpus).count() == 0
