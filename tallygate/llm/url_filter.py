"""URL filtering with curated site rules, falling back to mined association rules.

FP-growth mines frequent token itemsets from blocked URLs. An itemset becomes a rule if it meets the
confidence threshold across all labelled URLs and no proper subset is already a rule. Rules are
stored in an inverted index keyed by their rarest token, so each URL is checked only against the few
rules indexed under its own tokens. Only DataFrame operations are used.

Two optimisations shrink the search space without losing rules. A token that is a rule by itself
cannot appear in a longer rule, so it is excluded from mining. Tokens that occur in exactly the same
labelled URLs, such as those of a shared query string, are *equivalent* (the ``twins`` column): one
representative is mined, and its rules are then expanded to every token in the group.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.llm.frames import working_space
from tallygate.operators.joins import skew_join
from tallygate.operators.sizing import parallelism
from tallygate.sources.workspace import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.org/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    ``support`` and ``fewest_urls`` are the minimum fraction and count of blocked URLs a rule must
    match. ``confidence`` is the minimum fraction of its labelled matches that must be blocked.
    """

    support: float = 0.01
    confidence: float = 0.95
    fewest_urls: int = 10


DEFAULT_MINING_CONFIG = MiningConfig()


def extract_host(url: Column) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct tokens in a URL's host, path and query, prefixed with the component."""

    def tokenize(component: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    return F.array_distinct(
        F.concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def apply_site_rules(pages: DataFrame, rules: Sequence[SiteRule]) -> DataFrame:
    """Return each ``page_id`` and ``url`` with its ``host``, ``path``, ``rule`` and ``verdict``.

    The longest matching rule takes precedence, with ties going to the first listed. If no rule
    matches, ``rule`` and ``verdict`` are null.
    """
    url = F.col("url")
    parsed = pages.select(
        "page_id", url, extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    dotted_host = F.concat(F.lit("."), "host")
    rule_cases = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    first_match = F.coalesce(
        *rule_cases, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    return parsed.withColumn("outcome", first_match).select(
        *parsed.columns, "outcome.*"
    )


def mine_rules(
    labelled: DataFrame, config: MiningConfig = DEFAULT_MINING_CONFIG
) -> DataFrame:
    """Mine blocking rules from ``url`` and ``is_blocked``, ignoring rows where either is null.

    Each rule has its sorted ``items``, its index ``token``, the number of ``blocked`` URLs it
    matches and its ``confidence``. Input rows are deduplicated. Empty input returns no rules.
    """
    deduplicated = labelled.select("url", "is_blocked").dropna().distinct()
    blocked_count = F.count_if("is_blocked").alias("blocked")
    matched_count = F.count("*").alias("matched")
    with working_space(labelled.sparkSession) as keep:
        urls, metrics = materialize_with_metrics(
            deduplicated.withColumn("tokens", url_tokens(F.col("url"))),
            blocked=blocked_count,
        )
        min_count = max(
            config.fewest_urls, math.ceil(config.support * metrics["blocked"])
        )
        postings = urls.select("url", "is_blocked", F.explode("tokens").alias("token"))
        token_stats = postings.groupBy("token").agg(
            blocked_count, matched_count, _url_set_digest().alias("urls")
        )
        frequent_tokens = materialize(token_stats.filter(F.col("blocked") >= min_count))
        confidence = (F.col("blocked") / F.col("matched")).alias("confidence")
        is_confident = confidence >= config.confidence
        token_groups = materialize(
            frequent_tokens.filter(~is_confident)
            .groupBy("blocked", "matched", "urls")
            .agg(
                F.min("token").alias("token"),
                F.collect_list(_encode_item()).alias("twins"),
            )
        )
        baskets = _build_baskets(postings, token_groups)
        grouped_baskets = baskets.groupBy(
            F.transform("items", _extract_token).alias("tokens")
        )
        confident_rules = materialize(
            _match_rules(
                materialize(grouped_baskets.agg(blocked_count, matched_count)),
                _mine_frequent_itemsets(baskets, min_count),
            )
            .groupBy("items", "token")
            .agg(F.sum("blocked").alias("blocked"), F.sum("matched").alias("matched"))
            .filter(is_confident)
        )
        rule_tokens = confident_rules.select(F.col("items").alias("tokens"))
        redundant_rules = _match_rules(rule_tokens, confident_rules).filter(
            F.size("items") < F.size("tokens")
        )
        minimal_rules = confident_rules.join(
            redundant_rules.selectExpr("tokens AS items"), "items", "left_anti"
        )
        single_token_rules = (
            frequent_tokens.filter(is_confident)
            .drop("urls")
            .withColumn("items", F.array("token"))
        )
        rules = single_token_rules.unionByName(
            _expand_equivalent_tokens(minimal_rules, token_groups)
        )
        return keep(rules.select("items", "token", "blocked", confidence))


def classify_pages(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and mined match.

    A matching site rule takes precedence. Otherwise a page is blocked if it matches any mined rule,
    and ``mined_rule`` and ``confidence`` describe the highest-confidence match. All other pages are
    allowed, including those with null or unparseable URLs. Duplicate rows and null ids are
    classified like any other row.
    """
    site_verdicts = apply_site_rules(pages, site_rules)
    unmatched_urls = site_verdicts.filter(F.isnull("rule")).select("url").distinct()
    rule_rank = F.struct(
        "confidence", "blocked", F.array_join("items", " ").alias("mined_rule")
    )
    best_matches = (
        _match_rules(
            unmatched_urls.withColumn("tokens", url_tokens(F.col("url"))), mined_rules
        )
        .groupBy("url")
        .agg(F.max(rule_rank).alias("hit"))
    )
    mined_verdict = F.when(F.isnull("hit"), ALLOW).otherwise(BLOCK)
    return skew_join(
        site_verdicts, best_matches, ["url"], spread_by="page_id", source=pages
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", mined_verdict).alias("verdict"),
        "hit.mined_rule",
        "hit.confidence",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _url_set_digest() -> Column:
    """Compute an order-independent 128-bit digest of a group's labelled URLs."""
    digest = F.sha2(F.concat_ws(" ", F.col("is_blocked").cast("string"), "url"), 256)
    return F.array(
        *(F.bit_xor(F.xxhash64(F.substring(digest, start, 32))) for start in (1, 33))
    )


def _encode_item() -> Column:
    """Prefix a token with its zero-padded frequency so the rarest item sorts first."""
    return F.format_string("%019d %s", "matched", "token")


def _extract_token(item: Column) -> Column:
    return F.substring_index(item, " ", -1)


def _itemset_index_columns(items: Column) -> list[Column]:
    """Return columns for an itemset's rarest ``token`` and its sorted tokens (``items``)."""
    return [
        _extract_token(F.array_min(items)).alias("token"),
        F.sort_array(F.transform(items, _extract_token)).alias("items"),
    ]


def _build_baskets(postings: DataFrame, token_groups: DataFrame) -> DataFrame:
    """Return each labelled URL's ``is_blocked`` and ``items``, one per equivalent token group."""
    joined = skew_join(
        postings, token_groups, ["token"], "inner", spread_by="url", matches="matched"
    )
    items = F.sort_array(F.collect_list(_encode_item())).alias("items")
    return materialize(joined.groupBy("url", "is_blocked").agg(items).drop("url"))


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Mine itemsets found in at least ``min_count`` blocked URLs, with their rarest ``token``."""
    itemsets = baskets.filter("is_blocked").select("items")
    if num_baskets := itemsets.count():
        num_partitions = parallelism(baskets.sparkSession)
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / num_baskets, numPartitions=num_partitions
        )
        itemsets = fp_growth.fit(itemsets).freqItemsets
    return materialize(itemsets.select(*_itemset_index_columns(F.col("items"))))


def _expand_equivalent_tokens(rules: DataFrame, token_groups: DataFrame) -> DataFrame:
    """Expand each rule into the Cartesian product of its equivalent token groups."""
    rule_tokens = materialize(rules.withColumn("token", F.explode("items")))
    expanded, metrics = materialize_with_metrics(
        skew_join(
            rule_tokens,
            token_groups.select("token", "twins"),
            ["token"],
            "inner",
            spread_by="items",
        )
        .groupBy("items", "blocked", "matched")
        .agg(F.collect_list("twins").alias("twins")),
        longest=F.max(F.size("items")),
    )
    item_cols = [f"item_{i}" for i in range(metrics["longest"] or 1)]
    for i, item_col in enumerate(item_cols):
        expanded = expanded.withColumn(item_col, F.explode_outer(F.get("twins", i)))
    return expanded.select(
        *_itemset_index_columns(F.array_compact(F.array(*item_cols))),
        "blocked",
        "matched",
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``items`` are a subset of the row's ``tokens``."""
    exploded = df.withColumn("token", F.explode("tokens"))
    candidates = skew_join(exploded, rules, ["token"], "inner", spread_by="tokens")
    return candidates.filter(F.size(F.array_except("items", "tokens")) == 0)
