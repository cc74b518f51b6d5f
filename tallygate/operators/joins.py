"""Many-to-one joins that handle data skew by salting hot keys."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.operators.sizing import parallelism

ROWS_PER_SALT = 20_000
MAX_SALTED_KEYS = 1_000
KEY_SAMPLE_FRACTION = 0.002


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    how: str = "left",
    *,
    spread_by: str,
    matches: str | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``lookup_df``, which has one or a few rows per key.

    Hot keys are salted with a hash of the ``spread_by`` column, and only their lookup rows are
    replicated for each salt. The result is the same as an unsalted join, and Spark chooses the
    join strategy.

    Hot keys are detected by sampling ``rows``, or a cheaper ``source`` of the same keys. Sampling
    is skipped if ``matches`` names a column of ``lookup_df`` holding the row count for each key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if matches:
        counts = lookup_df.select(*on, F.col(matches).alias("_rows"))
    else:
        keys_df = (rows if source is None else source).select(*on)
        sample_df = keys_df.sample(KEY_SAMPLE_FRACTION, seed=0)
        counts = sample_df.groupBy(*on).agg(
            (F.count("*") / KEY_SAMPLE_FRACTION).alias("_rows")
        )
    hot_keys_df = compute_hot_key_salts(counts, on)
    if hot_keys_df is None:
        return rows.join(lookup_df, on, how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_key_hash", F.xxhash64(*on))
        return hashed_df.join(F.broadcast(hot_keys_df), "_key_hash", "left").drop(
            "_key_hash"
        )

    salt_count = F.coalesce("_salts", F.lit(1))
    salted_df = with_salt_count(rows).withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), salt_count)
    )
    replicated_df = with_salt_count(lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def compute_hot_key_salts(counts: DataFrame, on: list[str]) -> DataFrame | None:
    """Return salt counts for the keys with the most ``_rows``, or ``None`` if no key is hot.

    The result has at most ``MAX_SALTED_KEYS`` (key hash, salt count) rows. It is collected once so
    that both sides of the join and any retried tasks see the same values. A key excluded by that
    limit accounts for less than 0.1% of the rows and is joined unsalted.
    """
    spark = counts.sparkSession
    hot_keys = (
        counts.filter(F.col("_rows") > ROWS_PER_SALT)
        .groupBy(F.xxhash64(*on))
        .agg(F.ceil(F.max("_rows") / ROWS_PER_SALT).alias("shares"))
        .orderBy(F.desc("shares"))
        .take(MAX_SALTED_KEYS)
    )
    if not hot_keys:
        return None
    max_salts = 8 * parallelism(spark)
    salts_json = json.dumps(
        [
            {"_key_hash": key_hash, "_salts": min(salt_count, max_salts)}
            for key_hash, salt_count in hot_keys
        ]
    )
    salts_array = F.from_json(
        F.lit(salts_json), "array<struct<_key_hash: long, _salts: long>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(salts_array))
