"""Exact deduplication by a tree merge of sorted digest runs.

Each input partition aggregates its documents into one run, with a count and the best candidate for
each digest. Partitions then shuffle runs in rounds. In round ``j``, partitions whose IDs differ
only in digit ``j`` exchange the digests that each is responsible for and merge what they receive.
Each digest is therefore reduced along its own binomial tree, no task sees more than ``fan_in``
entries per digest, and the digests end up evenly distributed across partitions.

Texts are compared with ASCII whitespace removed, and null is treated as an empty string.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.llm.arrays import ASCII_SPACE
from tallygate.llm.frames import (
    select_rows_by_key,
    row_key,
    text_or_empty,
    working_space,
)
from tallygate.operators.joins import skew_join
from tallygate.operators.projection import with_columns_computed_once
from tallygate.operators.sizing import parallelism
from tallygate.sources.workspace import materialize, materialize_with_metrics

FAN_IN = 16


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes."""
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(
    docs_df: DataFrame,
    fan_in: int = FAN_IN,
    digest: Callable[[Column], Column] = sha256,
    compare_texts: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each document.

    Each duplicate group keeps the document with the most code points, breaking ties by smallest
    ID with nulls last. All rows with the same ID and text as that document are marked ``kept``.
    Empty input returns an empty DataFrame.

    Every merge verifies that entries sharing a digest have the same length and secondary hash.
    With ``compare_texts``, each dropped text is also compared with the retained one, at the cost
    of shuffling the texts. A hash collision raises an error instead of dropping a document.
    """
    with working_space(docs_df.sparkSession) as save_result:
        entries_df, groups_df = _merge_runs(docs_df, fan_in, digest)
        duplicate_groups_df = groups_df.filter(F.col("group_size") > 1)
        members_df = save_result(
            skew_join(
                entries_df,
                duplicate_groups_df,
                ["digest"],
                spread_by="key",
                matches="group_size",
            ).select(
                "key",
                "digest",
                F.coalesce("keeper", "key").alias("keeper"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
            )
        )
        if compare_texts:
            _check_hash_collisions(docs_df, members_df)
    return members_df.select(
        "key.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("keeper")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs_df: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Keep exactly one full row per group of equal texts, as chosen by ``find_exact_duplicates``."""
    with working_space(docs_df.sparkSession) as save_result:
        _, groups_df = _merge_runs(docs_df, fan_in, sha256)
        retained_keys_df = save_result(groups_df.select("keeper"))
    return select_rows_by_key(docs_df, retained_keys_df)


def _normalize_text(text: Column) -> Column:
    for space in ASCII_SPACE.decode():
        text = F.replace(text, F.lit(space))
    return text


def _merge_runs(
    docs_df: DataFrame, fan_in: int, digest: Callable[[Column], Column]
) -> tuple[DataFrame, DataFrame]:
    """Return ``key`` and ``digest`` per document, and ``keeper`` and ``group_size`` per digest."""
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs")
    normalized_text = F.col("normal")
    texts_df = with_columns_computed_once(
        docs_df.select("doc_id", "text"), normal=_normalize_text(text_or_empty())
    )
    entries_df, metrics = materialize_with_metrics(
        texts_df.select(
            F.spark_partition_id().cast("long").alias("holder"),
            digest(normalized_text).alias("digest"),
            F.struct(
                F.octet_length(normalized_text), F.xxhash64(normalized_text)
            ).alias("witness"),
            F.length(text_or_empty()).alias("characters"),
            row_key().alias("key"),
        ),
        last_holder=F.max("holder"),
    )
    sort_key = F.struct(-F.col("characters"), F.isnull("key.doc_id"), F.col("key"))
    runs_df = _merge_run_groups(
        entries_df.withColumns({"best": sort_key, "group_size": F.lit(1)})
    )
    num_partitions = max(
        (metrics["last_holder"] or 0) + 1, 4 * parallelism(docs_df.sparkSession)
    )
    for level in count():
        stride = fan_in**level
        if stride >= num_partitions:
            break
        # Only this digit of the partition ID changes, so an entry stays within its merge group.
        current_digit = F.floor(F.col("holder") / stride) % fan_in
        target_digit = F.pmod(F.xxhash64("digest", F.lit(level)), F.lit(fan_in))
        routed_df = runs_df.withColumn(
            "holder", F.col("holder") + (target_digit - current_digit) * stride
        )
        runs_df = _merge_run_groups(
            routed_df.repartition("holder").sortWithinPartitions("holder", "digest")
        )
    groups_df = runs_df.select(
        "digest", F.col("best.key").alias("keeper"), "group_size"
    )
    return entries_df, materialize(groups_df)


def _merge_run_groups(runs_df: DataFrame) -> DataFrame:
    """Merge each partition's runs into one entry per digest, checking for hash collisions."""
    checksums_match = F.min("witness") == F.max("witness")
    collision_error = F.raise_error("different texts have the same digest")
    return runs_df.groupBy("holder", "digest").agg(
        F.min("witness").alias("witness"),
        F.when(checksums_match, F.min("best")).otherwise(collision_error).alias("best"),
        F.sum("group_size").alias("group_size"),
    )


def _check_hash_collisions(docs_df: DataFrame, members_df: DataFrame) -> None:
    """Raise if a group has differing texts. Each task deduplicates its copies before aggregation."""
    duplicates_df = (
        members_df.filter(F.col("group_size") > 1).select("key", "keeper").distinct()
    )
    texts_df = docs_df.select(row_key().alias("key"), "text").join(duplicates_df, "key")
    distinct_texts_df = texts_df.select(
        "keeper", _normalize_text(text_or_empty())
    ).distinct()
    if distinct_texts_df.groupBy("keeper").count().filter(F.col("count") > 1).count():
        raise ValueError("different texts have the same digest")
