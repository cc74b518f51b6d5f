"""Assemble WARC records into one nested row per capture.

Crawlers link the records of a fetch with ``WARC-Concurrent-To``, but the direction varies: the
request may reference the response or vice versa, and metadata may reference either. Related records
can also span archives, so they are joined by record ID rather than by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.operators.joins import skew_join

# Response records hold the result of a fetch; auxiliary records accompany a response.
RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")
AUXILIARY_RECORD_TYPES = ("request", "metadata")


def assemble_captures(records_df: DataFrame) -> DataFrame:
    """Return one row per capture with ``capture_id``, ``response``, ``requests`` and ``metadata``.

    Each nested record has all columns of ``records_df``, which is scanned several times and should
    be materialized. An auxiliary record is assigned to the response it references or is referenced
    by (the smallest ID if there are several), falling back to the response of a request it
    references. Auxiliary records with no response form a capture with a null ``response``. Records
    are deduplicated by ID, and those with other types or a null ID are dropped. Empty input returns
    an empty DataFrame.
    """
    record_type = F.col("record_type")
    record_id = F.col("record_id")
    valid_df = records_df.filter(
        record_id.isNotNull()
        & record_type.isin(*RESPONSE_RECORD_TYPES, *AUXILIARY_RECORD_TYPES)
    )
    nested_df = valid_df.select(record_id, record_type, F.struct("*").alias("record"))
    response_records_df = nested_df.filter(
        record_type.isin(*RESPONSE_RECORD_TYPES)
    ).dropDuplicates(["record_id"])
    auxiliary_df = nested_df.filter(
        record_type.isin(*AUXILIARY_RECORD_TYPES)
    ).dropDuplicates(["record_id"])
    assigned_df = auxiliary_df.join(
        _resolve_auxiliary_capture_ids(valid_df), "record_id", "left"
    )

    def collect_records(target_type: str) -> Column:
        records = F.collect_list(F.when(record_type == target_type, F.col("record")))
        return F.array_sort(
            records, lambda a, b: F.when(a.record_id < b.record_id, -1).otherwise(1)
        )

    grouped_df = assigned_df.groupBy(
        F.coalesce("capture_id", record_id).alias("capture_id")
    ).agg(
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )
    responses_df = response_records_df.select(
        record_id.alias("capture_id"), F.col("record").alias("response")
    )
    captures_df = responses_df.join(grouped_df, "capture_id", "full_outer")
    return captures_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
    )


def resolve_revisits(captures_df: DataFrame) -> DataFrame:
    """Add the ``original`` capture that each revisit refers to. The input should be materialized.

    ``original`` is null for non-revisits and when the referenced capture is not in the input.
    """
    keyed_df = captures_df.withColumn("refers_to", F.col("response.refers_to"))
    revisits_df = keyed_df.filter(F.col("refers_to").isNotNull())
    originals_df = captures_df.select(
        F.col("capture_id").alias("refers_to"), F.struct("*").alias("original")
    )
    resolved_df = skew_join(
        revisits_df, originals_df, ["refers_to"], spread_by="capture_id"
    )
    non_revisits_df = keyed_df.filter(F.isnull("refers_to"))
    return non_revisits_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "refers_to"
    )


def _resolve_auxiliary_capture_ids(records_df: DataFrame) -> DataFrame:
    """Map each linked auxiliary ``record_id`` to its ``capture_id``, using only ID references."""
    is_response = F.col("record_type").isin(*RESPONSE_RECORD_TYPES)
    links_df = records_df.select(
        "record_id", "record_type", F.explode("concurrent_to").alias("named")
    )
    response_ids_df = records_df.filter(is_response).select(
        F.col("record_id").alias("named")
    )
    outgoing_df = links_df.filter(~is_response).select("record_id", "named")
    incoming_df = links_df.filter(is_response).selectExpr(
        "named AS record_id", "record_id AS named"
    )
    direct_df = (
        outgoing_df.join(response_ids_df, "named", "left_semi")
        .unionByName(incoming_df)
        .groupBy("record_id")
        .agg(F.min("named").alias("capture_id"))
    )
    indirect_df = outgoing_df.join(
        direct_df.withColumnRenamed("record_id", "named"), "named", "left"
    ).select(
        "record_id",
        F.coalesce("capture_id", "named").alias("capture_id"),
        F.when(F.isnull("capture_id"), 3).otherwise(2).alias("steps"),
    )
    candidates_df = direct_df.withColumn("steps", F.lit(1)).unionByName(indirect_df)
    nearest_capture_id = F.min(F.struct("steps", "capture_id"))["capture_id"]
    return candidates_df.groupBy("record_id").agg(
        nearest_capture_id.alias("capture_id")
    )
