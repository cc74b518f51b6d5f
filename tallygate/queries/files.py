"""Queries that validate, read and write source files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.parsing import read_time
from tallygate.operators.conform import to_storage_types, parse
from tallygate.operators.numbering import write_in_order
from tallygate.operators.sizing import repartition_small_scan
from tallygate.plans.recovery import recover_records
from tallygate.queries.dataset import BATCH_RUN, Dataset, to_output
from tallygate.reports import profiling
from tallygate.schemas import ACCOUNTS, TEXT, TRANSACTIONS, Layout, schema
from tallygate.sources import delimited, manifest
from tallygate.sources.deliveries import materialize_records
from tallygate.sources.workspace import new_folder

log = logging.getLogger(__name__)

_REFUSALS = schema(delivery=TEXT, error=TEXT)


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the two required files for each delivery folder, with their sizes on disk.

    Errors for incomplete deliveries are appended to the ``refused_deliveries`` table.
    """
    data = Dataset(spark, data_dir)
    folder = new_folder(spark, "deliveries")
    delivery_names = manifest.write_deliveries(data["source_lines"], folder)
    manifest_df = manifest.build_delivery_manifest(spark, folder, delivery_names)
    error_table = data.sandbox().table("refused_deliveries", _REFUSALS)
    missing_count = error_table.append(
        manifest_df.filter(F.col("error").isNotNull())
    ).row_count
    if missing_count:
        log.warning(
            "%d source file(s) are absent; see %s",
            missing_count,
            error_table.location.path,
        )
    return manifest_df.drop("error")


def read_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered transaction records. Malformed ones are flagged and stored verbatim."""
    return _typed_records(Dataset(spark, data_dir), TRANSACTIONS)


def read_accounts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered account records. Malformed ones are flagged and stored verbatim."""
    return _typed_records(Dataset(spark, data_dir), ACCOUNTS)


def recover_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer record boundaries in the delivered files using only their raw text."""
    data = Dataset(spark, data_dir)
    folder = new_folder(spark, "deliveries")
    delivery_names = manifest.write_deliveries(data["source_lines"], folder)
    lines_df = manifest.read_deliveries(spark, folder, delivery_names)
    records_df = recover_records(data.sandbox(), lines_df, BATCH_RUN.run_id).records
    return records_df.drop("line_id").withColumnRenamed("line", "record_text")


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header schema drift and malformed records for each delivered file."""
    return profiling.schema_drift(Dataset(spark, data_dir)["source_lines"])


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored transactions as a source CSV and read them back as strings."""
    stored_df = Dataset(spark, data_dir)["stored_transactions"].select(
        *TRANSACTIONS.names
    )
    folder = new_folder(spark, "csv")
    delimited.write_csv(repartition_small_scan(stored_df, TRANSACTIONS.key), folder)
    return delimited.read_csv(spark, folder, schema(**TRANSACTIONS.text_types))


def bulk_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored transactions as bulk-load text and read them back with the same schema."""
    stored_df = Dataset(spark, data_dir)["stored_transactions"]
    folder = new_folder(spark, "bulk-text")
    delimited.write_bulk_text(
        repartition_small_scan(stored_df, TRANSACTIONS.key), folder
    )
    return to_output(delimited.read_bulk_text(spark, folder, stored_df.schema))


def sort_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed sorted by timestamp, nulls last, and return each row's position."""
    feed_df = repartition_small_scan(
        Dataset(spark, data_dir)["transaction_feed"], "line_id"
    )
    parsed_df = feed_df.withColumn("moment", read_time(F.col("transaction_date")))
    order_by = [F.asc_nulls_last("moment"), F.col("line_id")]
    sorted_df = write_in_order(parsed_df, order_by, new_folder(spark, "chronological"))
    return sorted_df.select(
        "line_id", F.col("moment").alias("transaction_date"), "position"
    )


def _typed_records(data: Dataset, layout: Layout) -> DataFrame:
    records_df = materialize_records(data["source_lines"], layout)
    data.sandbox().malformed_records.put(
        records_df.filter("is_malformed"), BATCH_RUN.run_id
    )
    typed_df = to_storage_types(parse(records_df, layout), layout)
    return to_output(typed_df, "line_id", "delivery", "is_malformed", *layout.names)
