"""Inspect corrupt deliveries without loading them: locate each record and flag malformed ones.

Records are split and checked by the same code as in the daily run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.plans.warehouse import Warehouse
from tallygate.schemas import COUNT, TEXT, schema
from tallygate.sources.deliveries import FILE, file_headers, split_records
from tallygate.sources.workspace import materialize

RECORD_COUNTS = schema(delivery=TEXT, file_name=TEXT, sound=COUNT, malformed=COUNT)


@dataclass(frozen=True)
class RecoveryResult:
    """All records in the inspected files, with well-formed and malformed counts per file."""

    records: DataFrame
    counts: DataFrame


def recover_records(
    warehouse: Warehouse, lines: DataFrame, run_id: str
) -> RecoveryResult:
    """Split the lines from ``read_deliveries`` into records and flag the malformed ones.

    Each record has a ``first_line`` number within its file (the header is line 1) and a
    ``line_count``. Malformed records are written verbatim to ``malformed_records`` and per-file
    counts to ``record_counts``, both under the run id.
    """
    lines = materialize(lines)
    is_malformed = F.col("is_malformed")
    headers = materialize(file_headers(lines))
    records = materialize(
        split_records(lines, headers).select(
            "line_id",
            *FILE,
            (F.col("line_id") - F.col("header_id") + 1).alias("first_line"),
            (F.regexp_count("line", F.lit("\n")) + 1).cast(COUNT).alias("line_count"),
            is_malformed,
            "line",
        )
    )
    warehouse.malformed_records.put(records.filter(is_malformed), run_id)
    # Union in the headers so that header-only files also appear in the counts.
    flags_df = records.select(*FILE, is_malformed).union(
        headers.select(*FILE, F.lit(None))
    )
    counts = flags_df.groupBy(*FILE).agg(
        F.count_if(~is_malformed).alias("sound"),
        F.count_if(is_malformed).alias("malformed"),
    )
    table = warehouse.table("record_counts", RECORD_COUNTS)
    return RecoveryResult(records, table.read(table.put(counts, run_id).parts))
