"""Parse branch deliveries: many CSV files, each with its own header, in one table of raw lines.

Spark's CSV reader applies one header to all files in a scan and silently repairs invalid quoting.
To avoid both, lines are parsed with column expressions and joined to their file's header. Each
input row has a unique ``line_id`` (sort order), a ``delivery``, a ``file_name`` and the ``line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.csv_text import split_fields, undouble_quotes
from tallygate.operators.joins import skew_join
from tallygate.operators.projection import with_columns_computed_once
from tallygate.operators.sizing import repartition_small_scan
from tallygate.schemas import ACCOUNTS, TRANSACTIONS, Layout
from tallygate.sources.workspace import COMPACT_CODEC, materialize

REQUIRED_LAYOUTS = (TRANSACTIONS, ACCOUNTS)
REQUIRED_FILES = tuple(layout.file_name for layout in REQUIRED_LAYOUTS)
FILE = ["delivery", "file_name"]


def file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``header_id``, ``line_count`` and header ``names``.

    ``names`` is null if the header has invalid quoting.
    """
    file_stats = lines.groupBy(*FILE).agg(
        F.min("line_id").alias("header_id"), F.count("*").alias("line_count")
    )
    # Look up the header by id so the aggregation does not have to sort all the line text.
    lines_by_id = lines.select(F.col("line_id").alias("header_id"), "line")
    headers = lines_by_id.join(materialize(file_stats), "header_id")
    column_names = F.transform(split_fields(F.col("line")), undouble_quotes)
    return headers.withColumn("names", column_names).drop("line")


def split_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse files in ``headers``, adding ``is_malformed`` and ``fields`` (null if malformed)."""
    lines = repartition_small_scan(lines, "line_id")
    joined = skew_join(
        lines, headers, FILE, "inner", spread_by="line_id", matches="line_count"
    )
    records = joined.filter(
        (F.col("line_id") != F.col("header_id")) & (F.col("line") != "")
    )
    is_well_formed = F.coalesce(
        F.array_size("fields") == F.array_size("names"), F.lit(False)
    )
    return with_columns_computed_once(
        records, fields=split_fields(F.col("line"))
    ).withColumns(
        {
            "is_malformed": ~is_well_formed,
            "fields": F.when(is_well_formed, F.col("fields")),
        }
    )


def read_records(
    lines: DataFrame,
    layout: Layout,
    headers: DataFrame | None = None,
    order_column: str | None = None,
) -> DataFrame:
    """Parse all files of a layout into string columns, mapped by each file's own header.

    A malformed record keeps its ``line`` and has null fields. Pass ``headers`` to read only the
    files listed there. If given, ``order_column`` is returned as the string column ``sent_order``.
    """
    lines = lines.filter(F.col("file_name") == layout.file_name)
    headers = file_headers(lines) if headers is None else headers
    columns = [*layout.names, order_column] if order_column else layout.names
    positions = F.transform(
        F.lit(columns), lambda c: F.array_position("names", c).cast("int")
    )
    records = split_records(lines, materialize(headers.withColumn("places", positions)))

    def extract_field(index: int, default: str | None) -> Column:
        position = F.get("places", index)
        value = undouble_quotes(F.get("fields", position - 1))
        if default is None:
            return value
        return F.when((position == 0) & ~F.col("is_malformed"), default).otherwise(
            value
        )

    fields = [
        extract_field(i, f.default).alias(f.name) for i, f in enumerate(layout.fields)
    ]
    if order_column:
        fields.append(extract_field(len(fields), None).alias("sent_order"))
    return records.select("line_id", *FILE, "line", "is_malformed", *fields)


def materialize_records(
    lines: DataFrame,
    layout: Layout,
    headers: DataFrame | None = None,
    order_column: str | None = None,
) -> DataFrame:
    """Materialize ``read_records`` to the workspace. Only malformed records keep their raw line."""
    records = read_records(lines, layout, headers, order_column)
    malformed_line = F.when(F.col("is_malformed"), F.col("line"))
    return materialize(records.withColumn("line", malformed_line), codec=COMPACT_CODEC)
