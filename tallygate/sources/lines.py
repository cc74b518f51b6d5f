"""Parallel reader for CSV files of any size, including those with multiline fields.

Spark reads a multiline CSV file in one task, because a split cannot tell whether it starts inside
quotes. This module reads the files as plain text, which is splittable. Only the few lines with an
unpaired quote are sorted, since a multiline record runs from one such line to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions import csv_text
from tallygate.operators.joins import skew_join
from tallygate.operators.key_screen import split_by_possible_match
from tallygate.operators.numbering import number_records, with_scan_order
from tallygate.operators.ordered import build_ordered_groups
from tallygate.operators.projection import with_columns_computed_once
from tallygate.sources.workspace import (
    COMPACT_CODEC,
    materialize,
    materialize_with_metrics,
)

_SPAN_COLUMNS = ("file", "first", "last")
_LINES_PER_CHUNK = 1 << 16


def read_raw_records(
    spark: SparkSession, path: str | list[str], in_parts: bool = False
) -> DataFrame:
    """Read the unparsed records of all files under ``path``. A file's first line is its header.

    Each record has its ``file``, its ``line`` without the line ending, and a ``line_id`` that
    increases in file order. Lines are merged only if they form a record with valid quoting and the
    header's field count, so a line with a stray quote is not merged with the lines after it.

    With ``in_parts``, each folder is one file, split on line boundaries into parts sorted by name.
    """
    text = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    line = F.col("value")
    quoting = F.struct(
        csv_text.opens_record(line).alias("opens"),
        csv_text.closes_record(line).alias("closes"),
    )
    raw_lines = text.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        line.alias("line"),
        F.when(csv_text.has_unpaired_quote(line), quoting).alias("quoting"),
    )
    materialized, metrics = materialize_with_metrics(
        with_scan_order(raw_lines),
        codec=COMPACT_CODEC,
        unpaired=F.count("quoting"),
        ambiguous=F.count_if(F.col("quoting.opens") & F.col("quoting.closes")),
    )
    file = (
        F.regexp_replace("file_path", "/[^/]*$", "") if in_parts else F.col("file_path")
    )
    numbered = number_records(materialized.withColumn("file", file))
    records = numbered.drop("quoting")
    if metrics["unpaired"]:
        unpaired = numbered.select("file", "line_id", "quoting.*").filter(
            F.isnotnull("opens")
        )
        span_line_ids = _explode_span_line_ids(_find_candidate_spans(unpaired))
        candidates, unmatched = split_by_possible_match(
            records, span_line_ids, "line_id"
        )
        span_lines = materialize(candidates.join(span_line_ids, "line_id"))
        spans = _filter_valid_spans(span_lines, records)
        if metrics["ambiguous"]:
            spans = _drop_overlapping_spans(spans)
        merged = materialize(
            _merge_multiline_records(span_lines.join(spans, "first", "left_semi"))
        )
        consumed_lines = span_lines.join(merged, "first", "left_semi")
        single_lines = candidates.join(
            consumed_lines, "line_id", "left_anti"
        ).unionByName(unmatched)
        records = single_lines.unionByName(
            merged.selectExpr("file", "first AS line_id", "line")
        )
    return records.withColumn("line", _strip_line_ending(F.col("line")))


def _find_candidate_spans(unpaired: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line ID of each possible multiline record."""
    ordered = build_ordered_groups(materialize(unpaired), ["file"], ["line_id"])
    pairs = ordered.with_previous(before=F.struct("line_id", "opens")).rows
    matched_pairs = pairs.filter(F.col("before.opens") & F.col("closes"))
    return matched_pairs.selectExpr("before.line_id AS first", "line_id AS last")


def _explode_span_line_ids(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``line_id``.

    A span between two stray quotes can cover most of a file, so spans are chunked across tasks.
    The IDs are materialized so that Spark can choose a join strategy from their actual size.
    """
    chunk_starts = F.sequence("first", "last", F.lit(_LINES_PER_CHUNK))
    num_partitions = spans.sparkSession.sparkContext.defaultParallelism
    chunks = spans.withColumn("start", F.explode(chunk_starts)).repartition(
        num_partitions, "start"
    )
    line_ids = F.sequence(
        "start", F.least(F.col("start") + _LINES_PER_CHUNK - 1, "last")
    )
    return materialize(
        chunks.select("first", "last", F.explode(line_ids).alias("line_id"))
    )


def _filter_valid_spans(span_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep the spans that have valid quoting and the same field count as their file's header.

    Each line is validated independently, with quotes added where a line break splits a field.
    This avoids collecting all lines between two stray quotes in one task.
    """
    line = F.col("line")
    line_id = F.col("line_id")
    quote = F.lit('"')
    closed_line = F.when(line_id < F.col("last"), F.concat(line, quote))
    opening_quote = F.when(line_id > F.col("first"), quote)
    balanced_line = F.concat_ws(
        "", opening_quote, closed_line.otherwise(_strip_line_ending(line))
    )
    counted = with_columns_computed_once(
        with_columns_computed_once(span_lines, whole=balanced_line),
        commas=_count_delimiters(F.col("whole")),
    )
    total_commas = F.when(F.count("commas") == F.count("*"), F.sum("commas"))
    spans = counted.groupBy(*_SPAN_COLUMNS).agg(total_commas.alias("commas"))

    header_ids = materialize(
        lines.groupBy("file").agg(F.min("line_id").alias("line_id"))
    )
    expected_commas = _count_delimiters(_strip_line_ending(line)).alias("due")
    headers = lines.join(header_ids, "line_id", "left_semi").select(
        "file", expected_commas
    )
    joined = skew_join(
        spans, headers, ["file"], "inner", spread_by="first", source=span_lines
    )
    return joined.filter(F.col("commas") == F.col("due")).select(*_SPAN_COLUMNS)


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep alternate overlapping spans, as a lone quote can end one span and start the next."""
    row_number = F.col("number")
    new_run_start = F.when(~F.col("first").eqNullSafe(F.col("ended")), row_number)
    return (
        build_ordered_groups(materialize(spans), ["file"], ["first"])
        .with_totals(number=F.lit(1))
        .with_previous(ended=F.col("last"))
        .with_previous(run_start=new_run_start)
        .rows.filter((row_number - F.coalesce(new_run_start, "run_start")) % 2 == 0)
        .select(*_SPAN_COLUMNS)
    )


def _merge_multiline_records(span_lines: DataFrame) -> DataFrame:
    ordered = F.sort_array(F.collect_list(F.struct("line_id", "line")))
    return span_lines.groupBy(*_SPAN_COLUMNS).agg(
        F.array_join(ordered["line"], "\n").alias("line")
    )


def _count_delimiters(record: Column) -> Column:
    """Count the commas that separate a record's fields. Returns null if its quoting is invalid."""
    return F.array_size(csv_text.split_fields(record)) - 1


def _strip_line_ending(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
