"""Fuzzy join that finds every match within edit distance two without a cross join.

Each reference string is split into three segments. Two edits leave at least one intact: the first
as a prefix, the last as a suffix, or the middle shifted by at most one position (Li, Deng, Wang
and Feng, "Pass-Join", VLDB 2011). Joining on those segments produces candidate pairs, and edit
distance is computed only for the candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.operators.joins import skew_join

MAX_DISTANCE = 2


def join_within_two_edits(
    df: DataFrame, text_col: str, reference_df: DataFrame, reference_col: str
) -> DataFrame:
    """Join rows whose strings are at most two edits apart and add their Levenshtein ``distance``.

    A pair appears once per matching segment, so the result may contain duplicates.
    """
    join_keys = ["_length", "_part", "_piece"]
    index_df = reference_df.withColumn("_length", F.length(reference_col))
    candidate_lengths = F.sequence(
        F.length(text_col) - MAX_DISTANCE, F.length(text_col) + MAX_DISTANCE
    )
    probe_df = df.withColumn("_length", F.explode(candidate_lengths)).filter(
        F.col("_length") >= 0
    )
    candidates_df = skew_join(
        probe_df.select("*", _candidate_substrings(F.col(text_col), shifts=(-1, 0, 1))),
        index_df.select("*", _candidate_substrings(F.col(reference_col), shifts=(0,))),
        join_keys,
        "inner",
        spread_by=text_col,
    )
    scored_df = candidates_df.drop(*join_keys).withColumn(
        "distance", F.levenshtein(text_col, reference_col)
    )
    return scored_df.filter(F.col("distance") <= MAX_DISTANCE)


def _candidate_substrings(text: Column, shifts: tuple[int, ...]) -> Column:
    """Explode ``text`` into candidate segments for a reference string of length ``_length``."""
    outer_length = F.floor(F.col("_length") / 3).cast("int")
    middle_length = F.col("_length") - 2 * outer_length
    segments = [
        ("first", F.left(text, outer_length)),
        ("last", F.right(text, outer_length)),
    ]
    segments += [
        ("middle", F.substr(text, outer_length + 1 + shift, middle_length))
        for shift in shifts
    ]
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(name).alias("_part"), segment.alias("_piece"))
                for name, segment in segments
            ]
        )
    )
