"""Quality selection by importance resampling (Xie, Santurkar, Ma and Liang, NeurIPS 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams: a target model on documents
labelled as good, and a raw model on the whole corpus. A document's weight is its likelihood ratio.
Adding Gumbel noise to the log weights and taking the top ``k`` then samples ``k`` documents without
replacement, in proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.llm import arrays
from tallygate.sources.workspace import materialize

BUCKETS = 1 << 16
MAX_LABELS = 200_000
# Weights are normalized to a passage of this many n-grams to avoid length bias.
PASSAGE_GRAMS = 512
# Pseudocount of neutral n-grams added to each text, shrinking short texts' log weights towards 0.
NEUTRAL_GRAMS = 8
# Average pseudocount per bucket for smoothing the target model towards the raw distribution.
SMOOTHING = 1.0
# One in this many good documents is held out from the target to choose the sample size.
HOLD_OUT_ONE_IN = 4
_SELECTION_BINS = 4096


def _byte_class(byte: int) -> int:
    if byte in arrays.ASCII_SPACE:
        return 0
    return 1 if byte > 127 or chr(byte).isalnum() else 2


_BYTE_CLASSES = np.array([_byte_class(byte) for byte in range(256)], np.uint8)
_REPEAT_TOKEN_HASH = np.uint64(0)


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target to raw probability for each n-gram hash bucket."""

    log_ratios: Broadcast

    @classmethod
    def fit(cls, texts: DataFrame, buckets: int = BUCKETS) -> ImportanceModel:
        """Fit the raw model on every ``text`` and the target on ``is_target`` rows, in one pass.

        If there is no target text, all ratios are 1.
        """
        partial_counts = texts.select("text", "is_target").mapInArrow(
            partial(_count_ngrams, buckets), "bucket long, raw long, target long"
        )
        totals = (
            partial_counts.groupBy("bucket")
            .agg(F.sum("raw"), F.sum("target"))
            .toArrow()
        )
        bucket_ids, raw_counts, target_counts = (
            column.to_numpy() for column in totals.columns
        )
        raw_probs = raw_counts / max(raw_counts.sum(), 1)
        prior_weight = SMOOTHING * buckets
        target_probs = (target_counts + prior_weight * raw_probs) / (
            target_counts.sum() + prior_weight
        )
        log_ratios = np.zeros(buckets)
        log_ratios[bucket_ids] = np.log(target_probs / raw_probs)
        return cls(texts.sparkSession.sparkContext.broadcast(log_ratios))

    def log_weight(self, text: Column) -> Column:
        """Return the log importance weight of a text, or 0 if it is null or has no n-grams."""
        log_ratios = self.log_ratios

        def compute_log_weights(texts: pa.Array) -> pa.Array:
            weights = np.zeros(len(texts))
            for block in arrays.text_blocks(texts):
                ngrams, doc_indices = _hash_ngrams(texts[block], len(log_ratios.value))
                num_docs = block.stop - block.start
                log_ratio_sums = np.bincount(
                    doc_indices, log_ratios.value[ngrams], num_docs
                )
                weights[block] = log_ratio_sums / (
                    np.bincount(doc_indices, minlength=num_docs) + NEUTRAL_GRAMS
                )
            return pa.array(PASSAGE_GRAMS * weights)

        return F.arrow_udf(compute_log_weights, "double")(text)


@dataclass(frozen=True)
class Selection:
    """A sample of the documents whose Gumbel-perturbed log weight is at least ``least_key``."""

    model: ImportanceModel
    scores: DataFrame
    least_key: float
    seed: int

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``log_weight``, the perturbed ``key`` and ``kept`` per document."""
        return self.scores.withColumn("kept", F.col("key") >= self.least_key)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to the sampled rows. Recomputing weights is cheaper than a shuffle."""
        sampling_key = self.model.log_weight(F.col("text")) + gumbel_noise(
            self.seed, "doc_id", "text"
        )
        return docs.filter(sampling_key >= self.least_key)


def resample(
    docs: DataFrame,
    labels: DataFrame,
    size: int | None = None,
    max_labels: int = MAX_LABELS,
    seed: int = 0,
) -> Selection:
    """Sample ``size`` documents that resemble those with ``quality`` 1 in ``labels``.

    At most ``max_labels`` labelled ids, chosen by hash, are used and broadcast; the raw model and
    sampling cover all documents. ``size`` defaults to the number of documents whose weight exceeds
    the threshold that best separates held-out good documents from bad ones, or to all documents if
    either class is missing.

    Labels with a null id or quality are ignored, and conflicts resolve to the lowest quality. Null
    and empty texts have the neutral weight 1. Rows with the same id and text get the same noise, so
    they are kept or dropped together, even if that exceeds ``size``. Empty input returns no rows.
    """
    labels_by_doc = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    binary_labels = labels_by_doc.agg((F.min("quality") > 0).alias("is_good"))
    label_sample = F.broadcast(
        materialize(binary_labels.orderBy(F.xxhash64("doc_id")).limit(max_labels))
    )
    texts = docs.select("doc_id", "text")
    is_held_out = F.lit(size is None) & (F.xxhash64("doc_id") % HOLD_OUT_ONE_IN == 0)
    is_target = F.coalesce("is_good", F.lit(False)) & ~is_held_out
    model = ImportanceModel.fit(
        texts.join(label_sample, "doc_id", "left").withColumn("is_target", is_target)
    )
    weighted = texts.withColumn("log_weight", model.log_weight(F.col("text")))
    sampling_key = F.col("log_weight") + gumbel_noise(seed, "doc_id", "text")
    scores = materialize(
        weighted.select("doc_id", "log_weight", sampling_key.alias("key"))
    )
    if size is None:
        threshold = _find_decision_threshold(
            scores.join(label_sample, "doc_id").filter(~is_target)
        )
        size = scores.filter(F.col("log_weight") > threshold).count()
    return Selection(model, scores, kth_largest(scores, F.col("key"), size), seed)


def gumbel_noise(seed: int, *columns: str) -> Column:
    """Return standard Gumbel noise that is deterministic per row, so task retries reproduce it."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return -F.log(-F.log((bits + 0.5) / 2.0**52))


def kth_largest(df: DataFrame, value: Column, k: int) -> float:
    """Return the exact ``k``-th largest value, using histogram refinement instead of a sort.

    The result is infinity if ``k`` is 0, and the minimum value if ``k`` exceeds the row count.
    """
    low, high = df.agg(F.min(value), F.max(value)).first()
    if k <= 0 or low is None:
        return math.inf
    while low < high:
        bin_index = F.floor((value - low) / (high - low) * _SELECTION_BINS)
        bins = df.filter(value.between(low, high)).groupBy(bin_index)
        histogram = sorted(bins.agg(F.count("*"), F.min(value), F.max(value)).collect())
        _, frequency, low, high = histogram.pop()
        while k > frequency and histogram:
            k -= frequency
            _, frequency, low, high = histogram.pop()
    return low


def _find_decision_threshold(labelled: DataFrame) -> float:
    """Return the log weight threshold with the fewest misclassifications, then the widest margin."""
    table = (
        labelled.select("log_weight", "is_good")
        .distinct()
        .toArrow()
        .sort_by("log_weight")
    )
    weights, is_good = (column.to_numpy() for column in table.columns)
    if is_good.all() or not is_good.any():
        return -math.inf
    error_deltas = np.cumsum(np.where(is_good, 1, -1))[:-1]
    best_split = np.lexsort((-np.diff(weights), error_deltas))[0]
    return (
        float(weights[best_split : best_split + 2].mean())
        if error_deltas[best_split] < 0
        else -math.inf
    )


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source document index of every unigram and bigram.

    Consecutive repeats of a token are replaced with a sentinel hash, so that they map to the same
    feature whichever token is repeated.
    """
    tokens, token_counts = arrays.token_hashes(texts, _BYTE_CLASSES)
    doc_indices = arrays.group_indices(token_counts)
    has_previous = ~arrays.find_run_starts(doc_indices)
    tokens[has_previous & ~arrays.find_run_starts(tokens)] = _REPEAT_TOKEN_HASH
    bigrams = (arrays.mix64(np.roll(tokens, 1)) ^ tokens)[has_previous]
    ngrams = np.concatenate([tokens, bigrams]) % np.uint64(buckets)
    return ngrams.astype(np.int64), np.concatenate(
        [doc_indices, doc_indices[has_previous]]
    )


def _count_ngrams(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    raw_counts, target_counts = np.zeros((2, buckets), np.int64)
    for batch in arrays.split_batches(batches):
        ngrams, doc_indices = _hash_ngrams(batch["text"], buckets)
        is_target = batch["is_target"].to_numpy(zero_copy_only=False)
        raw_counts += np.bincount(ngrams, minlength=buckets)
        target_counts += np.bincount(ngrams[is_target[doc_indices]], minlength=buckets)
    bucket_ids = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": bucket_ids,
            "raw": raw_counts[bucket_ids],
            "target": target_counts[bucket_ids],
        }
    )
