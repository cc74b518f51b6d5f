"""A blocked Bloom filter backed by a DataFrame, so it scales to any number of keys.

Each key sets a few bits in one 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). The filter is built with a grouped ``bit_or`` and probed with
a join on the word index. The false positive rate is about 1%, with no false negatives.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.sources.files import Location

KEYS_PER_WORD = 5
BITS_PER_KEY = 6
MIN_WORDS = 1024
# A Bloom filter for this many keys takes 64 MB.
MAX_BROADCAST_KEYS = 20_000_000
# Below this count Spark broadcasts the keys automatically, so a Bloom filter would not help.
FEW_KEYS = 20_000


@dataclass(frozen=True)
class KeyBloomFilter:
    """Bloom filter of ``word_count`` words, using at most 3.2 bytes per key.

    Only non-zero words are stored, as (``word``, ``bits``) rows.
    """

    words: DataFrame
    word_count: int

    @classmethod
    def of(cls, rows: DataFrame, key: str, capacity: int) -> KeyBloomFilter:
        """Build a filter from a key column, sized for ``capacity`` keys in total."""
        word_count = max(MIN_WORDS, capacity // KEYS_PER_WORD)
        return cls(_merge_bitmasks(_key_bitmasks(rows, key, word_count)), word_count)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KeyBloomFilter:
        """Load a filter written by ``save``."""
        location = Location(spark, folder)
        words_df = spark.read.schema("word long, bits long").parquet(
            (location / "words").path
        )
        return cls(
            words_df, json.loads((location / "screen.json").read_text())["word_count"]
        )

    def save(self, folder: str) -> None:
        """Write the filter to a new directory."""
        location = Location(self.words.sparkSession, folder)
        self.words.write.parquet((location / "words").path)
        (location / "screen.json").create_text(
            json.dumps({"word_count": self.word_count})
        )

    def including(self, rows: DataFrame, key: str) -> KeyBloomFilter:
        """Return a new filter with these keys added, without rereading the existing keys."""
        bitmasks_df = self.words.unionByName(_key_bitmasks(rows, key, self.word_count))
        return KeyBloomFilter(_merge_bitmasks(bitmasks_df), self.word_count)

    def probe(self, rows: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false if the row's key is definitely absent."""
        word_index, mask = _word_and_bitmask(key, self.word_count)
        joined_df = rows.withColumn("_word", word_index).join(
            self.words.toDF("_word", "_bits"), "_word", "left"
        )
        missing_bits = F.bitwise_not(F.zeroifnull("_bits")).bitwiseAND(mask)
        return joined_df.select(*rows.columns, (missing_bits == 0).alias(output_col))


def filter_possible_matches(
    rows: DataFrame, other_df: DataFrame, key: str
) -> DataFrame:
    """Drop nearly all rows whose key is not in ``other_df`` before a join shuffles them.

    This lets a report compare a batch with a large table by scanning its keys without shuffling
    them. The Bloom filter's size is capped, so its false positive rate rises beyond
    ``MAX_BROADCAST_KEYS`` keys. Loads are unaffected because they join the bucketed ``Table.keys``.
    """
    return _split_by_bloom_filter(rows, other_df, key, other_df.count())[0]


def split_by_possible_match(
    rows: DataFrame, other_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for a join with ``other_df``.

    This avoids shuffling wide rows in an outer or anti join when few of them match. Each output
    scans ``rows``, so apply expensive transformations after the join.
    """
    key_count = other_df.count()
    return (
        (rows, rows.limit(0))
        if key_count < FEW_KEYS
        else _split_by_bloom_filter(rows, other_df, key, key_count)
    )


def _split_by_bloom_filter(
    rows: DataFrame, other_df: DataFrame, key: str, key_count: int
) -> tuple[DataFrame, DataFrame]:
    bloom_filter = KeyBloomFilter.of(other_df, key, min(key_count, MAX_BROADCAST_KEYS))
    probed_df = KeyBloomFilter(
        F.broadcast(bloom_filter.words), bloom_filter.word_count
    ).probe(rows, key, "_possible")
    might_match = F.col("_possible")
    return probed_df.filter(might_match).drop("_possible"), probed_df.filter(
        ~might_match
    ).drop("_possible")


def _word_and_bitmask(key: str, word_count: int) -> tuple[Column, Column]:
    """Return a key's word index and bitmask. Each bit position comes from six bits of a hash."""
    key_hash = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("long")
    bits = [
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        )
        for i in range(BITS_PER_KEY)
    ]
    return F.pmod(F.xxhash64(key), F.lit(word_count)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def _key_bitmasks(rows: DataFrame, key: str, word_count: int) -> DataFrame:
    return rows.select(*_word_and_bitmask(key, word_count)).toDF("word", "bits")


def _merge_bitmasks(bitmasks_df: DataFrame) -> DataFrame:
    return bitmasks_df.groupBy("word").agg(F.bit_or("bits").alias("bits"))
