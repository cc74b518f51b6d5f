"""Predefined corpus queries with the signature ``(spark, data_dir)``.

The data directory contains the Parquet tables ``documents`` (doc_id, text), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Vocabulary files
are read from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.llm import (
    captures,
    packing,
    quality,
    repeats,
    sentence_pieces,
    url_filter,
    warc,
)
from tallygate.llm.exact_duplicates import find_exact_duplicates
from tallygate.llm.frames import working_space
from tallygate.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tallygate.llm.neighbours import NeighbourIndex
from tallygate.llm.url_filter import ALLOW, BLOCK, SiteRule
from tallygate.operators.sizing import repartition_small_scan
from tallygate.sources.workspace import materialize, new_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
NEIGHBOURS = 20
QUERY_SPACING = 20

SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across cores if it is a single file."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    tokenizer_file = _tokenizer_path(tokenizer_dir, BYTE_TOKENIZER)
    chunks = packing.tokenize_and_split(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    with_checksums = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(with_checksums, SEQUENCE_TOKENS).pieces


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(words=4)
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether quality resampling selects it."""
    labels = read_table(spark, data_dir, "labels")
    return quality.resample(read_documents(spark, data_dir), labels).report()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and a digest of the remaining text."""
    removed_bytes = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return repeats.remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. Site rules provide the labels for rule mining."""
    pages = read_table(spark, data_dir, "pages")
    labelled = url_filter.apply_site_rules(pages, SITE_RULES)
    mined_rules = url_filter.mine_rules(
        labelled.withColumn("is_blocked", F.col("verdict") == BLOCK)
    )
    return url_filter.classify_pages(pages, SITE_RULES, mined_rules)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarise each capture."""
    with working_space(spark) as keep:
        archive_dir = new_folder(spark, "archives")
        warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
        records = warc.read_records(spark, archive_dir).withColumns(
            {
                "payload_bytes": F.length("payload").cast("long"),
                "payload_digest": F.sha1("payload"),
            }
        )
        captures_df = keep(
            captures.assemble_captures(materialize(records.drop("payload")))
        )

    def extract_page_id(metadata_col: str) -> Column:
        return F.get(metadata_col, 0)["fields"]["page-id"].cast("long")

    resolved_response = F.coalesce("original.response", "response")
    return captures.resolve_revisits(captures_df).select(
        extract_page_id("metadata").alias("page_id"),
        resolved_response["payload_bytes"].alias("payload_bytes"),
        resolved_response["payload_digest"].alias("payload_digest"),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
        "response.target_uri",
        F.get("requests", 0)["first_line"].alias("request_line"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th id, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_SPACING == 0)
    return NeighbourIndex.build(embeddings).search(queries, NEIGHBOURS)


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they decode to the same text."""
    model_file = _tokenizer_path(tokenizer_dir, PIECE_MODEL)
    return sentence_pieces.encode(read_documents(spark, data_dir), model_file)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and flag the one to keep."""
    groups = find_exact_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
