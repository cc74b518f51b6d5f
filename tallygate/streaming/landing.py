"""Landing zone access and helpers for processing new files in micro-batches."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallygate.operators.keys import deduplicate_new_rows
from tallygate.plans.branches import run_branches
from tallygate.plans.warehouse import Warehouse
from tallygate.schemas import COUNT, DATE, Layout, schema
from tallygate.sources.files import Location
from tallygate.sources.workspace import new_folder, temporary_results

STREAM_ORDER = ("batch_date", "line_id")

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Landing:
    """Directory where feeds arrive as Parquet files, in ``<folder>/<feed>/batch_date=<day>/``.

    Batch dates must arrive in order, and each date's accounts no later than its transactions.
    """

    spark: SparkSession
    folder: str

    def feed_folder(self, layout: Layout) -> Location:
        return Location(self.spark, self.folder) / layout.name

    def stream(self, layout: Layout) -> DataFrame:
        """Read a feed as a stream of ``line_id``, its fields as strings, and ``batch_date``."""
        return self.load(
            self.spark.readStream.format("parquet").schema(_build_feed_schema(layout)),
            layout,
        )

    def read(self, layout: Layout, paths: Iterable[str]) -> DataFrame:
        """Read the given feed files as a batch, with the same schema as ``stream``."""
        reader = self.spark.read.schema(_build_feed_schema(layout))
        return reader.option("basePath", self.feed_folder(layout).path).parquet(*paths)

    def load(self, reader: DataStreamReader, layout: Layout) -> DataFrame:
        """Load a feed's folder with ``reader``, creating the folder if it does not exist yet."""
        folder = self.feed_folder(layout)
        folder.make_folder()
        return reader.load(folder.path)


def _build_feed_schema(layout: Layout) -> StructType:
    return schema(line_id=COUNT, **layout.text_types, batch_date=DATE)


class StagedUpload:
    """Feed data staged in the landing zone and hidden from streams until it is released.

    This keeps streams from reading a date partition while its files are still being written.
    """

    def __init__(self, landing: Landing, feeds: Mapping[Layout, DataFrame]) -> None:
        self._landing = landing
        self._layouts = sorted(feeds, key=lambda layout: layout.name)
        self._folder = Location(landing.spark, landing.folder) / f"upload-{uuid4().hex}"
        writers = [
            partial(
                df.write.partitionBy("batch_date").parquet,
                (self._folder / layout.name).path,
            )
            for layout, df in feeds.items()
        ]
        run_branches(landing.spark, *writers)

    def waiting_days(self) -> list[date]:
        """Return the batch dates that have not been released, in ascending order."""
        partitions = {
            name
            for layout in self._layouts
            for name in (self._folder / layout.name).names()
        }
        return sorted(
            date.fromisoformat(name.removeprefix("batch_date=")) for name in partitions
        )

    def release(self, batch_dates: Iterable[date]) -> None:
        """Publish the staged partitions for these dates, appending to any that already exist."""
        for batch_date in batch_dates:
            for layout in self._layouts:
                partition = f"batch_date={batch_date.isoformat()}"
                staged = self._folder / layout.name / partition
                target = self._landing.feed_folder(layout) / partition
                if target.exists():
                    for file_name in staged.names():
                        (staged / file_name).publish_as(target / file_name)
                elif staged.exists():
                    staged.publish_as(target)


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union streams so they advance together, adding a ``feed`` column with each row's source."""
    union_df, *remaining_dfs = [
        df.withColumn("feed", F.lit(name)) for name, df in streams.items()
    ]
    for feed_df in remaining_dfs:
        union_df = union_df.unionByName(feed_df, allowMissingColumns=True)
    return union_df


def deduplicate_batch(
    batch_df: DataFrame, key: str, existing_df: DataFrame
) -> DataFrame:
    """Return the first row per key by batch date and line ID, excluding keys in ``existing_df``."""
    # A single numeric ordering key allows hash aggregation; a struct would require a sort.
    order_key = F.unix_date("batch_date") * Decimal(2**64) + F.col("line_id")
    deduplicated_df = deduplicate_new_rows(
        batch_df.withColumn("_place", order_key), key, "_place", existing_df.select(key)
    )
    return deduplicated_df.drop("_place")


def get_checkpoint_path(warehouse: Warehouse, job_name: str) -> str:
    """Return a job's checkpoint path, located alongside the tables it writes."""
    return warehouse.path(f"checkpoints/{job_name}")


def drain(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: BatchHandler,
    on_scan: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Process all available rows with ``handler(batch_df, batch_tag)``, then stop.

    Each micro-batch is first materialized as Parquet, so the handler can rescan it with column
    pruning and size statistics. ``on_scan`` runs before that write and may apply transformations
    that streams do not support. The tag is unique to each batch and stable across replays.
    """
    spark = stream_df.sparkSession

    def materialize_and_process(batch_df: DataFrame, batch_tag: str) -> None:
        batch_df = on_scan(batch_df) if on_scan else batch_df
        folder = new_folder(spark, "batch")
        batch_df.write.parquet(folder)
        handler(spark.read.schema(batch_df.schema).parquet(folder), batch_tag)

    _for_each_batch(stream_df, checkpoint_path, materialize_and_process)


def process_available_feeds(
    landing: Landing,
    layouts: Sequence[Layout],
    checkpoint_path: str,
    handler: Callable[[list[DataFrame], str], None],
) -> None:
    """Process raw feeds like ``drain``, passing ``handler`` one batch DataFrame per feed.

    The rows are already on disk in the required form, so they are read in place without a copy.
    Only file paths are collected to the driver, where the stream's file listing already holds them.
    """
    path_col = F.col("_metadata.file_path")
    path_streams = {
        layout.name: landing.stream(layout).select(path_col) for layout in layouts
    }

    def process_files(files_df: DataFrame, batch_tag: str) -> None:
        paths_by_feed = {layout.name: [] for layout in layouts}
        for file in files_df.distinct().collect():
            paths_by_feed[file.feed].append(unquote(file.file_path))
        handler(
            [landing.read(layout, paths_by_feed[layout.name]) for layout in layouts],
            batch_tag,
        )

    _for_each_batch(union_streams(**path_streams), checkpoint_path, process_files)


def _for_each_batch(
    stream_df: DataFrame, checkpoint_path: str, handler: BatchHandler
) -> None:
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            (Location(spark, checkpoint_path) / "metadata").read_text()
        )["id"]
        with temporary_results(spark):
            handler(batch_df, f"stream-{stream_id}-{batch_id}")

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    writer.trigger(availableNow=True).start().awaitTermination()
