"""Route streaming transactions using stateless, row-level validation rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.times import scheduled_time_column
from tallygate.operators import validation
from tallygate.operators.conform import parse
from tallygate.operators.rules import REASONS, is_good, tag
from tallygate.operators.validation import DEFAULT_LIMITS, Limits
from tallygate.schemas import COUNT, DATE, TEXT, TRANSACTIONS, schema
from tallygate.streaming.landing import Landing

ROUTED_SCHEMA = schema(
    line_id=COUNT,
    batch_date=DATE,
    **TRANSACTIONS.text_types,
    failure_reasons=TEXT,
    route=TEXT,
)


def route_transactions(
    landing: Landing, output_dir: str, limits: Limits = DEFAULT_LIMITS
) -> None:
    """Write full rows to ``routed/route=good`` and ``routed/route=bad`` under ``output_dir``.

    Each row is validated as of the scheduled run time of its batch date. The query needs no state
    or shuffle, and a single file sink commits both partitions together.
    """
    rules = [
        validation.critical_fields_rule(),
        *validation.value_rules(scheduled_time_column(F.col("batch_date")), limits),
        *(
            rule
            for rule in validation.storage_rules()
            if rule.code.startswith("unparseable_")
        ),
    ]
    routed_df = tag(
        parse(landing.stream(TRANSACTIONS), TRANSACTIONS), rules
    ).withColumns(
        {
            "route": F.when(is_good(), "good").otherwise("bad"),
            REASONS: F.when(~is_good(), F.col(REASONS)),
        }
    )
    (
        routed_df.select(*ROUTED_SCHEMA.names)
        .writeStream.format("parquet")
        .partitionBy("route")
        .option("checkpointLocation", f"{output_dir}/checkpoints/routing")
        .trigger(availableNow=True)
        .start(f"{output_dir}/routed")
        .awaitTermination()
    )


def read_routed_transactions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the committed rows from both route partitions."""
    return spark.read.schema(ROUTED_SCHEMA).parquet(f"{output_dir}/routed")
