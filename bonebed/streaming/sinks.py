"""Streaming sinks that write each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bonebed.schema import Table
from bonebed.sources.scratch import materialize, temporary_tables
from bonebed.sources.warehouse import Load, Warehouse

# Keyword arguments for DataStreamWriter.trigger, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, str | bool] | None


def build_checkpointed_writer(
    stream_df: DataFrame, target: str, trigger: Trigger
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", f"{target}/_checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True}))


def load_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    write_batch: Callable[[DataFrame, Load], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Commit each micro-batch's new or updated rows as one warehouse load.

    Spark replays the last batch after a failure. If the manifest shows that its load was committed,
    the batch is skipped. Otherwise none of it was visible, and the load is retried.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        source = f"batch-{batch_id}"
        with temporary_tables():
            # Compute the batch even if it will be skipped, because that is what updates the streaming state.
            materialized_df = materialize(batch_df, warehouse.spark)
            if warehouse.last_receipt().source != source:
                load = warehouse.start_load(source)
                write_batch(materialized_df, load)
                load.finish()

    return (
        build_checkpointed_writer(stream_df, warehouse.root, trigger)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    ``dropDuplicates`` would shuffle every duplicate to the task that holds its state, whereas partial aggregation
    combines them before the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(stream_df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_new")
    )
    return flagged_df.filter("_new").drop("_new")


def add_to_totals(
    load: Load, table: Table, key: Sequence[str], increments_df: DataFrame
) -> None:
    """Add a micro-batch's counts to a small table of running totals."""
    sum_exprs = [F.sum(name).alias(name) for name in table.columns if name not in key]
    load.replace(
        table.name,
        load.before(table.name)
        .unionByName(increments_df)
        .groupBy(*key)
        .agg(*sum_exprs),
    )
