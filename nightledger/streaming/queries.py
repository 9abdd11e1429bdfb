"""Helpers for starting streaming queries with exactly-once output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nightledger.sources.loads import LoadStore


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, by default, processes all available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_appending(
    df: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table using Spark's file sink, whose metadata log excludes failed batches."""
    return start(
        df.writeStream.format("parquet").option("path", f"{path}/rows"),
        f"{path}/_checkpoint",
        interval,
    )


def read_appended_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by :func:`start_appending`."""
    return spark.read.parquet(f"{path}/rows")


def start_updating(
    df: DataFrame,
    store: LoadStore,
    process_batch: Callable[[DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch's new or changed rows to a store and commit them as one load."""

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_applied(batch_id):
            # This batch is already committed, but it must still be evaluated to advance the streaming state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            process_batch(batch_df)
            store.commit(batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(apply_batch)
    return start(writer, f"{store.folder}/_checkpoint", interval)
