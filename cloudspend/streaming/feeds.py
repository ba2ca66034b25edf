"""File stream sources over landing directories, and replay of stored data through them."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cloudspend.schemas import Schema, to_ddl
from cloudspend.storage.scratch import scratch_folder


@dataclass(frozen=True)
class FileStreamSource:
    """A Parquet landing directory and the checkpoint location that tracks its processed files.

    Without an ``interval``, a job processes the available files and stops. With one, such as
    "10 minutes", it keeps running on a processing-time trigger.
    """

    landing: str
    checkpoint: str
    interval: str | None = None
    max_bytes_per_batch: int = 256 * 2**30

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read the landing directory as a streaming DataFrame."""
        reader = spark.readStream.schema(to_ddl(schema))
        return reader.option("maxBytesPerTrigger", self.max_bytes_per_batch).parquet(
            self.landing
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer with the checkpoint and trigger configured, but no sink."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )

    def for_each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Start the stream and call ``process_batch`` on each micro-batch.

        Delivery is at-least-once: the last batch may be reprocessed after a restart.
        """
        return (
            self.writer(stream)
            .foreachBatch(lambda batch, _: process_batch(batch))
            .start()
        )


def replay(
    df: DataFrame,
    arrival_col: str,
    start_query: Callable[[FileStreamSource], StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Replay stored rows through a streaming job, unmodified and in arrival order.

    The rows land in ``num_chunks`` (at least two) chunks of roughly equal size. The job stops after
    each chunk and resumes from its checkpoint for the next, as it would under a scheduler.
    """
    arrival_ts = F.col(arrival_col)
    quantiles = [i / num_chunks for i in range(1, num_chunks)]
    (cutoff_micros,) = df.agg(
        F.percentile_approx(F.unix_micros(arrival_ts), quantiles)
    ).first()
    cutoffs = [
        F.timestamp_micros(F.lit(micros)) for micros in sorted(set(cutoff_micros or []))
    ]
    cutoff_filters = [
        F.lit(False),
        *((arrival_ts <= cutoff) | arrival_ts.isNull() for cutoff in cutoffs),
    ]
    with scratch_folder(df.sparkSession, "replay") as scratch_dir:
        feed = FileStreamSource(f"{scratch_dir}/landing", f"{scratch_dir}/checkpoint")
        for previous_filter, current_filter in pairwise([*cutoff_filters, F.lit(True)]):
            df.filter(current_filter & ~previous_filter).write.mode("append").parquet(
                feed.landing
            )
            start_query(feed).awaitTermination()
