"""Shared streaming job support: checkpointing, an output table and exactly-once batch processing.

No job sets a watermark, because corrections can arrive years late and must all be applied.
Spark's state store therefore holds only running totals per group; any state that grows with the
number of input rows is stored in Parquet.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rooftop_analytics import filesystem
from rooftop_analytics.sinks.batches import BatchDataset
from rooftop_analytics.sinks.versioned import VersionedTable


def configure_trigger(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> DataStreamWriter:
    """Set the checkpoint location and trigger: an interval such as ``10 minutes``, or ``availableNow`` if None."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def table_path(job_path: str) -> str:
    return filesystem.join(job_path, "table")


class StreamJob(ABC):
    """Base class for streaming jobs that write to ``table``.

    The checkpoint and table are stored under ``path``; restarting with the same path resumes the job.
    """

    output_mode = "append"

    def __init__(self, path: str, table: VersionedTable | BatchDataset):
        self.path, self.table = path, table

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write a prepared micro-batch, recording ``batch_id`` as the progress of every table it changes."""

    def read(self) -> DataFrame:
        """Return the job's current output."""
        return self.table.read()

    def is_applied(self, batch_id: int) -> bool:
        """Return whether a batch is already committed, since Spark may replay the last one after a restart."""
        return self.table.has_applied(batch_id)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if self.is_applied(batch_id):
                # The state store only advances if the batch is evaluated.
                batch.write.format("noop").mode("append").save()
            else:
                self.apply(batch, batch_id)

        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        return configure_trigger(
            writer, filesystem.join(self.path, "checkpoint"), every
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.read()
