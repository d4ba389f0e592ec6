"""Structured Streaming jobs that archive logs as their files arrive.

An audit trail cannot drop late data, so streaming state can never be evicted by a watermark.
Where IDs or timestamps identify the relevant stored batches, these jobs are therefore stateless,
and each micro-batch looks up what it needs in the persistent tables. Micro-batch processing is
idempotent. Every job returns a `DataStreamWriter`. Start it with your own trigger, or pass it to
`drain`.
"""

from pyspark.sql.streaming import DataStreamWriter


def drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Resume from `checkpoint`, process all available files, and stop."""
    configured_writer = writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    )
    configured_writer.start().awaitTermination()
