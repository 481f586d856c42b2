"""Write streaming micro-batches to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyweave.workspace import bind_to_session


def run_batches(
    stream: DataFrame,
    write_batch: Callable[[int, DataFrame], object],
    folder: str,
    output_mode: str = "append",
    poll_interval: str | None = None,
) -> None:
    """Call ``write_batch(batch_id, df)`` per micro-batch until input runs out or the query stops.

    Spark checkpoints each batch's offsets under ``folder`` before running it, and replays a failed
    batch with the same ID. Using the batch ID as the load ID of an ``IncrementalTable`` therefore
    gives exactly-once semantics.

    Adaptive query execution is disabled in the streaming query's session, so each batch is bound
    to the caller's session, where skewed partitions can be split.
    """
    trigger = (
        {"processingTime": poll_interval} if poll_interval else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .foreachBatch(
            lambda df, batch_id: write_batch(
                batch_id, bind_to_session(stream.sparkSession, df)
            )
        )
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
