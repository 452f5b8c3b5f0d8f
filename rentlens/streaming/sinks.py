"""Start streaming queries that write to stored tables through a foreachBatch sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `write_batch`, checkpointing under `folder`.

    The query processes the available data and stops, or keeps running if `trigger_interval` is set
    (e.g. '1 minute'). On restart, Spark replays the unfinished batch with the same batch ID and the tables
    overwrite that batch, so no rows are lost or duplicated.
    """
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(write_batch).start()
