"""Fan out one stream through multiple transformations into the tables of a ``BatchStore``.

Running totals are stored as partial aggregates in the tables rather than in Spark's state store, so keys never
need to expire and late data is never dropped.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.sources.batch_store import BatchStore
from quayside.sources.filesystem import FileSystem

Transform = Callable[[DataFrame], DataFrame]


def fan_out(
    stream_df: DataFrame,
    store: BatchStore,
    transforms: Mapping[str, Transform],
    checkpoint: str,
    poll_seconds: int | None = None,
) -> StreamingQuery:
    """Append each micro-batch to the tables named in ``transforms``, skipping replayed batches.

    Replays are detected by batch ID, so this stream must be the store's only writer.
    """
    checkpoint_path = _get_checkpoint_path(checkpoint, store)
    if store.last_batch() >= 0 and not FileSystem(store.spark, checkpoint_path).exists(
        checkpoint_path
    ):
        raise ValueError(
            "the tables hold batches of another checkpoint; new ones would be mistaken for replays"
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        source_df = batch_df.persist() if len(transforms) > 1 else batch_df
        try:
            tables = {
                name: store.specs[name].merged(transform(source_df))
                for name, transform in transforms.items()
            }
            store.append(tables, batch_id)
        finally:
            source_df.unpersist()

    return start_batch_stream(stream_df, store, append_batch, checkpoint, poll_seconds)


def start_batch_stream(
    stream_df: DataFrame,
    store: BatchStore,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    poll_seconds: int | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_handler`` on each micro-batch.

    The query triggers every ``poll_seconds`` if set; otherwise it processes the available data and stops.
    Checkpoints are scoped to the store's generation, so resetting the tables also resets the stream's progress.
    """
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(batch_handler).trigger(**trigger)
    return writer.start(checkpointLocation=_get_checkpoint_path(checkpoint, store))


def _get_checkpoint_path(checkpoint: str, store: BatchStore) -> str:
    return f"{checkpoint}/generation-{store.generation()}"
