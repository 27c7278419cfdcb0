"""Idempotent ``foreachBatch`` sink that applies each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricetrail.sources.store import VersionedStore


def start_idempotent_sink(
    stream: DataFrame,
    store: VersionedStore,
    process_batch: Callable[[DataFrame], bool | None],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` to update ``store`` for each batch of ``stream``.

    Spark may replay the last batch after a restart. The batch id is published atomically with the
    batch's writes, so replays are detected and skipped. With a ``trigger_interval`` such as
    ``"1 minute"`` the query keeps running; otherwise it stops after processing the available input.
    ``process_batch`` may return False to signal no changes, in which case nothing is published.
    """

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_batch_ids = store.notes.setdefault("last_batches", {})
        if (
            batch_id > last_batch_ids.get(query_id, -1)
            and process_batch(batch) is not False
        ):
            last_batch_ids[query_id] = batch_id
            store.publish()

    if not store.release:
        store.publish()
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(apply_once).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()
