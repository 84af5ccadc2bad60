"""Exactly-once streaming writes to the warehouse.

Jobs return a configured writer that has not been started, so the caller chooses the trigger. No job sets
a watermark: duplicates and late messages can arrive after any delay, and no message may be lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from staymart.operators.repeats import drop_repeats
from staymart.sources.scratch import scratch_scope
from staymart.sources.warehouse import Draft, Warehouse


def deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on ``message_id``, returning that column and the given ``columns`` (all columns by default)."""
    return drop_repeats(
        messages.select("message_id", *columns) if columns else messages, "message_id"
    )


def create_stream_writer(
    stream: DataFrame, warehouse: Warehouse, job: str
) -> DataStreamWriter:
    """Create a stream writer with a per-job checkpoint under the warehouse location."""
    return stream.writeStream.option(
        "checkpointLocation", f"{warehouse.location}/streams/{job}/progress"
    )


def commit_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    process_batch: Callable[[Draft, DataFrame], None],
) -> DataStreamWriter:
    """Apply each micro-batch to a draft and commit the changes atomically with the batch ID.

    This makes writes idempotent: a batch that Spark replays after a failure is not reapplied if already committed.
    """
    marker_key = f"stream:{job}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        draft = warehouse.begin()
        last_committed_id = draft.marks.get(marker_key, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"The saved progress of {job} is older than its tables in {warehouse.location}."
            )
        if batch_id == last_committed_id:
            # The batch must still be consumed so that Spark commits the state store.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(warehouse.spark), draft:
            process_batch(draft, batch)
            draft.marks[marker_key] = batch_id

    return create_stream_writer(stream, warehouse, job).foreachBatch(commit_batch)
