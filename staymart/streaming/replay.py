"""Run streaming jobs on a schedule and backfill them from archived input."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, format_string, unix_seconds, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from staymart.model import BOOKING_FEED
from staymart.session import STATE_SETTINGS, is_local, settings_unless_set
from staymart.sources.batches import compute_fingerprint
from staymart.sources.files import Folder
from staymart.sources.warehouse import Warehouse

FeedJob = Callable[[DataFrame, Warehouse], DataStreamWriter]

DEFAULT_DELIVERY_COUNT = 3

# Micro-batch size limit when processing a backlog. It also bounds the rows a hot key can send to a single task.
_BATCH_BYTES = 4 * 1024**3


def read_feed(
    spark: SparkSession, folder: str, batch_bytes: int = _BATCH_BYTES
) -> DataFrame:
    """Read change messages as a stream from the Parquet files under ``folder``, recursively."""
    reader = spark.readStream.schema(BOOKING_FEED.ddl())
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    ).parquet(folder)


def catch_up(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Start a query from its checkpoint, process all available input and stop."""
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state stores, so the default of 200 is too slow on a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with settings_unless_set(spark, settings):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def backfill(
    spark: SparkSession,
    folder: str,
    write_archive: Callable[[str], None],
    job: Callable[[], DataStreamWriter],
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Replay an archive into the job's source ``folder`` in several deliveries, restarting the job for each.

    ``write_archive`` writes partition directories to a new path. Partitions already in ``folder`` are skipped,
    so a partially failed backfill is safe to rerun.
    """
    with Folder(spark, f"{folder}-pending").temporary_child("archive") as temp_dir:
        write_archive(f"{temp_dir}/parts")
        archive = Folder(spark, f"{temp_dir}/parts")
        landing = Folder(spark, folder)
        partition_names = sorted(name for name in archive.names() if "=" in name)
        for delivery in batched(
            partition_names, max(1, math.ceil(len(partition_names) / deliveries))
        ):
            for name in set(delivery).difference(landing.names()):
                archive.move(name, landing)
            catch_up(spark, job())


def backfill_feed(
    messages: DataFrame,
    warehouse: Warehouse,
    name: str,
    job: FeedJob,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Backfill the named job from stored messages, split into deliveries covering equal ``sent_at`` intervals.

    Delivered files are retained because the job's checkpoint references them. Deliveries are partitioned and named
    by content alone, so a rerun adds only the missing ones and different message sets do not collide.
    """
    spark = warehouse.spark
    folder = f"{warehouse.location}/landing/{name}"
    sent_seconds = unix_seconds("sent_at")
    min_sent, max_sent = messages.agg(
        zeroifnull(F.min(sent_seconds)), zeroifnull(F.max(sent_seconds))
    ).first()
    delivery_index = floor(
        (sent_seconds - min_sent) * deliveries / (max_sent - min_sent + 1)
    )
    delivery_id = format_string(
        f"{compute_fingerprint(messages.select('message_id'))}-%04d", delivery_index
    )
    writer = messages.withColumn("delivery", delivery_id).write.partitionBy("delivery")
    backfill(
        spark,
        folder,
        writer.parquet,
        lambda: job(read_feed(spark, folder), warehouse),
        deliveries,
    )
