"""Read deliveries as a stream and apply each micro-batch exactly once.

A producer writes a delivery's Parquet files to a dedicated folder and moves that folder into the inbox. A
micro-batch reads all available files, so it contains one or more complete deliveries.

After a crash Spark replays the last micro-batch. Every sink commits the micro-batch's metadata together with its
rows, so it can detect a replay.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.cleaning.feeds import Feed
from starload.schemas import DELIVERED_AT, TABLE_SCHEMAS
from starload.scratch import scope
from starload.warehouse.folder import VersionProperties

BATCH_ID_PROPERTY = "micro_batch"
LATEST_DELIVERY_PROPERTY = "newest_delivery"

# By default Spark ignores files over a week older than the newest one, and a moved file keeps its modification time.
INBOX_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class DeliveryOrderError(RuntimeError):
    """Rows arrived for a delivery that is not newer than one already applied."""


def read_inbox(spark: SparkSession, inbox: str, feed: Feed) -> DataFrame:
    """Read the feed's rows as a stream, using its declared schema."""
    return (
        spark.readStream.options(**INBOX_OPTIONS)
        .schema(TABLE_SCHEMAS[feed.table])
        .parquet(inbox)
    )


def process_available_batches(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Run ``process_batch`` on all data that has arrived since the last run with this ``checkpoint``, then return."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scope():
            process_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode(mode).foreachBatch(
        process_batch_with_cleanup
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()


@dataclass(frozen=True)
class MicroBatchInfo:
    """A micro-batch's id and its earliest and latest delivery timestamps, which are None if it is empty."""

    batch_id: int
    oldest: datetime | None
    newest: datetime | None

    @classmethod
    def of(cls, batch_df: DataFrame, batch_id: int) -> MicroBatchInfo:
        return cls(
            batch_id, *batch_df.agg(F.min(DELIVERED_AT), F.max(DELIVERED_AT)).first()
        )

    @property
    def marks(self) -> VersionProperties:
        return {
            BATCH_ID_PROPERTY: str(self.batch_id),
            LATEST_DELIVERY_PROPERTY: self.newest.isoformat(),
        }

    def is_due(self, committed: VersionProperties) -> bool:
        """Return whether this micro-batch still needs to be applied to a sink with the ``committed`` properties.

        Raises if all or part of a delivery arrives late, since it would overwrite newer values with older ones.
        """
        if self.newest is None or self.marks.items() <= committed.items():
            return False
        if (
            LATEST_DELIVERY_PROPERTY in committed
            and self.oldest
            <= datetime.fromisoformat(committed[LATEST_DELIVERY_PROPERTY])
        ):
            raise DeliveryOrderError(
                f"Rows of {self.oldest} arrived after the delivery of {committed[LATEST_DELIVERY_PROPERTY]}"
            )
        return True
