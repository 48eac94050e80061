"""Change data capture (CDC) feed from two systems running in parallel."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, max_by, spark_partition_id, struct, when

from tieout.functions.names import quoted
from tieout.functions.timestamps import as_instant, epoch_seconds
from tieout.functions.values import trimmed_columns

UPSERT = "upsert"
DELETE = "delete"


@dataclass(frozen=True)
class ChangeFeed:
    """Change events in a batch or streaming DataFrame.

    Besides the record's ``key`` and ``values`` columns, ``events`` has ``event_id``, ``origin``,
    ``op``, and the timestamps ``event_time`` and ``arrived_at``. Rows with the same ``event_id`` are
    duplicates. Events are ordered by ``event_time``, with ``event_id`` as the tiebreaker.
    """

    events: DataFrame
    key: Sequence[str]
    values: Sequence[str]
    left_origin: str = "new"
    right_origin: str = "old"

    @property
    def key_columns(self) -> list[str]:
        return [quoted(name) for name in self.key]

    @property
    def from_left(self) -> Column:
        return col("origin") == self.left_origin

    @property
    def from_right(self) -> Column:
        return col("origin") == self.right_origin

    @property
    def is_change(self) -> Column:
        return col("op").isin(UPSERT, DELETE)

    @property
    def content(self) -> Column:
        """A struct of the trimmed ``op`` and value columns, used to compare events."""
        return struct(*trimmed_columns(self.events, ["op", *self.values]))

    @property
    def essentials(self) -> list[str]:
        """The quoted names of the core event columns, excluding delivery metadata."""
        return [
            quoted(name)
            for name in (
                "event_id",
                "origin",
                "op",
                "event_time",
                *self.key,
                *self.values,
            )
        ]

    def of_both_sides(self) -> DataFrame:
        """Return the events from the two compared systems, ignoring other origins."""
        return self.events.where(self.from_left | self.from_right)


def event_period(period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains ``event_time``."""
    return floor(epoch_seconds(col("event_time")) / period_seconds).cast("long")


def latest_payload(payload: Column, condition: Column | None = None) -> Column:
    """Aggregate to the payload of the latest event matching ``condition``, or null if none matches."""
    sort_key = struct("event_time", "event_id")
    return max_by(payload, sort_key if condition is None else when(condition, sort_key))


def deduplicate_events(
    events: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Drop duplicate deliveries of each event from a stream.

    By default every ``event_id`` stays in state indefinitely. Setting ``watermark_delay``, such as
    ``"7 days"``, bounds the state: a delivery is dropped if its ``arrived_at`` is more than that
    delay behind the latest one seen.
    """
    dedup_keys = ["event_id"]
    if watermark_delay is not None:
        events = events.withColumn("__arrival", as_instant(col("arrived_at")))
        events = events.withWatermark("__arrival", watermark_delay)
        dedup_keys.append("__arrival")
    # Streams deduplicate only after the shuffle, so deduplicate per input partition first to limit hot-key skew.
    partition_deduped = events.withColumn(
        "__split", spark_partition_id()
    ).dropDuplicates([*dedup_keys, "__split"])
    return partition_deduped.dropDuplicates(dedup_keys).drop("__split", "__arrival")
