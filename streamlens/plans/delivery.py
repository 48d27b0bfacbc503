"""Reports on how the stored topics were delivered to their consumer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators import delivery
from ..operators import messages as msg
from .feeds import stored_topic_log
from .sales import sale_messages

DELAYS_MS = (0, 1000, 2000, 5000, 10_000, 30_000, 60_000, 120_000)


def topic_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps, repeated readings and resent records of every topic partition."""
    return delivery.delivery_audit(stored_topic_log(spark, folder))


def consumer_backlog_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """How far the consumer lagged behind each topic partition, window by window."""
    return delivery.backlog_timeline(stored_topic_log(spark, folder))


def watermark_delay_report(spark: SparkSession, folder: str, delays_ms: Sequence[int] = DELAYS_MS) -> DataFrame:
    """Sales that each allowed delay would lose from event-time windows."""
    events = msg.parse_typed(sale_messages(spark, folder), keep=("read_at",))
    return delivery.watermark_losses(events.select("read_at", "event_time"), delays_ms)
