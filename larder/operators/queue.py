"""Message-queue analytics: dispatch order by priority and arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.common import global_positions


def message_priority_order(messages: DataFrame) -> DataFrame:
    """Queue position of every message: highest priority first, then first in, first out.

    The position comes from a distributed sort (range partitions and their
    offsets), so the whole queue is never ordered in a single task.
    """
    m = messages.select("message_id", "msg_type", "priority", "received_at")
    return global_positions(m, F.desc("priority"), F.asc("received_at"), F.asc("message_id"))


MESSAGE_PRIORITY_ORDER_SQL = """
SELECT message_id, msg_type, priority, received_at,
  ROW_NUMBER() OVER (ORDER BY priority DESC, received_at, message_id) AS position
FROM messages
"""
