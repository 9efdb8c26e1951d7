"""Jobs over the feed of order changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import orders as ops
from shoplens.plans.common import table

ORDER_BACKLOG_BY_DAY_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) order_id, event_id, event_time, lower(trim(status, ' ')) AS status, amount
           FROM order_events WHERE amount >= 0),
days AS (SELECT CAST(unnest(generate_series(min(CAST(event_time AS DATE)), max(CAST(event_time AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM e),
latest AS (SELECT day, order_id, arg_max(struct_pack(status := status, amount := amount), (event_time, event_id)) AS s
           FROM days JOIN e ON CAST(e.event_time AS DATE) <= day GROUP BY day, order_id)
SELECT day, s.status AS status, count(*) AS orders, CAST(sum(s.amount) AS DECIMAL(22,2)) AS total_amount FROM latest GROUP BY 1, 2
"""


def order_backlog_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and money in each status at the end of every day."""
    return ops.order_backlog_by_day(table(spark, base_dir, "order_events"))
