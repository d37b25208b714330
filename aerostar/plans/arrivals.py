"""How late tickets arrive, which tells how often streaming facts change old groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.functions import month_key, utc_day
from aerostar.operators.stored_order import greatest_before, with_stored_place


def late_ticket_arrivals(tickets: DataFrame) -> DataFrame:
    """Tickets stored after a later-sold one, by month of sale.

    A ticket's lag is the latest sale among the rows stored before it, less its
    own. ``tickets`` is the stored table itself, in any number of files.
    """
    placed = greatest_before(with_stored_place(tickets.select("sold_at")), "sold_at", "latest")
    lag = F.unix_micros("latest") - F.unix_micros("sold_at")
    late = placed.select(month_key(utc_day("sold_at")).alias("sale_month"), F.when(lag > 0, lag).alias("lag"))
    return late.groupBy("sale_month").agg(
        F.count("*").alias("tickets"), F.count("lag").alias("late_tickets"),
        F.count_if(F.col("lag") >= 24 * 3600 * 1_000_000).alias("day_late_tickets"),
        F.floor(F.max("lag") / 1_000_000).cast("long").alias("max_lag_seconds"))


# -- SQL statement of the same result, for checking in another engine ----------------------

LATE_TICKET_ARRIVALS_SQL = """
WITH stored AS (SELECT sold_at, row_number() OVER () AS place FROM tickets),
lagged AS (
    SELECT sold_at, epoch_us(max(sold_at) OVER (ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(sold_at) AS lag
    FROM stored
)
SELECT strftime(sold_at, '%Y%m') AS sale_month, count(*) AS tickets, count(*) FILTER (lag > 0) AS late_tickets,
       count(*) FILTER (lag >= 86400000000) AS day_late_tickets, max(lag) FILTER (lag > 0) // 1000000 AS max_lag_seconds
FROM lagged GROUP BY ALL
"""
