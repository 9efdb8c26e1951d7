"""Customers scored by how recently, how often and for how much they have bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.selection import values_at
from shoplens.session import written

FIFTHS = 5


def customer_segments(sales: DataFrame) -> DataFrame:
    """One row per customer: last purchase, purchases, money spent, and a score from 1 to 5 for each.

    Repeated rows count once.  A score is 1 plus the number of fifths of all customers that lie wholly below; equal
    values have equal scores.  Only the values at the four borders between fifths are looked for, so no ranking is made.
    """
    customers = written(sales.distinct().groupBy("customer_id").agg(
        F.max("sale_date").alias("last_purchase"), F.count_distinct("transaction_id").alias("purchases"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("bigint").alias("total_spent")), "customers")
    # A customer without any date comes before all others.
    measured = {"recency_score": F.coalesce(F.unix_date("last_purchase"), F.lit(-2**31)).cast("bigint"),
                "frequency_score": F.col("purchases"), "spending_score": F.col("total_spent")}
    values = customers.select(F.inline(F.array(*[F.struct(F.lit(s).alias("score"), v.alias("value")) for s, v in measured.items()])))
    n = customers.count()
    # More than k fifths lie below a customer whose value exceeds the one at this rank.
    ranks = [(s, k, -(-k * n // FIFTHS) - 1) for s in measured for k in range(1, FIFTHS)]
    wanted = customers.sparkSession.createDataFrame(ranks, "score string, k int, rank bigint")
    at = {(r["score"], r["rank"]): r["value"] for r in values_at(values, wanted, "score").collect()}
    scores = [sum([(v > F.lit(at.get((s, rank)))).cast("int") for name, _, rank in ranks if name == s and (s, rank) in at], F.lit(1))
              .alias(s) for s, v in measured.items()]
    return customers.select("*", *scores)
