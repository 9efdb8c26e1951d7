"""Retail sales reports over the typed sales table.

Every aggregate is a single ``groupBy().agg()``: Spark combines partial sums map-side, so
a hot category costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.money import rounded_mean

SALES_COLUMNS = ["transaction_id", "sale_date", "customer_id", "gender", "age", "city",
                 "product_category", "quantity", "price_per_unit", "total_amount"]


def _mean2(col: str):
    """Mean of an integer column, rounded half up to 2 places, exactly."""
    return rounded_mean(F.sum(col), F.count(col), 2)


def sales_totals(sales: DataFrame) -> DataFrame:
    """One row: row count, sales, unrounded mean sale and quantity."""
    return sales.agg(
        F.count(F.lit(1)).alias("number_of_transactions"),
        F.sum("total_amount").cast("bigint").alias("total_sales"),
        F.avg("total_amount").alias("avg_transaction_value"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )


def sums_by_key(sales: DataFrame, key: str = "product_category") -> DataFrame:
    """Per key: sum of sales and of quantity (the classic reduce-by-key)."""
    return sales.groupBy(key).agg(
        F.sum("total_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )


def category_summary(sales: DataFrame) -> DataFrame:
    """Per category: transactions with an id, quantity, sales and mean unit price (2 places)."""
    return sales.groupBy("product_category").agg(
        F.count("transaction_id").alias("number_of_transactions"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_amount").cast("bigint").alias("total_sales"),
        _mean2("price_per_unit").alias("avg_price_per_unit"),
    )


def category_sales(sales: DataFrame) -> DataFrame:
    """Per category: rows, quantity, sales and mean sale (2 places); largest sales first."""
    return (sales.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("number_of_transactions"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_amount").cast("bigint").alias("total_sales"),
        _mean2("total_amount").alias("avg_transaction_value"),
    ).orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first("product_category")))


def category_gender_sales(sales: DataFrame) -> DataFrame:
    """Rows and sales per category and gender, exact texts, ordered by both keys."""
    return (sales.groupBy("product_category", "gender").agg(
        F.count(F.lit(1)).alias("number_of_transactions"),
        F.sum("total_amount").cast("bigint").alias("total_sales"),
    ).orderBy(F.asc_nulls_first("product_category"), F.asc_nulls_first("gender")))


def filter_sales(sales: DataFrame, category: str = "Electronics", above: int = 100) -> DataFrame:
    """Sales of one category (exact text) with total amount strictly above a threshold."""
    return sales.where((F.col("product_category") == F.lit(category)) & (F.col("total_amount") > F.lit(above)))


def top_transactions(sales: DataFrame, above: int = 1000, k: int = 10) -> DataFrame:
    """The k largest sales strictly above ``above``; ties by id, then every other column.

    ``orderBy`` next to ``limit`` plans as TakeOrderedAndProject: each task keeps its own
    top k, so nothing is sorted globally.
    """
    others = [c for c in sales.columns if c not in ("total_amount", "transaction_id")]
    order = ([F.desc("total_amount"), F.asc_nulls_first("transaction_id")]
             + [F.asc_nulls_first(c) for c in others])
    return sales.where(F.col("total_amount") > F.lit(above)).orderBy(*order).limit(k)


def join_categories(sales: DataFrame, dims: DataFrame) -> DataFrame:
    """Every sale whose category is in the dimension, with department and margin level."""
    cols = [c for c in sales.columns] + ["department", "margin_level"]
    return sales.join(dims.select("product_category", "department", "margin_level"),
                            "product_category").select(*cols)


def department_summary(sales: DataFrame, dims: DataFrame) -> DataFrame:
    """Per matched category with department and margin: rows, quantity, sales, mean sale.

    Sales are aggregated per category first (partial sums map-side, one row per category
    per task), and only those few rows meet the dimension; the inner join then drops
    unmatched and null categories exactly as joining every sale would.
    """
    per_category = sales.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("number_of_transactions"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_amount").cast("bigint").alias("total_sales"),
        F.count("total_amount").alias("_n_amount"),
    )
    joined = per_category.join(dims.select("product_category", "department", "margin_level"),
                              "product_category")
    return (joined.select(
        "product_category", "department", "margin_level", "number_of_transactions",
        "total_quantity", "total_sales",
        rounded_mean(F.col("total_sales"), F.col("_n_amount"), 2).alias("avg_transaction_value"),
    ).orderBy(F.desc_nulls_last("total_sales"), F.asc("product_category")))


def transaction_versions(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sales that reports can rely on, and those to review.

    Rows equal in every column are one version of their transaction.  The first table has the transactions with one
    version, the second every version of the others.
    """
    versions = sales.distinct()
    by_id = versions.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n"), F.first(F.struct(*sales.columns)).alias("row"))
    several = by_id.where("n > 1").select(F.col("transaction_id").alias("_id"))
    return (by_id.where("n = 1").select("row.*"),
            versions.join(several, versions["transaction_id"].eqNullSafe(several["_id"]), "left_semi"))
