"""Retail sales jobs over the typed sales table and the category dimension.

Each job reads its tables from ``base_dir`` and returns a DataFrame.  The SQL constants
state the same results for DuckDB over the tables registered as views; the tests
compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import sales as ops
from shoplens.operators.customers import customer_segments as segments
from shoplens.operators.relational import sql_over_views as run_sql
from shoplens.plans.common import table, tables
from shoplens.session import new_work_dir
from shoplens.sources.files import csv_sink, parquet_sink, read_csv_report

# Mean of non-negative integers rounded half up to 2 places in integer arithmetic.
_MEAN2 = "((200 * sum({c}) + count({c})) // (2 * count({c}))) / 100.0"

SALES_TOTALS_SQL = """
SELECT count(*) AS number_of_transactions, CAST(sum(total_amount) AS BIGINT) AS total_sales,
       avg(total_amount) AS avg_transaction_value, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM retail_txns
"""

SUMS_BY_KEY_SQL = """
SELECT product_category, CAST(sum(total_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM retail_txns GROUP BY product_category
"""

CATEGORY_SUMMARY_SQL = f"""
SELECT product_category, count(transaction_id) AS number_of_transactions,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(total_amount) AS BIGINT) AS total_sales,
       {_MEAN2.format(c="price_per_unit")} AS avg_price_per_unit
FROM retail_txns GROUP BY product_category
"""

CATEGORY_SALES_SQL = f"""
SELECT product_category, count(*) AS number_of_transactions,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(total_amount) AS BIGINT) AS total_sales,
       {_MEAN2.format(c="total_amount")} AS avg_transaction_value
FROM retail_txns GROUP BY product_category ORDER BY total_sales DESC
"""

CATEGORY_GENDER_SALES_SQL = """
SELECT product_category, gender, count(*) AS number_of_transactions,
       CAST(sum(total_amount) AS BIGINT) AS total_sales
FROM retail_txns GROUP BY product_category, gender ORDER BY product_category, gender
"""

FILTER_SALES_SQL = """
SELECT * FROM retail_txns WHERE product_category = 'Electronics' AND total_amount > 100
"""

TOP_TRANSACTIONS_SQL = """
SELECT * FROM retail_txns WHERE total_amount > 1000
ORDER BY total_amount DESC, transaction_id ASC NULLS FIRST, sale_date ASC NULLS FIRST,
         customer_id ASC NULLS FIRST, gender ASC NULLS FIRST, age ASC NULLS FIRST, city ASC NULLS FIRST,
         product_category ASC NULLS FIRST, quantity ASC NULLS FIRST, price_per_unit ASC NULLS FIRST
LIMIT 10
"""

JOIN_CATEGORIES_SQL = """
SELECT s.*, d.department, d.margin_level
FROM retail_txns s JOIN product_dims d ON s.product_category = d.product_category
"""

DEPARTMENT_SUMMARY_SQL = f"""
SELECT s.product_category, d.department, d.margin_level, count(*) AS number_of_transactions,
       CAST(sum(s.quantity) AS BIGINT) AS total_quantity, CAST(sum(s.total_amount) AS BIGINT) AS total_sales,
       {_MEAN2.format(c="s.total_amount")} AS avg_transaction_value
FROM retail_txns s JOIN product_dims d ON s.product_category = d.product_category
GROUP BY s.product_category, d.department, d.margin_level
ORDER BY total_sales DESC
"""

PARQUET_SALES_ROUNDTRIP_SQL = "SELECT * FROM retail_txns"


def sales_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of overall totals: rows, sales, unrounded mean sale and quantity."""
    return ops.sales_totals(table(spark, base_dir, "retail_txns"))


def sums_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product category (exact text, null its own group): sum of sales and of quantity."""
    return ops.sums_by_key(table(spark, base_dir, "retail_txns"))


def category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product category: rows with an id, quantity, sales and mean unit price (half up, 2 places)."""
    return ops.category_summary(table(spark, base_dir, "retail_txns"))


def category_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product category: rows, quantity, sales and mean sale (half up, 2 places), largest sales first."""
    return ops.category_sales(table(spark, base_dir, "retail_txns"))


def category_gender_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and sales per (product category, gender), exact texts, nulls as their own groups."""
    return ops.category_gender_sales(table(spark, base_dir, "retail_txns"))


def filter_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales of the Electronics category with a total amount strictly above 100."""
    return ops.filter_sales(table(spark, base_dir, "retail_txns"), "Electronics", 100)


def top_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten largest sales strictly above 1000; ties by id, then every other column."""
    return ops.top_transactions(table(spark, base_dir, "retail_txns"), above=1000, k=10)


def join_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale whose category is in the dimension, with department and margin level."""
    sales, dims = tables(spark, base_dir, "retail_txns", "product_dims")
    return ops.join_categories(sales, dims)


def department_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Department report: computed once, written as a UTF-8 CSV report, returned as read back."""
    sales, dims = tables(spark, base_dir, "retail_txns", "product_dims")
    report = ops.department_summary(sales, dims)
    out = out_dir or f"{new_work_dir(spark, 'department_summary')}/report"
    csv_sink(report.coalesce(1), out)
    return read_csv_report(spark, out, report.schema)


def parquet_sales_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed sales as a Parquet table (replacing any earlier one) and read it back."""
    from shoplens.sources.files import parquet_sink
    sales = table(spark, base_dir, "retail_txns")
    out = out_dir or f"{new_work_dir(spark, 'parquet_sales_roundtrip')}/retail_txns"
    parquet_sink(sales, out)
    return spark.read.parquet(out)


# The ten customers who spend most on high-margin products; runs in Spark and in DuckDB alike.
HIGH_MARGIN_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS purchases, CAST(sum(total_amount) AS BIGINT) AS total_spent
FROM {sales} JOIN {categories} USING (product_category)
WHERE margin_level = 'High' AND total_amount IS NOT NULL
GROUP BY customer_id ORDER BY total_spent DESC, customer_id LIMIT 10
"""


def sql_over_views(spark: SparkSession, base_dir: str,
                   text: str = HIGH_MARGIN_CUSTOMERS_SQL.format(sales="retail_sales", categories="product_categories")) -> DataFrame:
    """Run a user's SQL text over the tables ``retail_sales`` and ``product_categories``."""
    sales, dims = tables(spark, base_dir, "retail_txns", "product_dims")
    return run_sql(spark, text, retail_sales=sales, product_categories=dims)


RETAIL_SALES_DEDUPLICATED_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM retail_txns)
QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1
"""

CUSTOMER_SEGMENTS_SQL = """
WITH c AS (SELECT customer_id, max(sale_date) AS last_purchase, count(DISTINCT transaction_id) AS purchases,
                  CAST(coalesce(sum(total_amount), 0) AS BIGINT) AS total_spent
           FROM (SELECT DISTINCT * FROM retail_txns) GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INTEGER) AS spending_score
FROM c
"""


def retail_sales_deduplicated(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the transactions with one version as ``<out>/clean`` and all versions of the others as ``<out>/quarantine``."""
    out = out_dir or new_work_dir(spark, "retail_sales_deduplicated")
    clean, conflicting = ops.transaction_versions(table(spark, base_dir, "retail_txns"))
    parquet_sink(clean, f"{out}/clean")
    parquet_sink(conflicting, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean")


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with their last purchase, purchases and spending, each scored from 1 to 5."""
    return segments(table(spark, base_dir, "retail_txns"))
