"""Sale lines: transactions joined to the catalogue, with per-line money measures.

The join is a left join on ``product_id`` in which a null id matches a null
id, and an id listed twice in the catalogue yields two lines.  Spark picks the
join strategy from runtime sizes (adaptive execution turns it into a
broadcast join when the catalogue side is small, and splits skewed partitions
of popular products otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import sql

LINE_COLUMNS = [
    "transaction_id", "customer_id", "product_id", "transaction_date", "quantity", "price",
    "status", "product_name", "category", "cost_price", "month", "cost_amount",
    "selling_amount", "profit", "profit_pct",
]


def join_products(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Left join on ``product_id`` with null-safe equality, keeping the line's key."""
    p = products.selectExpr("product_id AS _pid", "product_name", "category", "cost_price")
    joined = transactions.join(p, F.expr("product_id <=> _pid"), "left")
    return joined.drop("_pid")


def add_line_measures(joined: DataFrame) -> DataFrame:
    """Month, cost, selling amount, profit and markup of each line (nulls propagate)."""
    measured = joined.selectExpr(
        "*",
        "date_format(transaction_date, 'yyyy-MM') AS month",
        "cost_price * quantity AS cost_amount",
        "price * quantity AS selling_amount")
    return measured.selectExpr("*", "selling_amount - cost_amount AS profit").selectExpr(
        "*", f"{sql.pct('profit', 'cost_amount')} AS profit_pct")


def line_financials(clean_transactions: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Clean transactions joined to clean products, with the line measures."""
    return add_line_measures(join_products(clean_transactions, clean_products)).select(*LINE_COLUMNS)
