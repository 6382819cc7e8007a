"""Data-quality checks on the raw and clean tables.

They make visible the defects that cleaning either repairs silently or
passes on to the reports: stored copies, re-sent lines, clashing catalogue
rows, orphan keys, unreadable dates, shared emails, late arrivals and the
prices cleaning filled in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.country import strip_outer_space
from ledgerlens.functions.dates import parse_date_text
from ledgerlens.functions.missing import null_missing
from ledgerlens.operators.order_stats import group_median

LINE_FIELDS = ["transaction_id", "customer_id", "product_id", "transaction_date", "quantity",
               "price", "status"]


def duplicate_transaction_lines(transactions: DataFrame) -> DataFrame:
    """Distinct raw rows (all columns, nulls equal) stored more than once, with their copies."""
    return (transactions.groupBy(*transactions.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def resent_transaction_lines(transactions: DataFrame) -> DataFrame:
    """Lines equal in every field but arrival time that arrived at more than one time."""
    return (transactions.groupBy(*LINE_FIELDS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("first_loaded_at") < F.col("last_loaded_at")))


def conflicting_product_rows(clean_products: DataFrame) -> DataFrame:
    """Product ids with more than one clean catalogue row, and how the rows differ."""
    return (clean_products.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("product_name").alias("distinct_names"),
                 F.count_distinct("cost_price").alias("distinct_costs"),
                 F.count_distinct("category").alias("distinct_categories"))
            .where(F.col("row_count") > 1))


def orphan_transaction_lines(transactions: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines whose non-null product or customer id is absent from its reference table."""
    known_p = products.select("product_id").where(F.col("product_id").isNotNull()).distinct() \
        .withColumn("_p", F.lit(True))
    known_c = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct() \
        .withColumn("_c", F.lit(True))
    flagged = (transactions.select("transaction_id", "customer_id", "product_id", "loaded_at")
               .join(known_p, "product_id", "left")
               .join(known_c, "customer_id", "left")
               .withColumns({
                   "missing_product": F.col("product_id").isNotNull() & F.col("_p").isNull(),
                   "missing_customer": F.col("customer_id").isNotNull() & F.col("_c").isNull(),
               }))
    return (flagged.where(F.col("missing_product") | F.col("missing_customer"))
            .select("transaction_id", "customer_id", "product_id", "loaded_at",
                    "missing_product", "missing_customer"))


def invalid_date_rows(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows whose date text is present and not a missing token, yet reads as no date."""
    def bad(df, table, id_col, date_col):
        text = F.col(date_col)
        return (df.where(null_missing(text).isNotNull() & parse_date_text(text).isNull())
                .select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"),
                        text.alias("raw_text")))
    return bad(transactions, "shop_transactions", "transaction_id", "transaction_date").unionByName(
        bad(customers, "shop_customers", "customer_id", "signup_date"))


def normalized_email(col) -> F.Column:
    """Missing tokens null, then lower-case with outer white space removed."""
    return strip_outer_space(F.lower(null_missing(col)))


def shared_email_accounts(customers: DataFrame) -> DataFrame:
    """Normalized emails held by more than one customer id, with the ids ascending."""
    pairs = (customers.select(normalized_email(F.col("email")).alias("email"), "customer_id")
             .where(F.col("email").isNotNull() & F.col("customer_id").isNotNull())
             .distinct())
    return (pairs.groupBy("email")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("customer_count") > 1))


def customer_id_conflicts(customers: DataFrame) -> DataFrame:
    """Customer ids listed in more than one row, with the number of distinct versions."""
    versions = customers.groupBy(*customers.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("customer_id")
            .agg(F.sum("_n").cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("row_count") > 1))


def late_arriving_lines(clean_transactions: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Clean lines loaded more than ``max_delay_days`` days after the start of their sale day."""
    start = F.col("transaction_date").cast("timestamp_ntz")
    limit = start + F.make_dt_interval(F.lit(max_delay_days))
    return (clean_transactions
            .where(F.col("transaction_date").isNotNull() & (F.col("loaded_at") > limit))
            .select("transaction_id", "product_id", "transaction_date", "loaded_at",
                    F.floor(F.timestamp_diff("MICROSECOND", start, F.col("loaded_at")) / 86_400_000_000)
                    .cast("int").alias("delay_days")))


def price_imputation_audit(transactions: DataFrame) -> DataFrame:
    """Raw lines with no price, and the product median that cleaning fills in."""
    medians = group_median(transactions, "product_id", "price", out="imputed_price")
    return (transactions.where(F.col("price").isNull())
            .select("transaction_id", "product_id", "loaded_at")
            .join(medians, "product_id", "left")
            .select("transaction_id", "product_id", "loaded_at", "imputed_price"))

