"""Queries over a folder of raw tables.

Each function takes a SparkSession and the folder holding the raw tables
(``shop_customers``, ``shop_products``, ``shop_transactions`` as Parquet) and
returns a DataFrame.  They chain the cleaning operators, the product
join and one report, exactly as the full cleaning + analysis run would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import cleaning, customers, lines, revenue_changes, sales
from ledgerlens.sources import tables


def clean_transactions(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return cleaning.clean_transactions(tables.read_transactions(spark, data_dir), start, end)


def clean_customers(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return cleaning.clean_customers(tables.read_customers(spark, data_dir), start, end)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_products(tables.read_products(spark, data_dir))


def line_financials(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Sale lines of the cleaned tables, optionally bounded by transaction date."""
    return lines.line_financials(clean_transactions(spark, data_dir, start, end),
                                 clean_products(spark, data_dir))


def dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transaction lines with their month, for reports that read neither prices nor the catalogue."""
    cleaned = cleaning.clean_transactions(tables.read_transactions(spark, data_dir), fill_prices=False)
    return cleaned.selectExpr("*", "date_format(transaction_date, 'yyyy-MM') AS month")


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_trends(line_financials(spark, data_dir))


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_metrics(line_financials(spark, data_dir))


def category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_metrics(line_financials(spark, data_dir))


def monthly_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_aov(line_financials(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products(product_metrics(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.product_classes(product_metrics(spark, data_dir))


def monthly_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_category_trends(line_financials(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_rollup(line_financials(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products_per_category(line_financials(spark, data_dir))


def status_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.status_revenue_summary(line_financials(spark, data_dir))


def customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_behavior(line_financials(spark, data_dir))


def top_10_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_customers(customer_behavior(spark, data_dir), 10)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.segment_summary(customer_behavior(spark, data_dir))


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.reference_date(dated_lines(spark, data_dir))


def active_customers_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.active_customers_summary(dated_lines(spark, data_dir))


def repeat_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repeat_customer_summary(dated_lines(spark, data_dir))


def customer_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_country_summary(clean_customers(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    lf = line_financials(spark, data_dir)
    return customers.customer_rfm_scores(customers.customer_totals(lf), customers.reference_date(lf))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    sold = dated_lines(spark, data_dir)
    return customers.cohort_retention(sold, customers.first_purchases(sold))


def cohort_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    firsts = customers.first_purchases(dated_lines(spark, data_dir))
    return customers.cohort_revenue_retention(line_financials(spark, data_dir), firsts)


def signup_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    firsts = customers.first_purchases(dated_lines(spark, data_dir))
    return customers.signup_to_first_purchase(clean_customers(spark, data_dir), firsts)


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.country_revenue(line_financials(spark, data_dir), clean_customers(spark, data_dir))


def repeat_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repeat_rate_by_segment(customer_behavior(spark, data_dir))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    sold = dated_lines(spark, data_dir)
    return customers.monthly_active_customers(sold, customers.first_purchases(sold))


def product_monthly_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.product_monthly_median_price(clean_transactions(spark, data_dir))


def median_price_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.median_price_by_product(tables.read_transactions(spark, data_dir))


def missing_status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.missing_status_rows(tables.read_transactions(spark, data_dir))


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.standardize_dates_lookup(
        tables.read_transactions(spark, data_dir).select("transaction_date"),
        tables.read_customers(spark, data_dir).select("signup_date"))


def standardize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.standardize_country_lookup(tables.read_customers(spark, data_dir))


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.return_rate_by_category(line_financials(spark, data_dir))


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's revenue has moved since its first report, five days after the month's end."""
    cleaned = cleaning.clean_transactions(tables.read_transactions(spark, data_dir), fill_prices=False)
    return revenue_changes.monthly_revenue_restatement(cleaned, clean_products(spark, data_dir))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_changes.revenue_change_drivers(line_financials(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.segment_migration(line_financials(spark, data_dir))
