"""Approximate aggregates, identity clusters, baskets, learned models and format guessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import approx, baskets, cleaning, customers, identity, lines, models, sales
from ledgerlens.plans import reports
from ledgerlens.sources import tables


def approx_median_price_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_median_price_by_product(tables.read_transactions(spark, data_dir))


def approx_distinct_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_monthly(
        lines.join_products(reports.dated_lines(spark, data_dir), reports.clean_products(spark, data_dir)))


def approx_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_value_segments(customers.customer_totals(reports.line_financials(spark, data_dir)))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.top_products_by_units(reports.dated_lines(spark, data_dir))


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_line_value_quantiles(reports.line_financials(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.identity_clusters(tables.read_customers(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str, min_orders: int = 3) -> DataFrame:
    return baskets.basket_pairs(reports.dated_lines(spark, data_dir), min_orders)


def rfm_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    lf = reports.line_financials(spark, data_dir)
    return models.rfm_kmeans(models.rfm_measures(customers.customer_totals(lf), customers.reference_date(lf)))


def churn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.churn_scores(reports.line_financials(spark, data_dir))


def churn_holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.holdout_auc(churn_classifier(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.revenue_forecast(sales.monthly_trends(reports.line_financials(spark, data_dir)))


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.impute_categories(reports.clean_products(spark, data_dir))


def category_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.category_holdout_accuracy(reports.clean_products(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.lifetime_value(reports.line_financials(spark, data_dir))


def infer_single_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both date columns read with one format each, guessed from the column's first value.

    Transactions are taken in arrival order; customers, which carry no order,
    by id.  One row per raw row: table, id, raw text, guessed pattern, day.
    """
    t = tables.read_transactions(spark, data_dir)
    c = tables.read_customers(spark, data_dir)
    tp, tdf = cleaning.infer_single_format(t, "transaction_date", ["loaded_at", "transaction_id"])
    cp, cdf = cleaning.infer_single_format(c, "signup_date", ["customer_id"])
    return tdf.select(F.lit("shop_transactions").alias("table_name"), F.col("transaction_id").alias("row_id"),
                      F.col("transaction_date").alias("raw_text"), F.lit(tp).alias("guessed_pattern"),
                      "parsed").unionByName(
        cdf.select(F.lit("shop_customers").alias("table_name"), F.col("customer_id").alias("row_id"),
                   F.col("signup_date").alias("raw_text"), F.lit(cp).alias("guessed_pattern"), "parsed"))
