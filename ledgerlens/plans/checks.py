"""Profiles and data-quality checks over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import profiling, quality
from ledgerlens.plans import reports
from ledgerlens.sources import schemas, tables


def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: tables.read_table(spark, data_dir, name)
            for name in (schemas.CUSTOMERS, schemas.PRODUCTS, schemas.TRANSACTIONS)}


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_columns(_raw(spark, data_dir))


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_shape(_raw(spark, data_dir))


def duplicate_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_transaction_lines(tables.read_transactions(spark, data_dir))


def resent_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.resent_transaction_lines(tables.read_transactions(spark, data_dir))


def conflicting_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_product_rows(reports.clean_products(spark, data_dir))


def orphan_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_transaction_lines(tables.read_transactions(spark, data_dir),
                                            tables.read_products(spark, data_dir),
                                            tables.read_customers(spark, data_dir))


def invalid_date_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_date_rows(tables.read_transactions(spark, data_dir),
                                     tables.read_customers(spark, data_dir))


def shared_email_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.shared_email_accounts(tables.read_customers(spark, data_dir))


def customer_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_id_conflicts(tables.read_customers(spark, data_dir))


def late_arriving_lines(spark: SparkSession, data_dir: str, max_delay_days: int = 7) -> DataFrame:
    return quality.late_arriving_lines(reports.dated_lines(spark, data_dir), max_delay_days)


def price_imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.price_imputation_audit(tables.read_transactions(spark, data_dir))
