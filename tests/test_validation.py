"""Raw-table validation: counts, and the rows set aside."""

from __future__ import annotations

import duckdb
import pytest

from ledgerlens.plans import duckdb_sql, jobs
from ledgerlens.sources import layers, schemas
from tests.helpers import expect, rows_of, sorted_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_equals_sql(spark, data_root, folder, out_dir):
    con = duckdb.connect()
    for t in (schemas.CUSTOMERS, schemas.PRODUCTS, schemas.TRANSACTIONS):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{folder}/{t}.parquet')")
    raw = jobs.read_raw_tables(spark, f"{data_root}/{folder}")
    report = jobs.validate_raw_tables(spark, raw, out_dir)
    assert sorted_rows(rows_of(report)) == sorted_rows(expect(con.sql(duckdb_sql.RAW_DATA_VALIDATION_SQL).fetchall()))
    assert report.count() == 13
    for name, table in raw.items():
        failing = layers.read_latest(spark, out_dir, f"failing_{name}")
        assert failing.columns == [*table.columns, "failed"] and failing.drop("failed").exceptAll(table).isEmpty()


def test_failing_rows_keep_their_text_and_columns(spark, out_dir):
    customers = [(1, "A", "a@x", "2024-01-05", "US"), (1, "A", "a@x", "2024-01-05", "US"), (2, "B", "N/A", "2024-02-30", None), (2, "C", "b@x", "5-Apr-2023", "UK")]
    products = [(7, "P", "Home", -1.0), (8, "Q", "null", 1.0), (None, "R", "Home", 0.0)]
    sold = [(1, 1, 7, "20230405", 0, 0.0, "Completed", None), (2, 9, 9, "", -1, None, "nan", None), (3, None, None, " 2023 - 04 - 05", 1, 1.0, " ", None)]
    raw = {schemas.CUSTOMERS: spark.createDataFrame(customers, schemas.RAW_CUSTOMERS), schemas.PRODUCTS: spark.createDataFrame(products, schemas.RAW_PRODUCTS),
           schemas.TRANSACTIONS: spark.createDataFrame(sold, schemas.RAW_TRANSACTIONS)}
    jobs.validate_raw_tables(spark, raw, out_dir)
    failed = {name: {tuple(r)[:-1]: set(r.failed) for r in layers.read_latest(spark, out_dir, f"failing_{name}").collect()} for name in raw}
    assert failed == {
        schemas.CUSTOMERS: {customers[2]: {"customer_id", "signup_date", "email", "country"}, customers[3]: {"customer_id"}},
        schemas.PRODUCTS: {products[0]: {"cost_price"}, products[1]: {"category"}, products[2]: {"product_id"}},
        schemas.TRANSACTIONS: {sold[1]: {"customer_id", "product_id", "transaction_date", "quantity", "price", "status"},
                               sold[2]: {"customer_id", "product_id"}}}


def test_empty_tables(spark, out_dir):
    raw = {schemas.CUSTOMERS: schemas.RAW_CUSTOMERS, schemas.PRODUCTS: schemas.RAW_PRODUCTS, schemas.TRANSACTIONS: schemas.RAW_TRANSACTIONS}
    report = jobs.validate_raw_tables(spark, {name: spark.createDataFrame([], schema) for name, schema in raw.items()}, out_dir)
    assert {tuple(r)[2:] for r in report.collect()} == {(0, 0, None)} and report.count() == 13
