"""The command line runs the full job on CSV exports."""

from __future__ import annotations

import csv
import os

from ledgerlens.__main__ import main
from ledgerlens.sources import layers
from tests import golden
from tests.helpers import expect, rows_of


def _write_csv(path, header, rows):
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def test_cli_on_csv_exports(spark, out_dir):
    raw = os.path.join(out_dir, "raw")
    os.makedirs(raw)
    _write_csv(f"{raw}/customers.csv", ["customer_id", "name", "email", "signup_date", "country"], golden.CUSTOMERS)
    _write_csv(f"{raw}/products.csv", ["product_id", "product_name", "category", "cost_price"], golden.PRODUCTS)
    # Columns in another order than usual: they bind by header name.
    tx_header = ["status", "transaction_id", "customer_id", "product_id", "transaction_date", "quantity", "price"]
    _write_csv(f"{raw}/transactions.csv", tx_header,
               [(r[6], r[0], r[1], r[2], r[3], r[4], r[5]) for r in golden.TRANSACTIONS])
    code = main(["--raw-dir", raw, "--clean-dir", f"{out_dir}/clean", "--reports-dir", f"{out_dir}/reports",
                 "--raw-format", "csv", "--export-dir", f"{out_dir}/export"])
    assert code == 0
    trends = layers.read_latest(spark, f"{out_dir}/reports", "monthly_trends").orderBy("month")
    assert rows_of(trends) == expect(golden.MONTHLY_TRENDS)
    assert os.path.isdir(f"{out_dir}/export/monthly_trends")
