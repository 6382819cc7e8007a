"""Command line: clean the raw tables, then write the ten reports.

    python -m ledgerlens --raw-dir data_raw --clean-dir data_clean --reports-dir reports \\
        [--start-date 2024-01-01] [--end-date 2024-12-31] [--raw-format csv|parquet] \\
        [--output-format parquet|csv] [--export-dir export]

Prints one line per written output with its row count.  Exits with status 1
when a step fails; outputs committed before the failure stay readable.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerlens.plans import jobs


def parse_args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="ledgerlens", description="Clean raw e-commerce tables and write reports")
    parser.add_argument("--raw-dir", default="data_raw", help="folder with the raw tables or CSV exports")
    parser.add_argument("--clean-dir", default="data_clean", help="folder for the clean tables")
    parser.add_argument("--reports-dir", default="reports", help="folder for the report tables")
    parser.add_argument("--start-date", help="first day to keep (YYYY-MM-DD), inclusive")
    parser.add_argument("--end-date", help="last day to keep (YYYY-MM-DD), inclusive")
    parser.add_argument("--raw-format", choices=["parquet", "csv"], default="csv",
                        help="csv: customers.csv, products.csv, transactions.csv; parquet: shop_* tables")
    parser.add_argument("--output-format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--export-dir", help="also publish clean tables and reports as CSV folders here")
    return parser.parse_args(argv)


def main(argv=None) -> int:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("ledgerlens").getOrCreate()
    try:
        written = jobs.end_to_end_job(spark, args.raw_dir, args.clean_dir, args.reports_dir,
                                      args.start_date, args.end_date, args.output_format, args.raw_format)
        for row in written.collect():
            print(f"{row.output_name}\t{row.row_count}")
        if args.export_dir:
            jobs.export_reports_csv(spark, args.clean_dir, args.reports_dir, args.export_dir,
                                    jobs.CSV_CLEAN_SCHEMAS if args.raw_format == "csv" else None)
    except Exception as err:
        print(f"failed: {err}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
