"""Whole jobs: cleaning, analysis and the full run.

* ``clean_job``: profile the raw tables, then write the clean customers,
  products and transactions tables (optionally bounded by date).
* ``analysis_job``: read the clean layer back with its declared types and
  write the ten reports.
* ``end_to_end_job``: both, with one date range; reports are only written
  after the cleaning part has committed all three tables.
* ``refresh_sales``: load delivered files into the sales history, then both.
* ``export_reports_csv``: publish the latest clean tables and reports as
  headered CSV folders.

Every output is a versioned table (see ``ledgerlens.sources.layers``): a
rerun after a stop commits fresh versions and never leaves a partial table.
Each job returns one row per written output with the number of rows written.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, customers, identity, lines, mart, profiling, sales, validation
from ledgerlens.session import cut_lineage, scratch_path, stored
from ledgerlens.sources import history, layers, schemas, tables

CLEAN_TABLES = ("clean_customers", "clean_products", "clean_transactions")
REPORTS = ("monthly_trends", "product_metrics", "category_metrics", "monthly_aov",
           "customer_behavior", "top_10_customers", "segment_summary",
           "active_customers_summary", "repeat_customer_summary", "customer_country_summary")
# What the reports read of a sale line.
REPORT_COLUMNS = ["transaction_id", "customer_id", "product_id", "transaction_date", "quantity", "category", "month",
                  "cost_amount", "selling_amount", "profit"]
# Clean tables made from CSV exports keep text ids.
CSV_CLEAN_SCHEMAS = {
    "clean_customers": schemas.CLEAN_CUSTOMERS.replace("customer_id bigint", "customer_id string"),
    "clean_products": schemas.CLEAN_PRODUCTS.replace("product_id bigint", "product_id string"),
    "clean_transactions": (schemas.CLEAN_TRANSACTIONS.replace("transaction_id bigint", "transaction_id string")
                           .replace("customer_id bigint", "customer_id string")
                           .replace("product_id bigint", "product_id string")
                           .replace(", loaded_at timestamp_ntz", "")),
}
CLEAN_SCHEMAS = {
    "clean_customers": schemas.CLEAN_CUSTOMERS,
    "clean_products": schemas.CLEAN_PRODUCTS,
    "clean_transactions": schemas.CLEAN_TRANSACTIONS,
}


def _written(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "output_name string, row_count bigint")


def _write_all(spark: SparkSession, outputs: dict[str, DataFrame], root: str, fmt: str) -> list[tuple[str, int]]:
    """Write all outputs as one committed version; count the rows of what was written."""
    version = layers.write_together(outputs, root, fmt)
    counts = []
    for name in outputs:
        path = layers.version_path(root, name, version)
        reader = spark.read.options(**layers.CSV_OPTIONS) if fmt == "csv" else spark.read
        counts.append((name, reader.format(fmt).load(path).count()))
    return counts


def read_raw_tables(spark: SparkSession, raw_dir: str, raw_format: str = "parquet") -> dict[str, DataFrame]:
    """Raw tables keyed by their table names, from Parquet tables or from the three CSV exports."""
    if raw_format == "csv":
        csv = tables.read_raw_csv(spark, raw_dir)
        return {schemas.CUSTOMERS: csv["customers"], schemas.PRODUCTS: csv["products"],
                schemas.TRANSACTIONS: csv["transactions"]}
    return {name: tables.read_table(spark, raw_dir, name)
            for name in (schemas.CUSTOMERS, schemas.PRODUCTS, schemas.TRANSACTIONS)}


def clean_job(spark: SparkSession, raw_dir: str, clean_root: str, start=None, end=None,
              fmt: str = "parquet", profile_root: str | None = None, raw_format: str = "parquet") -> DataFrame:
    """Profile the raw tables, then write the three clean tables; return rows written per table."""
    return clean_tables(spark, read_raw_tables(spark, raw_dir, raw_format), clean_root, start, end, fmt, profile_root)


def clean_tables(spark: SparkSession, raw: dict[str, DataFrame], clean_root: str, start=None, end=None,
                 fmt: str = "parquet", profile_root: str | None = None) -> DataFrame:
    """``clean_job`` for raw tables given by name."""
    profile_root = profile_root or f"{clean_root.rstrip('/')}/_profiles"
    layers.write_version(profiling.profile_columns(raw), profile_root, "profile_columns")
    layers.write_version(profiling.profile_shape(raw), profile_root, "profile_shape")
    outputs = {
        "clean_customers": cleaning.clean_customers(raw[schemas.CUSTOMERS], start, end),
        "clean_products": cleaning.clean_products(raw[schemas.PRODUCTS]),
        "clean_transactions": cleaning.clean_transactions(raw[schemas.TRANSACTIONS], start, end),
    }
    return _written(spark, _write_all(spark, outputs, clean_root, fmt))


def read_clean_layer(spark: SparkSession, clean_root: str, schemas_by_name=None) -> dict[str, DataFrame]:
    """The newest committed clean tables, with their declared types (CSV is read strictly)."""
    declared = schemas_by_name or CLEAN_SCHEMAS
    return {name: layers.read_latest(spark, clean_root, name, declared[name]) for name in CLEAN_TABLES}


# Row order of each written report: descending by revenue or count where that
# is the point of the report, else by its key or period list; ties by key.
REPORT_ORDER = {
    "monthly_trends": ["month"],
    "product_metrics": ["product_id"],
    "category_metrics": ["category"],
    "monthly_aov": ["month"],
    "customer_behavior": ["total_revenue DESC", "customer_id"],
    "top_10_customers": ["position"],
    "segment_summary": ["array_position(array('Low', 'Medium', 'High'), value_segment)"],
    "active_customers_summary": ["period_months DESC"],
    "repeat_customer_summary": ["period_months DESC"],
    "customer_country_summary": ["customer_count DESC", "country"],
}


def ordered_report(name: str, df: DataFrame) -> DataFrame:
    """Sort a report for writing (a range-partitioned sort, so part files follow the order)."""
    keys = REPORT_ORDER.get(name)
    if not keys:
        return df
    return df.orderBy(*[F.expr(k[:-5]).desc() if k.endswith(" DESC") else F.expr(k).asc() for k in keys])


def build_reports(clean: dict[str, DataFrame], start=None, end=None) -> dict[str, DataFrame]:
    """The ten reports from clean tables; sale lines are bounded again by the date range."""
    lf = lines.line_financials(clean["clean_transactions"], clean["clean_products"])
    lf = stored(cleaning.filter_date_range(lf, "transaction_date", start, end).select(*REPORT_COLUMNS), "sale-lines")
    behavior = cut_lineage(customers.customer_behavior(lf))
    sums = cut_lineage(sales.partial_sums(lf, "month", "product_id", "category"))
    windows = stored(customers.customer_windows(lf), "customer-windows")
    return {
        "monthly_trends": sales.monthly_trends(sums),
        "product_metrics": sales.product_metrics(sums),
        "category_metrics": sales.category_metrics(sums),
        "monthly_aov": sales.monthly_aov(lf),
        "customer_behavior": behavior,
        "top_10_customers": customers.top_customers(behavior, 10),
        "segment_summary": customers.segment_summary(behavior),
        "active_customers_summary": customers.active_customers_summary(lf, windows=windows),
        "repeat_customer_summary": customers.repeat_customer_summary(lf, windows=windows),
        "customer_country_summary": customers.customer_country_summary(clean["clean_customers"]),
    }


def analysis_job(spark: SparkSession, clean_root: str, reports_root: str, start=None, end=None,
                 fmt: str = "parquet", schemas_by_name=None) -> DataFrame:
    """Read the clean layer and write the ten reports; return rows written per report."""
    reports = build_reports(read_clean_layer(spark, clean_root, schemas_by_name), start, end)
    ordered = {name: ordered_report(name, df) for name, df in reports.items()}
    return _written(spark, _write_all(spark, ordered, reports_root, fmt))


def end_to_end_job(spark: SparkSession, raw_dir: str, clean_root: str, reports_root: str,
                   start=None, end=None, fmt: str = "parquet", raw_format: str = "parquet") -> DataFrame:
    """Clean, then analyse what was written; thirteen outputs with their row counts."""
    cleaned = clean_job(spark, raw_dir, clean_root, start, end, fmt, raw_format=raw_format).collect()
    declared = CSV_CLEAN_SCHEMAS if raw_format == "csv" else None
    analysed = analysis_job(spark, clean_root, reports_root, start, end, fmt, declared).collect()
    return _written(spark, [(r.output_name, r.row_count) for r in cleaned + analysed])


def refresh_sales(spark: SparkSession, raw: dict[str, DataFrame], feed: DataFrame, history_root: str,
                  clean_root: str, reports_root: str) -> DataFrame:
    """Load delivered files into the sales history and rebuild the clean tables and reports from it.

    ``raw`` holds the raw tables by name; its transactions are where the history
    starts, and stay as they are.  Each file is loaded once, whatever run brings
    it, and lines that a re-delivery repeats are left out.  The tables are
    replaced as a whole, so a run that stops midway can simply be started again.
    Returns rows written per table.
    """
    history.load_files(feed, history_root)
    return rebuild_sales(spark, raw, history_root, clean_root, reports_root)


def withdraw_deliveries(spark: SparkSession, raw: dict[str, DataFrame], names: DataFrame, history_root: str,
                        clean_root: str, reports_root: str) -> DataFrame:
    """Take wrongly delivered files back out of the sales history and rebuild as if they had never come.

    ``names`` lists them as file_name.  Lines that were left out because they
    repeat a withdrawn file count from now on.  Returns rows written per table.
    """
    history.withdraw_files(names, history_root)
    return rebuild_sales(spark, raw, history_root, clean_root, reports_root)


def rebuild_sales(spark: SparkSession, raw: dict[str, DataFrame], history_root: str, clean_root: str, reports_root: str) -> DataFrame:
    """Write the clean tables and reports over the sales history as it is now."""
    sold = history.sales_history(raw[schemas.TRANSACTIONS], history_root)
    cleaned = clean_tables(spark, {**raw, schemas.TRANSACTIONS: sold}, clean_root).collect()
    return _written(spark, [tuple(r) for r in cleaned + analysis_job(spark, clean_root, reports_root).collect()])


def export_reports_csv(spark: SparkSession, clean_root: str, reports_root: str, export_root: str,
                       schemas_by_name=None) -> DataFrame:
    """Publish the newest clean tables and reports as headered CSV folders.

    Values are written exactly (no trimming, quotes doubled); each folder is a
    committed version, so a consumer never sees a half-written export.
    """
    counts = []
    declared = schemas_by_name or CLEAN_SCHEMAS
    for name in CLEAN_TABLES:
        df = layers.read_latest(spark, clean_root, name, declared[name])
        layers.write_version(df, export_root, name, "csv")
        counts.append((name, df.count()))
    for name in REPORTS:
        df = layers.read_latest(spark, reports_root, name)
        layers.write_version(df, export_root, name, "csv")
        counts.append((name, df.count()))
    return _written(spark, counts)


def import_raw_csv(spark: SparkSession, csv_dir: str, root: str, types: Mapping[str, str] = schemas.TYPED_CSV) -> DataFrame:
    """Read the three raw CSV exports into typed raw tables; return control totals of what was written.

    ``types`` declares the columns of each table.  Columns are found by name; a
    missing one, or a value that doesn't read as its type, fails the job before
    any table is replaced.
    """
    raw = tables.read_raw_csv(spark, csv_dir, dict(types))
    version = layers.write_together(raw, root)
    totals = [profiling.control_totals_of(name, spark.read.parquet(layers.version_path(root, name, version))) for name in raw]
    return reduce(DataFrame.unionByName, totals)


def validate_raw_tables(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Check every row of the raw tables; write the failing ones and a report, and return the report.

    Each table's failing rows go to ``failing_<table>`` as they are, with the
    columns whose rule they break.  The raw tables stay as they are.
    """
    customers_, products, sold = (raw[name] for name in (schemas.CUSTOMERS, schemas.PRODUCTS, schemas.TRANSACTIONS))
    checked = {schemas.CUSTOMERS: validation.check_customers(customers_), schemas.PRODUCTS: validation.check_products(products),
               schemas.TRANSACTIONS: validation.check_transactions(sold, customers_, products)}
    version = layers.write_together({f"failing_{name}": validation.failing_rows(rows, rules, raw[name].columns)
                                     for name, (rows, rules) in checked.items()}, root)
    parts = [validation.failure_counts(name, raw[name].count(), spark.read.parquet(layers.version_path(root, f"failing_{name}", version)), list(rules))
             for name, (_, rules) in checked.items()]
    layers.write_version(reduce(DataFrame.unionByName, parts), root, "validation_report")
    return layers.read_latest(spark, root, "validation_report")


def build_customer_master(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Write one master row per person and the crosswalk from account id to person; return the master table."""
    sold = lines.line_financials(cleaning.clean_transactions(raw[schemas.TRANSACTIONS]), cleaning.clean_products(raw[schemas.PRODUCTS]))
    crosswalk = cut_lineage(identity.identity_clusters(raw[schemas.CUSTOMERS]))
    master = identity.customer_master(cleaning.clean_customers(raw[schemas.CUSTOMERS]), crosswalk, sold)
    layers.write_together({"customer_master": master, "customer_crosswalk": crosswalk}, root)
    return layers.read_latest(spark, root, "customer_master")


def build_sales_mart(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Write sales as a fact table with a product and a customer dimension; return the facts with both joined.

    All three are replaced together.
    """
    clean = cleaning.clean_transactions(raw[schemas.TRANSACTIONS])
    products, buyers = cleaning.clean_products(raw[schemas.PRODUCTS]), cleaning.clean_customers(raw[schemas.CUSTOMERS])
    layers.write_together({
        "sales_facts": mart.sales_facts(clean),
        "product_dimension": mart.dimension(raw[schemas.TRANSACTIONS], products, "product_id", mart.PRODUCT_DETAILS),
        "customer_dimension": mart.dimension(raw[schemas.TRANSACTIONS], buyers, "customer_id", mart.CUSTOMER_DETAILS)}, root)
    facts, products, buyers = (layers.read_latest(spark, root, name) for name in ("sales_facts", "product_dimension", "customer_dimension"))
    return mart.with_dimensions(facts, {"product_id": products, "customer_id": buyers})


def check_reports(spark: SparkSession, raw_dir: str, clean_root: str, reports_root: str) -> DataFrame:
    """Run cleaning and analysis, read the reports back and write how they add up to the sale lines."""
    end_to_end_job(spark, raw_dir, clean_root, reports_root)
    clean = read_clean_layer(spark, clean_root)
    sold = lines.line_financials(clean["clean_transactions"], clean["clean_products"])
    written = {name: layers.read_latest(spark, reports_root, name) for name in mart.REPORT_KEYS}
    layers.write_version(mart.reconcile_reports(written, clean["clean_transactions"], sold), reports_root, "report_reconciliation")
    return layers.read_latest(spark, reports_root, "report_reconciliation")


# Ready-made runs over a folder of raw tables, writing under the checkpoint folder.

def run_clean_job(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return clean_job(spark, data_dir, scratch_path(spark, "clean"), start, end)


def run_clean_job_date_range(spark: SparkSession, data_dir: str,
                             start="2023-01-01", end="2023-12-31") -> DataFrame:
    return run_clean_job(spark, data_dir, start, end)


def run_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean_root = scratch_path(spark, "clean")
    clean_job(spark, data_dir, clean_root)
    return analysis_job(spark, clean_root, scratch_path(spark, "reports"))


def run_end_to_end_job(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return end_to_end_job(spark, data_dir, scratch_path(spark, "clean"), scratch_path(spark, "reports"),
                          start, end)


def run_end_to_end_job_date_range(spark: SparkSession, data_dir: str,
                                  start="2023-01-01", end="2023-12-31") -> DataFrame:
    return run_end_to_end_job(spark, data_dir, start, end)


def run_export_reports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    clean_root, reports_root = scratch_path(spark, "clean"), scratch_path(spark, "reports")
    end_to_end_job(spark, data_dir, clean_root, reports_root)
    return export_reports_csv(spark, clean_root, reports_root, scratch_path(spark, "export"))


def run_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files, rebuild everything, and return the monthly trends that were written."""
    reports_root = scratch_path(spark, "reports")
    refresh_sales(spark, read_raw_tables(spark, data_dir), tables.read_table(spark, data_dir, schemas.FEED),
                  scratch_path(spark, "history"), scratch_path(spark, "clean"), reports_root)
    return layers.read_latest(spark, reports_root, "monthly_trends")


def run_raw_data_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_raw_tables(spark, read_raw_tables(spark, data_dir), scratch_path(spark, "validation"))


def run_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_customer_master(spark, read_raw_tables(spark, data_dir), scratch_path(spark, "customers"))


def run_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_sales_mart(spark, read_raw_tables(spark, data_dir), scratch_path(spark, "mart"))


def run_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_reports(spark, data_dir, scratch_path(spark, "clean"), scratch_path(spark, "reports"))
