"""Streaming jobs over arriving transaction lines and delivered feed files.

Each job reads a streaming DataFrame (for example a file source over a
landing folder, with ``maxFilesPerTrigger`` bounding a micro-batch) and keeps
its result in tables under ``out_root``.  Late lines are never dropped: the
jobs hold no watermark, and every state table is keyed by what the report
groups on.  ``run_available`` processes what has arrived and stops, which is
how a scheduled run (or a test) drives a job; ``start`` options let the same
job run continuously.

* daily revenue and line count per sale day: each micro-batch adds its own to
  a day table;
* distinct buying customers per day: each micro-batch adds the (day, customer)
  pairs not seen before and counts them into a day table;
* late-line alerts: a stateless filter into an exactly-once file sink;
* re-delivered lines: each micro-batch adds its lines with their copies, which
  are put together when read;
* per-customer running totals: micro-batch upserts of line, order and revenue
  totals, with the customer's seen orders kept for exact order counts;
* monthly trends with re-imputed prices: per (month, product) partial sums
  and per (product, price) counts, combined with the catalogue at read time;
* feed ingestion: each micro-batch of newly arrived files is parsed like the
  batch ingestion, each file name once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.arith import MONEY_TYPE, money, pct
from ledgerlens.operators import order_stats, quality, sales
from ledgerlens.operators.cleaning import parse_date_column
from ledgerlens.session import cut_lineage
from ledgerlens.operators.lines import join_products
from ledgerlens.sources import feed as feed_source
from ledgerlens.sources import schemas
from ledgerlens.streaming import state

LINE_FIELDS = ["transaction_id", "customer_id", "product_id", "transaction_date", "quantity",
               "price", "status"]


def read_transaction_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw transaction lines arriving as Parquet files in ``path``."""
    return (spark.readStream.schema(schemas.RAW_TRANSACTIONS)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(path))


def read_feed_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Delivered feed lines arriving as Parquet files in ``path``, each delivered file whole in one of them."""
    return (spark.readStream.schema("line_number bigint, line string, file_name string")
            .option("maxFilesPerTrigger", files_per_trigger).parquet(path))


def run_available(stream: DataFrame, checkpoint: str, handler: Callable | None = None,
                  output_mode: str = "append", sink_path: str | None = None) -> None:
    """Process everything that has arrived, then stop (resumes from ``checkpoint``)."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    query: StreamingQuery = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _sale_day(df: DataFrame) -> DataFrame:
    return parse_date_column(df.withColumn("day", F.col("transaction_date")), "day")


# Daily revenue ---------------------------------------------------------------

DAILY_REVENUE_SCHEMA = f"day date, line_count bigint, priced_revenue {MONEY_TYPE}"


def daily_revenue(stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Keep revenue and line count per sale day (stored prices only) in ``out_root``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if state.is_committed(spark, out_root, "daily_revenue", batch_id):
            return
        delta = (_sale_day(batch).where(F.col("day").isNotNull())
                 .groupBy("day")
                 .agg(F.count(F.lit(1)).alias("line_count"),
                      F.coalesce(F.sum(money(F.col("price") * F.col("quantity"))),
                                 F.lit(0).cast(MONEY_TYPE)).alias("priced_revenue")))
        old = state.read_before(spark, out_root, "daily_revenue", batch_id, DAILY_REVENUE_SCHEMA)
        state.commit(state.merge_add(old, delta, ["day"], ["line_count", "priced_revenue"]),
                     out_root, "daily_revenue", batch_id)

    run_available(stream, checkpoint, handle)


def daily_revenue_result(spark: SparkSession, out_root: str) -> DataFrame:
    t = state.read_current(spark, out_root, "daily_revenue", DAILY_REVENUE_SCHEMA)
    return t.select("day", "line_count", F.col("priced_revenue").cast("double"))


# Distinct customers per day -----------------------------------------------------

ACTIVE_DAILY_SCHEMA = "day date, active_customers bigint"
CUSTOMER_DAYS_SCHEMA = "day date, customer_id bigint"


def active_customers_daily(stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Keep the number of distinct buying customers per sale day in ``out_root``; 0 if no line of the day has one."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if state.is_committed(spark, out_root, "active_customers_daily", batch_id):
            return
        pairs = _sale_day(batch).where(F.col("day").isNotNull()).select("day", "customer_id")
        fresh = state.add_new(pairs, out_root, "customer_days", batch_id, CUSTOMER_DAYS_SCHEMA)
        delta = fresh.groupBy("day").agg(F.count("customer_id").alias("active_customers"))
        old = state.read_before(spark, out_root, "active_customers_daily", batch_id, ACTIVE_DAILY_SCHEMA)
        state.commit(state.merge_add(old, delta, ["day"], ["active_customers"]),
                     out_root, "active_customers_daily", batch_id)

    run_available(stream, checkpoint, handle)


def active_customers_daily_result(spark: SparkSession, out_root: str) -> DataFrame:
    return state.read_current(spark, out_root, "active_customers_daily", ACTIVE_DAILY_SCHEMA)


# Late-line alerts --------------------------------------------------------------

def late_line_alerts(stream: DataFrame, sink_path: str, checkpoint: str, max_delay_days: int = 7) -> None:
    """Write every line loaded more than ``max_delay_days`` after its sale day, once."""
    dated = parse_date_column(stream, "transaction_date")
    run_available(quality.late_arriving_lines(dated, max_delay_days), checkpoint, sink_path=sink_path)


def late_line_alerts_result(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.schema("transaction_id bigint, product_id bigint, transaction_date date, "
                             "loaded_at timestamp_ntz, delay_days int").parquet(sink_path)


# Re-delivered lines --------------------------------------------------------------

DEDUP_SCHEMA = (
    "transaction_id bigint, customer_id bigint, product_id bigint, transaction_date string, "
    "quantity bigint, price double, status string, loaded_at timestamp_ntz, copies bigint"
)


def dedup_lines(stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Keep one row per line (all fields but arrival time), with its first arrival and copies.

    Each micro-batch also appends the lines seen for the first time to
    ``first_arrivals`` (one folder per batch, rewritten whole if the batch is
    replayed), so every line is emitted exactly once, when it first arrives.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if state.is_committed(spark, out_root, "lines", batch_id):
            return
        groups = state.write_pending(batch.groupBy(*LINE_FIELDS).agg(F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("copies")),
                                     out_root, "lines", batch_id)
        old = state.read_added(spark, out_root, "lines", DEDUP_SCHEMA, before=batch_id).select(*LINE_FIELDS)
        fresh = groups.join(old, state.null_safe_match(groups, old, LINE_FIELDS), "left_anti")
        (fresh.select(*LINE_FIELDS, "loaded_at").write.mode("overwrite")
         .parquet(f"{out_root}/first_arrivals/batch_id={batch_id}"))
        state.commit_pending(spark, out_root, "lines", batch_id)

    run_available(stream, checkpoint, handle)


def first_arrivals_result(spark: SparkSession, out_root: str) -> DataFrame:
    """Lines emitted at their first arrival, from committed batches only."""
    batches = [int(v) for v in state.committed_versions(spark, out_root, "lines")]
    schema = "batch_id bigint, " + DEDUP_SCHEMA.replace(", copies bigint", "")
    return (spark.read.schema(schema).parquet(f"{out_root}/first_arrivals")
            .where(F.col("batch_id").isin(batches)).drop("batch_id"))


def dedup_lines_result(spark: SparkSession, out_root: str) -> DataFrame:
    lines = state.read_added(spark, out_root, "lines", DEDUP_SCHEMA)
    return lines.groupBy(*LINE_FIELDS).agg(F.min("loaded_at").alias("loaded_at"), F.sum("copies").alias("copies"))


# Per-customer running totals ---------------------------------------------------

TOTALS_SCHEMA = (f"customer_id bigint, line_count bigint, order_count bigint, "
                 f"priced_revenue {MONEY_TYPE}, last_loaded_at timestamp_ntz")
SEEN_SCHEMA = "customer_id bigint, transaction_id bigint"


def customer_totals_upsert(stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Upsert each micro-batch's customers into a running per-customer totals table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.where(F.col("customer_id").isNotNull())
        if state.is_committed(spark, out_root, "customer_totals", batch_id):
            return
        new_orders = (state.add_new(lines.select("customer_id", "transaction_id"), out_root, "customer_orders", batch_id, SEEN_SCHEMA)
                      .groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count")))
        delta = (lines.groupBy("customer_id")
                 .agg(F.count(F.lit(1)).alias("line_count"),
                      F.coalesce(F.sum(money(F.col("price") * F.col("quantity"))),
                                 F.lit(0).cast(MONEY_TYPE)).alias("priced_revenue"),
                      F.max("loaded_at").alias("last_loaded_at"))
                 .join(new_orders, "customer_id", "left")
                 .withColumn("order_count", F.coalesce("order_count", F.lit(0)).cast("bigint")))
        old = state.read_before(spark, out_root, "customer_totals", batch_id, TOTALS_SCHEMA)
        merged = state.merge_add(old, delta, ["customer_id"], ["line_count", "order_count", "priced_revenue"],
                                 maxs=["last_loaded_at"])
        state.commit(merged, out_root, "customer_totals", batch_id)

    run_available(stream, checkpoint, handle)


def customer_totals_result(spark: SparkSession, out_root: str) -> DataFrame:
    t = state.read_current(spark, out_root, "customer_totals", TOTALS_SCHEMA)
    return t.select("customer_id", "line_count", "order_count",
                    F.col("priced_revenue").cast("double"), "last_loaded_at")


# Monthly trends with re-imputed prices --------------------------------------------

PRICE_COUNTS_SCHEMA = "product_id bigint, price double, n bigint"
MONTH_PARTS_SCHEMA = (f"month string, product_id bigint, known_pq {MONEY_TYPE}, "
                      "known_q bigint, all_q bigint, missing_q bigint")


def monthly_trends_stream(stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Keep the partial sums from which monthly trends are rebuilt with current medians.

    Per (month, product): revenue and units of priced lines, units of all
    lines and units of lines without a price.  Per (product, price): how many
    lines carry that price; each batch adds its own counts.  Both add up, so late
    lines simply add to old months, and a product's median is recomputed at read time.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = _sale_day(batch)
        if not state.is_committed(spark, out_root, "price_counts", batch_id):
            # Prices count whatever the date, so none is read here.
            counts = (batch.where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
                      .groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("n")))
            state.commit(counts, out_root, "price_counts", batch_id)
        if state.is_committed(spark, out_root, "month_parts", batch_id):
            return
        q = F.col("quantity")
        priced = F.col("price").isNotNull() & q.isNotNull()
        parts = (rows.where(F.col("day").isNotNull())
                 .withColumn("month", F.date_format("day", "yyyy-MM"))
                 .groupBy("month", "product_id")
                 .agg(F.coalesce(F.sum(F.when(priced, money(F.col("price") * q))), F.lit(0).cast(MONEY_TYPE))
                      .alias("known_pq"),
                      F.coalesce(F.sum(F.when(priced, q)), F.lit(0)).alias("known_q"),
                      F.coalesce(F.sum(q), F.lit(0)).alias("all_q"),
                      F.coalesce(F.sum(F.when(F.col("price").isNull(), q)), F.lit(0)).alias("missing_q")))
        old = state.read_before(spark, out_root, "month_parts", batch_id, MONTH_PARTS_SCHEMA)
        state.commit(state.merge_add(old, parts, ["month", "product_id"],
                                     ["known_pq", "known_q", "all_q", "missing_q"]),
                     out_root, "month_parts", batch_id)

    run_available(stream, checkpoint, handle)


def monthly_trends_result(spark: SparkSession, out_root: str, clean_products: DataFrame) -> DataFrame:
    """Monthly trends from the streamed partial sums, today's medians and the catalogue."""
    counts = (state.read_added(spark, out_root, "price_counts", PRICE_COUNTS_SCHEMA)
              .groupBy("product_id", "price").agg(F.sum("n").alias("n")))
    parts = state.read_current(spark, out_root, "month_parts", MONTH_PARTS_SCHEMA)
    medians = order_stats.median_from_counts(counts, ["product_id"], "price", "n", out="median")
    with_median = parts.join(medians, "product_id", "left")
    lines = join_products(with_median, clean_products)
    c, m = F.col("cost_price"), F.col("median")
    dec = lambda x: x.cast(MONEY_TYPE)
    imputed = F.when(m.isNotNull(), dec(m) * F.col("missing_q"))
    imputed_q = F.when(m.isNotNull(), F.col("missing_q")).otherwise(F.lit(0))
    revenue = F.col("known_pq") + F.coalesce(imputed, F.lit(0))
    cost = F.when(c.isNotNull(), dec(c) * F.col("all_q"))
    profit = F.when(c.isNotNull(), revenue - dec(c) * (F.col("known_q") + imputed_q))
    monthly = (lines.groupBy("month")
               .agg(F.coalesce(F.sum(cost), F.lit(0)).cast("double").alias("total_cost"),
                    F.coalesce(F.sum(revenue), F.lit(0)).cast("double").alias("total_revenue"),
                    F.coalesce(F.sum(profit), F.lit(0)).cast("double").alias("total_profit"))
               .withColumn("profit_pct", pct("total_profit", "total_cost")))
    return sales.growth(monthly, "total_revenue", "month").select(
        "month", "total_cost", "total_revenue", "total_profit", "profit_pct", "revenue_growth_pct")


# Feed files ------------------------------------------------------------------------

FILES_SCHEMA = "file_name string"


def feed_ingest(stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Parse each micro-batch of newly delivered files; each file name is processed once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if state.is_committed(spark, out_root, "files", batch_id):
            return
        seen = state.read_before(spark, out_root, "files", batch_id, FILES_SCHEMA)
        fresh = batch.join(seen, "file_name", "left_anti")
        parsed = cut_lineage(feed_source.parse_feed(fresh))
        tag = F.lit(batch_id).cast("bigint").alias("batch_id")
        (parsed.where(F.col("reason").isNull())
         .select(tag, "file_name", "line_number", "transaction_id", "customer_id", "product_id",
                 "transaction_date", "quantity", "price", "status", "channel")
         .write.mode("overwrite").parquet(f"{out_root}/accepted/batch_id={batch_id}"))
        (parsed.where(F.col("reason").isNotNull())
         .select(tag, "file_name", "line_number", "line", "reason")
         .write.mode("overwrite").parquet(f"{out_root}/quarantine/batch_id={batch_id}"))
        names = seen.unionByName(fresh.select("file_name").distinct())
        state.commit(names, out_root, "files", batch_id)

    run_available(stream, checkpoint, handle)


def _committed_batches(spark: SparkSession, out_root: str) -> list[int]:
    return [int(v) for v in state.committed_versions(spark, out_root, "files")]


def feed_ingest_result(spark: SparkSession, out_root: str) -> DataFrame:
    batches = _committed_batches(spark, out_root)
    df = spark.read.schema("batch_id bigint, " + feed_source.INGESTED_SCHEMA).parquet(f"{out_root}/accepted")
    return df.where(F.col("batch_id").isin(batches)).drop("batch_id")


def feed_quarantine_result(spark: SparkSession, out_root: str) -> DataFrame:
    batches = _committed_batches(spark, out_root)
    df = spark.read.schema("batch_id bigint, " + feed_source.QUARANTINE_SCHEMA).parquet(f"{out_root}/quarantine")
    return df.where(F.col("batch_id").isin(batches)).drop("batch_id")
