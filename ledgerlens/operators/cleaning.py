"""Cleaning operators for the raw customer, product and transaction tables.

Each step is a lazy DataFrame transformation:

* missing-value tokens become null in every text column;
* date text is standardized to a calendar day (null when unreadable);
* optional inclusive date bounds drop rows outside the range or undated;
* country spellings map to standard names;
* a missing price takes its product's exact median price, computed over the
  rows left after the bounds;
* missing status and email are flagged and filled;
* repeated catalogue rows are kept once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import sql
from ledgerlens.functions.country import standardize_country
from ledgerlens.functions.dates import DATE_PATTERNS, parse_date_text
from ledgerlens.functions.missing import MISSING_TOKENS, null_missing, null_missing_text
from ledgerlens.operators.order_stats import group_median
from ledgerlens.session import cut_lineage

DateBound = str | dt.date | None

PRODUCT_KEY = ["product_id", "product_name", "category", "cost_price"]


def _bound(value: DateBound) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)))


def filter_date_range(df: DataFrame, col: str, start: DateBound = None, end: DateBound = None) -> DataFrame:
    """Keep rows whose ``col`` lies in the inclusive range; any bound drops null dates."""
    if start is not None:
        df = df.where(F.col(col) >= _bound(start))
    if end is not None:
        df = df.where(F.col(col) <= _bound(end))
    return df


def flag_and_fill(df: DataFrame, col: str, flag: str, fill) -> DataFrame:
    """Add ``flag`` = ``col`` is null, then replace nulls in ``col`` with ``fill``."""
    c = sql.ident(col)
    filled = f"COALESCE({c}, {sql.quote(fill) if isinstance(fill, str) else fill})"
    return df.selectExpr(*[f"{filled} AS {c}" if x == col else sql.ident(x) for x in df.columns],
                         f"{c} IS NULL AS {sql.ident(flag)}")


# Largest per-group median table joined to the lines by broadcast.
MAX_BROADCAST_GROUPS = 2_000_000


def impute_group_median(df: DataFrame, value: str = "price", by: str = "product_id",
                        max_broadcast: int = MAX_BROADCAST_GROUPS) -> DataFrame:
    """Fill a null ``value`` with the exact median of its ``by`` group's non-null values.

    The per-group medians are materialized once and counted.  A table of
    catalogue size is broadcast, so the lines are read once more and never
    shuffled.  Beyond ``max_broadcast`` groups only the rows that need a fill
    go through a shuffled join; the rest pass by unchanged.  A row with a
    null key, or whose group has no value, stays null.
    """
    medians = cut_lineage(group_median(df, by, value, out="_median"))
    v = sql.ident(value)
    filled = [f"COALESCE({v}, _median) AS {v}" if x == value else sql.ident(x) for x in df.columns]
    if medians.count() <= max_broadcast:
        return df.join(F.broadcast(medians), on=by, how="left").selectExpr(*filled)
    known = df.where(f"{v} IS NOT NULL")
    missing = df.where(f"{v} IS NULL").join(medians, on=by, how="left").selectExpr(*filled)
    return known.unionByName(missing)


def parse_date_column(df: DataFrame, col: str) -> DataFrame:
    """Replace date text in ``col`` by its calendar day.

    Filters on the day, or on what is derived from it, do not cross a
    generator, so each text is read once and not again for every mention.
    """
    c = sql.ident(col)
    text = df.selectExpr("*", f"{sql.normal_date_text(sql.missing(c))} AS _date_text")
    day = f"inline(array(named_struct('_day', {sql.normal_date('_date_text')})))"
    read = text.selectExpr(*[sql.ident(x) for x in df.columns if x != col], day)
    return read.selectExpr(*[f"_day AS {c}" if x == col else sql.ident(x) for x in df.columns])


def clean_transactions(transactions: DataFrame, start: DateBound = None, end: DateBound = None,
                       fill_prices: bool = True) -> DataFrame:
    """Clean transaction lines (one output row per input row in range; repeats kept).

    Without ``fill_prices`` missing prices stay null, which spares reports that
    read no price the pass over all lines for the medians.
    """
    t = null_missing_text(transactions, [c for c in transactions.columns if c != "transaction_date"])
    bounded = start is not None or end is not None
    # Without bounds all rows count for the medians, which then needn't read any date.
    if fill_prices and not bounded:
        t = impute_group_median(t, "price", "product_id")
    t = parse_date_column(t, "transaction_date")
    t = filter_date_range(t, "transaction_date", start, end)
    if fill_prices and bounded:
        t = impute_group_median(t, "price", "product_id")
    return flag_and_fill(t, "status", "status_missing", "Unknown")


def clean_customers(customers: DataFrame, start: DateBound = None, end: DateBound = None) -> DataFrame:
    """Clean customers: tokens, signup dates, optional signup bounds, country, email flag."""
    c = null_missing_text(customers, [x for x in customers.columns if x != "signup_date"])
    c = parse_date_column(c, "signup_date")
    c = filter_date_range(c, "signup_date", start, end)
    c = c.withColumn("country", standardize_country("country"))
    return flag_and_fill(c, "email", "email_missing", "unknown")


def clean_products(products: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Null tokens, then keep one row per distinct (id, name, category, cost); nulls equal."""
    p = null_missing_text(products)
    return p.dropDuplicates(subset or PRODUCT_KEY)


def missing_status_rows(transactions: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Raw lines whose status is null or a missing token, all columns as stored."""
    return transactions.where(F.col("status").isNull() | F.col("status").isin(list(tokens)))


def standardize_dates_lookup(*texts: DataFrame) -> DataFrame:
    """Every distinct non-null raw date text of the given one-column tables, with its parsed day."""
    union = None
    for t in texts:
        one = t.select(F.col(t.columns[0]).alias("raw_text"))
        union = one if union is None else union.unionByName(one)
    distinct = union.where(F.col("raw_text").isNotNull()).distinct()
    return distinct.select("raw_text", parse_date_text(null_missing(F.col("raw_text"))).alias("parsed"))


def standardize_country_lookup(customers: DataFrame) -> DataFrame:
    """Every distinct non-null raw country text, with its standardized name."""
    raw = customers.select(F.col("country").alias("raw_country")).where(F.col("raw_country").isNotNull()).distinct()
    return raw.select("raw_country", standardize_country(null_missing(F.col("raw_country"))).alias("country"))


def median_price_by_product(transactions: DataFrame) -> DataFrame:
    """Exact median price and number of priced rows per non-null product id."""
    return group_median(transactions, "product_id", "price", out="median_price", count_out="price_count")


def product_monthly_median_price(clean_transactions_df: DataFrame) -> DataFrame:
    """Exact median selling price per (product, month) over dated, priced clean lines."""
    rows = (clean_transactions_df
            .where(F.col("transaction_date").isNotNull() & F.col("price").isNotNull())
            .withColumn("month", F.date_format("transaction_date", "yyyy-MM")))
    return group_median(rows, ["product_id", "month"], "price", out="median_price", count_out="line_count")


def infer_single_format(df: DataFrame, col: str, order_by: list[str],
                        patterns=DATE_PATTERNS) -> tuple[str | None, DataFrame]:
    """Parse ``col`` with one format guessed from its first value, as some CSV readers do.

    The first non-missing value in ``order_by`` order picks the first pattern
    of the list that reads it; every value is then read with that pattern
    alone, so values written another way become null.  Returns the pattern
    (None when nothing reads) and the frame with ``parsed`` added.
    """
    text = null_missing(F.col(col))
    first = (df.where(text.isNotNull())
             .agg(F.min_by(text, F.struct(*[F.col(c) for c in order_by])).alias("v")))
    which = first.select(F.coalesce(*[
        F.when(parse_date_text(F.col("v"), [p]).isNotNull(), F.lit(i)) for i, p in enumerate(patterns)
    ]).alias("i")).first()["i"]
    if which is None:
        return None, df.withColumn("parsed", F.lit(None).cast("date"))
    pattern = patterns[which]
    return pattern, df.withColumn("parsed", parse_date_text(text, [pattern]))
