"""Ingestion of delivered CSV transaction files.

The feed arrives as text lines: (file_name, line_number, line), line 1 of
each file being its header.  Parsing stays inside Spark expressions:

* a line is split into fields under CSV quoting with one regular expression
  (double quotes, a doubled quote inside a quoted field);
* fields bind to columns by the file's own header names, in any order;
* missing-value tokens become null;
* numbers must be an optional sign and digits (ids and quantity may end in a
  point and zeros, prices may hold one point), else the line is refused.

Every non-empty data line ends up in exactly one of two outputs: typed
transaction rows, or the quarantine with the reason (``field_count`` or
``bad_number``).  Files are independent, so the same code ingests one
micro-batch of newly arrived files in the streaming job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import sql
from ledgerlens.functions.missing import MISSING_TOKENS
from ledgerlens.session import stored

# One field after a comma: a quoted field (doubled quotes inside, optionally
# followed by stray text or running to the end of the line) or plain text.
# Possessive groups keep the matcher from recursing once per character.
FIELD_PATTERN = r',("(?:[^"]++|"")*+(?:"[^,]*|$)|[^,]*)'
_QUOTED = r'^"((?:[^"]++|"")*+)"?(.*)$'

ID_COLUMNS = ("transaction_id", "customer_id", "product_id", "quantity")
TEXT_COLUMNS = ("transaction_date", "status", "channel")
INGESTED_SCHEMA = (
    "file_name string, line_number bigint, transaction_id bigint, customer_id bigint, "
    "product_id bigint, transaction_date string, quantity bigint, price double, status string, "
    "channel string"
)
QUARANTINE_SCHEMA = "file_name string, line_number bigint, line string, reason string"

# Largest number of files whose headers are broadcast to the data lines.
MAX_BROADCAST_HEADERS = 1_000_000


def split_csv_sql(line: str) -> str:
    """SQL text: the fields of a CSV line as an array of text (quotes removed)."""
    unquote = (f"CASE WHEN startswith(f, '\"') THEN concat(replace(regexp_extract(f, {sql.quote(_QUOTED)}, 1), "
               f"'\"\"', '\"'), regexp_extract(f, {sql.quote(_QUOTED)}, 2)) ELSE f END")
    return (f"transform(regexp_extract_all(concat(',', {line}), {sql.quote(FIELD_PATTERN)}, 1), "
            f"f -> {unquote})")


# Accepted spellings of numbers: whole numbers (ids, quantity) may end in a
# point and zeros; prices may hold one point.
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0+)?$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def parse_feed(feed: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Every non-empty data line with its typed fields and a refusal reason (null when accepted)."""
    headers = (feed.where("line_number = 1")
               .selectExpr("file_name", f"{split_csv_sql('line')} AS _header"))
    data = feed.where("line_number > 1 AND line <> ''")
    if headers.count() <= MAX_BROADCAST_HEADERS:
        headers = F.broadcast(headers)
    joined = data.join(headers, "file_name", "left").selectExpr(
        "file_name", "line_number", "line", "_header",
        # Filters do not cross a generator, so the line is split once.
        f"inline(array(named_struct('_fields', {split_csv_sql('line')})))")
    width_ok = "(_header IS NOT NULL AND size(_fields) = size(_header))"
    names = list(ID_COLUMNS) + ["price"] + list(TEXT_COLUMNS)

    def field(name: str) -> str:
        pos = f"array_position(_header, {sql.quote(name)})"
        value = f"CASE WHEN {width_ok} AND {pos} > 0 THEN element_at(_fields, CAST({pos} AS INT)) END"
        return f"{sql.missing(f'({value})', tokens)} AS `_t_{name}`"

    texts = joined.selectExpr("file_name", "line_number", "line", f"{width_ok} AS _width_ok",
                              *[field(n) for n in names])
    checks = [f"(`_t_{n}` IS NULL OR `_t_{n}` RLIKE {sql.quote(WHOLE_NUMBER)})" for n in ID_COLUMNS]
    checks.append(f"(`_t_price` IS NULL OR `_t_price` RLIKE {sql.quote(DECIMAL_NUMBER)})")
    values = [f"try_cast(regexp_extract(`_t_{n}`, '^([+-]?[0-9]+)', 1) AS BIGINT)" for n in ID_COLUMNS]
    # A whole number too large for a bigint is refused like any other bad number.
    checks += [f"(`_t_{n}` IS NULL OR {v} IS NOT NULL)" for n, v in zip(ID_COLUMNS, values)]
    reason = (f"CASE WHEN NOT _width_ok THEN 'field_count' WHEN NOT ({' AND '.join(checks)}) "
              f"THEN 'bad_number' END")
    return texts.selectExpr(
        "file_name", "line_number", "line", f"{reason} AS reason",
        *[f"{v} AS {n}" for n, v in zip(ID_COLUMNS, values)],
        "try_cast(`_t_price` AS DOUBLE) AS price",
        *[f"`_t_{n}` AS {n}" for n in TEXT_COLUMNS])


RESEND_ENDING = "_resend.csv"
TYPED_FIELDS = [*ID_COLUMNS, "price", *TEXT_COLUMNS]
# The file that a re-delivery named ..._resend.csv repeats.
ORIGINAL_NAME = f"concat(left(file_name, length(file_name) - {len(RESEND_ENDING)}), '.csv')"


def repeated_lines(parsed: DataFrame, originals: DataFrame) -> DataFrame:
    """Lines of re-delivered files in ``parsed`` that equal a line of their original file in ``originals``.

    Both are rows of ``parse_feed``.  Accepted lines are equal when all typed
    fields are (nulls equal), refused lines when their texts are.  Each line is
    listed once, with the smallest line number of an equal line.
    """
    # A line is known by its fields or its text, never by both.
    known_by = [f"CASE WHEN reason IS NULL THEN {c} END AS {c}" for c in TYPED_FIELDS]
    known_by += ["CASE WHEN reason IS NOT NULL THEN line END AS line", "reason IS NULL AS accepted"]
    same = [*TYPED_FIELDS, "line", "accepted"]
    resent = (parsed.where(f"endswith(file_name, '{RESEND_ENDING}')")
              .selectExpr("file_name", "line_number", f"{ORIGINAL_NAME} AS original_file_name", *known_by))
    names = resent.selectExpr("original_file_name AS file_name").distinct()
    first = (originals.join(names, "file_name", "left_semi").selectExpr("file_name AS original_file_name", "line_number", *known_by)
             .groupBy("original_file_name", *same).agg(F.min("line_number").alias("original_line_number")))
    match = " AND ".join(["r.original_file_name = o.original_file_name", *(f"r.{c} <=> o.{c}" for c in same)])
    return resent.alias("r").join(first.alias("o"), F.expr(match)).selectExpr(
        "r.file_name", "r.line_number", "r.original_file_name", "o.original_line_number", "r.accepted")


def feed_resend_duplicates(feed: DataFrame) -> DataFrame:
    """Lines of re-delivered files that repeat a line of the original file; other files aren't parsed."""
    names = feed.select("file_name").distinct()
    resent = names.where(f"endswith(file_name, '{RESEND_ENDING}')").selectExpr(f"explode(array(file_name, {ORIGINAL_NAME})) AS file_name").distinct()
    parsed = stored(parse_feed(feed.join(resent, "file_name", "left_semi")), "resent-lines")
    return repeated_lines(parsed, parsed)


def ingest_feed(feed: DataFrame) -> DataFrame:
    """Accepted lines as typed transaction rows, bound by each file's header."""
    parsed = parse_feed(feed)
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_number", "transaction_id", "customer_id", "product_id",
        "transaction_date", "quantity", "price", "status", "channel")


def quarantine_feed(feed: DataFrame) -> DataFrame:
    """Refused lines exactly as delivered, with the reason."""
    parsed = parse_feed(feed)
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_number", "line", "reason")


def feed_file_summary(feed: DataFrame) -> DataFrame:
    """Per delivered file: data lines, accepted lines, refused lines by reason, and empty lines.

    Files delivered again under a ``_resend`` name are listed separately, so a
    re-delivery is visible next to the file it repeats.
    """
    parsed = parse_feed(feed)
    per_file = parsed.groupBy("file_name").agg(
        F.expr("count(1) AS data_lines"),
        F.expr("count_if(reason IS NULL) AS accepted_lines"),
        F.expr("count_if(reason = 'field_count') AS field_count_lines"),
        F.expr("count_if(reason = 'bad_number') AS bad_number_lines"))
    empty = (feed.where("line_number > 1 AND line = ''").groupBy("file_name")
             .agg(F.expr("count(1) AS empty_lines")))
    files = feed.select("file_name").distinct()
    return (files.join(per_file, "file_name", "left").join(empty, "file_name", "left")
            .selectExpr("file_name",
                        "CAST(COALESCE(data_lines, 0) AS BIGINT) AS data_lines",
                        "CAST(COALESCE(accepted_lines, 0) AS BIGINT) AS accepted_lines",
                        "CAST(COALESCE(field_count_lines, 0) AS BIGINT) AS field_count_lines",
                        "CAST(COALESCE(bad_number_lines, 0) AS BIGINT) AS bad_number_lines",
                        "CAST(COALESCE(empty_lines, 0) AS BIGINT) AS empty_lines",
                        "file_name LIKE '%\\\\_resend.csv' AS is_resend"))
