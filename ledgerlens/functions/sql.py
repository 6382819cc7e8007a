"""Spark SQL text for the shared column rules.

Each builder returns the text of one SQL expression over a column reference,
so an operator can pass a whole rule to Spark in a single ``F.expr`` or
``selectExpr`` call.  The rules are those of the sibling modules: missing
tokens, date parsing, country names, guarded ratios and exact money sums.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from ledgerlens.functions.country import COUNTRY_NAMES
from ledgerlens.functions.dates import DATE_PATTERNS, PATTERN_SHAPES
from ledgerlens.functions.missing import MISSING_TOKENS

MONEY = "DECIMAL(38,6)"


def quote(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def missing(col: str, tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """NULL when the text equals a missing-value token, else the text."""
    return f"CASE WHEN {col} IN ({', '.join(quote(t) for t in tokens)}) THEN NULL ELSE {col} END"


def normal_date_text(col: str) -> str:
    """Date text without white space and with dashes for slashes."""
    return f"translate(regexp_replace(CAST({col} AS STRING), {quote(r'(?U)\s+')}, ''), '/', '-')"


def normal_date(t: str, patterns: Sequence[str] = DATE_PATTERNS) -> str:
    """Calendar day of normalized date text, NULL when unreadable."""
    parts = []
    for p in patterns:
        # A cast reads the commonest spelling several times faster than a pattern, but accepts a year 0.
        parsed = (f"CASE WHEN NOT startswith({t}, '0000') THEN try_cast({t} AS DATE) END" if p == "yyyy-M-d"
                  else f"try_to_date({t}, {quote(p)})")
        shape = PATTERN_SHAPES.get(p)
        parts.append(f"CASE WHEN {t} RLIKE {quote(shape)} THEN {parsed} END" if shape else parsed)
    return f"COALESCE({', '.join(parts)})"


def date_text(col: str, patterns: Sequence[str] = DATE_PATTERNS) -> str:
    """Calendar day of date text (see ``ledgerlens.functions.dates``), NULL when unreadable."""
    return normal_date(normal_date_text(col), patterns)


def strip_space(col: str) -> str:
    return f"regexp_replace({col}, {quote(r'(?U)^\s+|\s+$')}, '')"


def country(col: str, mapping: Mapping[str, str] = COUNTRY_NAMES) -> str:
    """Standard country name for a spelling; unknown spellings kept as stored."""
    pairs = ", ".join(f"{quote(k)}, {quote(v)}" for k, v in mapping.items())
    key = f"replace({strip_space(f'lower({col})')}, '.', '')"
    return f"COALESCE(try_element_at(map({pairs}), {key}), {col})"


def ratio(a: str, b: str) -> str:
    """a / b; NULL if either is NULL or both are 0; +/-Infinity when only b is 0."""
    a, b = f"CAST(({a}) AS DOUBLE)", f"CAST(({b}) AS DOUBLE)"
    return (f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN CAST(NULL AS DOUBLE) "
            f"WHEN {b} = 0 THEN CASE WHEN {a} > 0 THEN CAST('Infinity' AS DOUBLE) "
            f"WHEN {a} < 0 THEN CAST('-Infinity' AS DOUBLE) END ELSE {a} / {b} END")


def pct(a: str, b: str) -> str:
    return f"({ratio(a, b)}) * 100.0"


def money(col: str) -> str:
    return f"CAST(({col}) AS {MONEY})"


def money_sum(col: str) -> str:
    """Exact sum of a double amount (NULLs skipped, 0 when none), as DOUBLE."""
    return f"CAST(COALESCE(SUM({money(col)}), CAST(0 AS {MONEY})) AS DOUBLE)"
