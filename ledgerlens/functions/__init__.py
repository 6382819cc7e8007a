"""Column expressions shared by the operators."""

from ledgerlens.functions.missing import MISSING_TOKENS, null_missing, null_missing_text
from ledgerlens.functions.dates import DATE_PATTERNS, parse_date_text
from ledgerlens.functions.country import COUNTRY_NAMES, country_key, standardize_country
from ledgerlens.functions.arith import ratio, pct, money, money_sum, zero_sum

__all__ = [
    "MISSING_TOKENS", "null_missing", "null_missing_text",
    "DATE_PATTERNS", "parse_date_text",
    "COUNTRY_NAMES", "country_key", "standardize_country",
    "ratio", "pct", "money", "money_sum", "zero_sum",
]
