"""Country name standardization.

The lookup key is the raw text lower-cased, stripped of outer white space and
with every dot removed.  Keys found in the mapping give the standard name; any
other key keeps the original value exactly as stored (untrimmed).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard country names keyed by the normalized spelling.
COUNTRY_NAMES: Mapping[str, str] = {
    "us": "United States",
    "usa": "United States",
    "united states": "United States",
    "uk": "United Kingdom",
    "united kingdom": "United Kingdom",
    "great britain": "United Kingdom",
    "ca": "Canada",
    "canada": "Canada",
    "de": "Germany",
    "germany": "Germany",
    "au": "Australia",
    "australia": "Australia",
}


def strip_outer_space(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces and tabs included."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def country_key(col: Column) -> Column:
    """The normalized lookup key: lower-case, outer space stripped, dots removed."""
    return F.replace(strip_outer_space(F.lower(col)), F.lit("."), F.lit(""))


def standardize_country(col: Column | str, mapping: Mapping[str, str] = COUNTRY_NAMES) -> Column:
    """Map a country spelling to its standard name, keeping unknown values as stored."""
    if isinstance(col, str):
        from ledgerlens.functions import sql
        return F.expr(sql.country(sql.ident(col), mapping))
    c = col
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, country_key(c)), c)
