"""Date standardization.

Raw dates arrive in many spellings (``2023/04/05``, `` 2023 - 04 - 05``,
``04/05/2023``, ``5-Apr-2023``, ``20230405``, ``2023-04-05T14:33:00`` ...).
The rule: drop all white space, turn ``/`` into ``-``, then read the whole
text with the first pattern of an ordered list that yields a real calendar
day, and keep only the day.  Anything else is null.  Ambiguous numeric dates
are read month first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered parse patterns (Spark datetime syntax); the first that reads the
# whole text as a valid date wins.
DATE_PATTERNS: tuple[str, ...] = (
    "yyyy-M-d",
    "M-d-yyyy",
    "d-M-yyyy",
    "yyyyMMdd",
    "d-MMM-yyyy",
    "yyyy-M-d'T'H:m:s",
)


# Shape of the text each pattern can read (after normalization).  A pattern is
# only tried on text of its shape, which spares the parser a failed attempt
# (and its exception) for every other spelling; results are the same.
PATTERN_SHAPES: dict[str, str] = {
    "yyyy-M-d": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$",
    "M-d-yyyy": r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$",
    "d-M-yyyy": r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$",
    "yyyyMMdd": r"^[0-9]{8}$",
    "d-MMM-yyyy": r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$",
    "yyyy-M-d'T'H:m:s": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$",
}


def normalize_date_text(col: Column) -> Column:
    """Remove every white-space character and turn slashes into dashes."""
    return F.translate(F.regexp_replace(col.cast("string"), r"(?U)\s+", ""), "/", "-")


def parse_date_text(col: Column | str, patterns: Sequence[str] = DATE_PATTERNS) -> Column:
    """Parse date text by the ordered pattern list; null when nothing fits.

    Uses ``try_to_date`` so an unreadable value never fails the job, whatever
    the session's ANSI setting.  Passing a one-pattern list reads every value
    with that single format.
    """
    if isinstance(col, str):
        from ledgerlens.functions import sql
        return F.expr(sql.date_text(sql.ident(col), patterns))
    text = normalize_date_text(col)
    attempts = []
    for p in patterns:
        parsed = F.try_to_date(text, p)
        shape = PATTERN_SHAPES.get(p)
        attempts.append(F.when(text.rlike(shape), parsed) if shape else parsed)
    return F.coalesce(*attempts)
