"""Missing-value tokens.

CSV exports spell a missing value in many ways.  Cleaning treats a text value
as null when it equals one of these tokens exactly (no trimming, case kept).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The spellings of a missing value that the common CSV readers recognise by
# default: the empty field and these eighteen tokens.
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def null_missing(col: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return the text column with every missing-value token turned into null."""
    if isinstance(col, str):
        from ledgerlens.functions import sql
        return F.expr(sql.missing(sql.ident(col), tokens))
    return F.when(~col.isin(list(tokens)), col)


def null_missing_text(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Null the missing-value tokens in the given text columns (all by default).

    Column order and names are kept; non-text columns pass through untouched.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    wanted = text_cols if columns is None else set(columns) & text_cols
    if not wanted:
        return df
    from ledgerlens.functions import sql
    return df.selectExpr(*[f"{sql.missing(sql.ident(c), tokens)} AS {sql.ident(c)}" if c in wanted else sql.ident(c)
                           for c in df.columns])
