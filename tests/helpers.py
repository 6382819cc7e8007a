"""Comparison helpers for test results."""

from __future__ import annotations

import datetime as dt
import math


def norm(value, places: int = 4):
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value if math.isinf(value) else round(value, places)
    if isinstance(value, int) and not isinstance(value, bool):
        return float(value)
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return value


def rows_of(df, cols=None, places: int = 4) -> list[tuple]:
    cols = cols or df.columns
    return [tuple(norm(v, places) for v in r) for r in df.select(*cols).collect()]


def sorted_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def expect(rows, places: int = 4) -> list[tuple]:
    return [tuple(norm(v, places) for v in r) for r in rows]
