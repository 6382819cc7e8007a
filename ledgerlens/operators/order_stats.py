"""Exact order statistics without a single-task sort.

* ``group_median``: exact median per key.  Values are first counted per
  (key, value), so a hot key with millions of rows but few distinct values
  stays small; the running count then runs per key only.
* ``running_totals``: running sums in order, over tables of any size.  Tasks
  take consecutive ranges, and the sums of earlier ranges are added to theirs.
* ``values_at_ranks`` and ``group_values_at_ranks``: values at given zero-based
  ranks of whole columns or of each group, from running counts of distinct values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import sql
from ledgerlens.session import stored


def group_median(
    df: DataFrame,
    key: str | Sequence[str],
    value: str,
    out: str = "median_value",
    count_out: str | None = None,
) -> DataFrame:
    """One row per ``key`` (one column or several, all non-null): exact median of ``value``.

    Even counts take the mean of the two middle values; a key with no value
    gets null.  Repeated rows count each time.  ``count_out`` adds the number
    of non-null values.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ks = ", ".join(f"`{k}`" for k in keys)
    key_cols = [f"`{k}`" for k in keys]
    v = f"`{value}`"
    present = " AND ".join(f"`{k}` IS NOT NULL" for k in keys)
    counted = (df.where(present).groupBy(*keys, value).agg(F.expr("count(1) AS _c"))
               .selectExpr(*key_cols, v, f"CASE WHEN {v} IS NOT NULL THEN _c ELSE 0 END AS _n"))
    ranked = counted.selectExpr(
        *key_cols, v,
        f"sum(_n) OVER (PARTITION BY {ks} ORDER BY {v} ASC NULLS FIRST "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _cum",
        f"sum(_n) OVER (PARTITION BY {ks}) AS _tot")
    present_value = f"{v} IS NOT NULL AND _tot > 0"
    result = ranked.groupBy(*keys).agg(
        F.expr(f"min(CASE WHEN {present_value} AND _cum >= floor((_tot + 1) / 2) THEN {v} END) AS _lo"),
        F.expr(f"min(CASE WHEN {present_value} AND _cum >= floor(_tot / 2) + 1 THEN {v} END) AS _hi"),
        F.expr("max(_tot) AS _tot"))
    cols = [*key_cols, f"CAST((_lo + _hi) / 2 AS DOUBLE) AS `{out}`"]
    if count_out:
        cols.append(f"CAST(_tot AS BIGINT) AS `{count_out}`")
    return result.selectExpr(*cols)


def median_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    n: str,
    out: str = "median_value",
) -> DataFrame:
    """Exact median per key from (key, value, count) rows; even counts take the two middles' mean."""
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (counts.where(F.col(value).isNotNull() & (F.col(n) > 0))
              .withColumn("_cum", F.sum(n).over(running))
              .withColumn("_tot", F.sum(n).over(Window.partitionBy(*keys))))
    return (ranked.groupBy(*keys)
            .agg(F.min(F.when(F.col("_cum") >= F.floor((F.col("_tot") + 1) / 2), F.col(value))).alias("_lo"),
                 F.min(F.when(F.col("_cum") >= F.floor(F.col("_tot") / 2) + 1, F.col(value))).alias("_hi"))
            .select(*keys, ((F.col("_lo") + F.col("_hi")) / 2).cast("double").alias(out)))


def running_totals(rows: DataFrame, group: Sequence[str], order: str, amounts: Sequence[str]) -> DataFrame:
    """``rows`` with ``<amount>_upto``, summed in ``order`` up to and including the row, and ``<amount>_all``, summed over its ``group``.

    Rows are dealt to tasks by ranges of ``order``, so one large group (or, with
    no ``group``, the whole table) spreads over all of them.  Each row must have
    its own ``order`` within its group, and neither may be null.
    """
    placed = stored(rows.repartitionByRange(*group, order).withColumn("_slice", F.spark_partition_id()), "ranges")
    keys = ", ".join(["true", *map(sql.ident, group)])
    # One row per group and task.
    slices = placed.groupBy(*group, "_slice").agg(*[F.sum(a).alias(f"_{a}") for a in amounts])
    starts = slices.selectExpr(*map(sql.ident, group), "_slice", *[
        part for a in amounts for part in (
            f"sum(`_{a}`) OVER (PARTITION BY {keys} ORDER BY _slice) - `_{a}` AS `_{a}_before`",
            f"sum(`_{a}`) OVER (PARTITION BY {keys}) AS `{a}_all`")])
    inside = f"OVER (PARTITION BY {keys}, _slice ORDER BY {sql.ident(order)} ROWS UNBOUNDED PRECEDING)"
    return (placed.join(starts, [*group, "_slice"])
            .selectExpr("*", *[f"`_{a}_before` + sum(`{a}`) {inside} AS `{a}_upto`" for a in amounts])
            .select(*rows.columns, *[f"{a}_{end}" for a in amounts for end in ("upto", "all")]))


def group_values_at_ranks(df: DataFrame, group: Sequence[str], value: str, ranks: Mapping[str, str]) -> DataFrame:
    """One row per ``group`` with the values at chosen zero-based ranks (ascending, repeats counted, nulls left out).

    ``ranks`` maps each output column to SQL for its rank, in which ``n`` is the
    group's number of values.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = running_totals(counts, group, value, ["_n"]).withColumnRenamed("_n_all", "n")
    return placed.groupBy(*group).agg(*[F.expr(f"min(CASE WHEN _n_upto > {rank} THEN {sql.ident(value)} END) AS {sql.ident(out)}")
                                        for out, rank in ranks.items()])


def values_at_ranks(df: DataFrame, wanted: Mapping[str, Callable[[int], Sequence[int]]]) -> dict[str, list]:
    """Values at chosen zero-based ranks of several numeric columns.

    ``wanted`` maps a column to a function of its non-null count n returning
    the ranks needed (ascending order, repeats counted).  The result maps each
    column to the values at those ranks (None for a rank outside the data).
    Columns are compared as doubles, which is exact for integers below 2**53.
    """
    cols = list(wanted)
    pairs = ", ".join(f"named_struct('m', {i}, 'v', CAST({sql.ident(c)} AS DOUBLE))" for i, c in enumerate(cols))
    counts = df.selectExpr(f"inline(array({pairs}))").where("v IS NOT NULL").groupBy("m", "v").agg(F.count(F.lit(1)).alias("n"))
    placed = running_totals(counts, ["m"], "v", ["n"])
    sizes = dict(placed.groupBy("m").agg(F.max("n_all")).collect())
    ranks = [(c, m, r) for m, c in enumerate(cols) for r in wanted[c](sizes.get(m, 0))]
    result: dict[str, list] = {c: [] for c in cols}
    if ranks:
        found = placed.agg(*[F.expr(f"min(CASE WHEN m = {m} AND n_upto > {r} THEN v END)") for _, m, r in ranks]).first()
        for (c, _, _), value in zip(ranks, found, strict=True):
            result[c].append(value)
    return result
