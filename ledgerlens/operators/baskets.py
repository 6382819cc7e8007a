"""Products bought together in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import stored, tasks_for

# Largest number of an order's products paired inside one join block.
CHUNK = 64


def basket_pairs(clean_transactions: DataFrame, min_orders: int = 3, chunk: int = CHUNK) -> DataFrame:
    """Unordered product pairs (a < b) found together in at least ``min_orders`` orders.

    A pair can only reach ``min_orders`` if each of its products does, so
    orders are first reduced to their distinct products with enough orders of
    their own.  An order with many such products is cut into chunks of at
    most ``chunk`` products, and each pair of chunks is joined as its own
    block, so one very large order spreads over many tasks instead of
    building all its pairs in one.  Repeated lines count once per order.
    The number of tasks follows the number of pairs.
    """
    items = (clean_transactions.where("transaction_id IS NOT NULL AND product_id IS NOT NULL")
             .select("transaction_id", "product_id").distinct())
    frequent = (items.groupBy("product_id").agg(F.expr("count(1) AS _orders"))
                .where(f"_orders >= {int(min_orders)}").select("product_id"))
    kept = stored(items.join(frequent, "product_id", "left_semi"), "basket-items")
    sizes = kept.groupBy("transaction_id").agg(F.expr(f"CAST(ceil(count(1) / {int(chunk)}) AS INT) AS _chunks"), F.count(F.lit(1)).alias("_items"))
    expected = sizes.agg(F.expr("CAST(coalesce(sum(CAST(_items AS DECIMAL(38,0)) * (_items + 1)), 0) / 2 AS BIGINT)")).first()[0]
    tasks = tasks_for(kept.sparkSession, expected)
    placed = kept.join(sizes.drop("_items"), "transaction_id").selectExpr(
        "transaction_id", "product_id", "_chunks", "pmod(hash(product_id), _chunks) AS _chunk")
    left = placed.selectExpr("transaction_id", "product_id AS a", "_chunk AS ci",
                             "explode(sequence(_chunk, _chunks - 1)) AS cj")
    right = placed.selectExpr("transaction_id", "product_id AS b", "_chunk AS cj",
                              "explode(sequence(0, _chunk)) AS ci")
    block = ["transaction_id", "ci", "cj"]
    blocks = left.repartition(tasks, *block).join(right.repartition(tasks, *block), block)
    pairs = blocks.where("(ci = cj AND a < b) OR (ci < cj AND a <> b)").selectExpr(
        "least(a, b) AS product_a", "greatest(a, b) AS product_b")
    return (pairs.repartition(tasks, "product_a", "product_b").groupBy("product_a", "product_b").agg(F.expr("count(1) AS orders"))
            .where(f"orders >= {int(min_orders)}"))
