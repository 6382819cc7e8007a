"""Connected components of an undirected graph given as a table of links.

Links are rewired in alternating large-star and small-star steps until every
group is a star around its smallest id.  Each step is a grouped minimum
(combined map-side) and one join, and the number of steps grows with the
logarithm of the group size, so a chain of a thousand links settles as fast
as a dense group.  The loop ends only when a step changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import cut_lineage


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))"),
                    F.expr("sum(CAST(pmod(xxhash64(v, u), 1000003) AS BIGINT))")).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.selectExpr("v AS u", "u AS v"))
    centre = both.groupBy("u").agg(F.min("v").alias("m")).selectExpr("u", "least(u, m) AS m")
    return (both.where("v > u").join(centre, "u").selectExpr("v AS u", "m AS v")
            .where("u <> v").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    centre = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(centre, "u").where("v <> m").selectExpr("v AS u", "m AS v")
    return moved.unionByName(centre.selectExpr("u", "m AS v")).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Rows (node, component) for every linked node; component is the smallest id of its group.

    Links that join an id to itself or hold a null are ignored; a node without
    any other link is not returned.
    """
    edges = cut_lineage(links.selectExpr(f"greatest({left}, {right}) AS u", f"least({left}, {right}) AS v")
                        .where(f"{left} <> {right}").distinct())
    seen = _fingerprint(edges)
    while seen[0]:
        edges = cut_lineage(_small_star(_large_star(edges)))
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    return edges.selectExpr("u AS node", "v AS component").unionByName(
        edges.selectExpr("v AS node", "v AS component").distinct())
