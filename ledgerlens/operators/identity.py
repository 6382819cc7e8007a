"""Customer identity clusters: ids linked through shared email addresses.

Every id is linked to the smallest id that uses the same normalized email, and
the connected components of those links are the clusters.  An address shared
by very many ids therefore gives one link per id, never one per pair.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import sql
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.customers import customer_totals
from ledgerlens.operators.quality import normalized_email
from ledgerlens.session import cut_lineage


def identity_clusters(customers: DataFrame) -> DataFrame:
    """One row per distinct customer id: the smallest id of its linked group and the group size."""
    rows = cut_lineage(customers.where(F.col("customer_id").isNotNull())
                       .select("customer_id", normalized_email(F.col("email")).alias("email")).distinct())
    known = rows.where(F.col("email").isNotNull())
    first = known.groupBy("email").agg(F.min("customer_id").alias("first_id"))
    groups = connected_components(known.join(first, "email"), "customer_id", "first_id")
    labels = (rows.select("customer_id").distinct()
              .join(groups, F.col("customer_id") == F.col("node"), "left")
              .selectExpr("customer_id", "coalesce(component, customer_id) AS cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


# How the rows of one person become one record: SQL aggregates, which skip nulls.
# Details that people change come from the latest signup.
_LATEST = "max_by({0}, struct(signup_date, customer_id, {0})) FILTER (WHERE {0} IS NOT NULL)"
MASTER_RULES = {"name": _LATEST.format("name"), "email": "min(email)", "country": _LATEST.format("country"), "signup_date": "min(signup_date)"}

# Largest table of merged accounts sent to every task.
MAX_BROADCAST_ACCOUNTS = 2_000_000


def merge_records(rows: DataFrame, group: str, rules: Mapping[str, str]) -> DataFrame:
    """One row per ``group``, each column computed from the group's rows by its rule."""
    return rows.groupBy(group).agg(*[F.expr(f"{rule} AS {sql.ident(column)}") for column, rule in rules.items()])


def customer_master(clean_customers: DataFrame, crosswalk: DataFrame, lines: DataFrame, rules: Mapping[str, str] = MASTER_RULES,
                    max_broadcast: int = MAX_BROADCAST_ACCOUNTS) -> DataFrame:
    """One row per person: its accounts, its merged details and the purchases of all accounts.

    ``crosswalk`` comes from ``identity_clusters`` over the same customers; a
    person's id is the smallest of its account ids.  An order placed through two
    accounts of a person counts once.  Buyers without a customer row aren't
    listed, and the list of accounts is one value however many they are.
    """
    rows = clean_customers.withColumn("email", normalized_email(F.expr("CASE WHEN NOT email_missing THEN email END")))
    details = merge_records(rows.join(crosswalk, "customer_id"), "cluster_id", rules)
    accounts = crosswalk.groupBy("cluster_id").agg(F.expr("sort_array(collect_list(customer_id)) AS account_ids"))
    # Only accounts that are known by another id need replacing in the sale lines.
    merged = crosswalk.where("customer_id <> cluster_id").select("customer_id", "cluster_id")
    merged = F.broadcast(merged) if merged.count() <= max_broadcast else merged
    bought = (lines.select("customer_id", "transaction_id", "quantity", "selling_amount", "transaction_date")
              .join(merged, "customer_id", "left").withColumn("customer_id", F.expr("coalesce(cluster_id, customer_id)")))
    totals = customer_totals(bought).withColumnRenamed("customer_id", "cluster_id")
    return (accounts.join(details, "cluster_id").join(totals, "cluster_id", "left")
            .selectExpr("cluster_id AS customer_id", "account_ids", *map(sql.ident, rules), "coalesce(total_transactions, 0) AS total_transactions",
                        "coalesce(total_revenue, 0D) AS total_revenue", "last_purchase"))
