"""Customer graph analysis. Two customers are adjacent if they are related or share an account.

``links`` and ``relationships`` may contain duplicates; ``customers`` has one row per customer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    explode,
    lit,
    to_json,
)

from tellerlake.model.rules import DEFAULT_RULES, Rules
from tellerlake.operators.graph import connected_components, find_nearest_sources
from tellerlake.operators.joins import lookup_join, union_all
from tellerlake.scratch import materialize


def _get_shared_account_links(links: DataFrame) -> DataFrame:
    """Return links for accounts with multiple customers, with the minimum customer ID as ``first_holder``."""
    shared_accounts = (
        links.groupBy("account_id")
        .agg(
            F.min("customer_id").alias("first_holder"),
            F.max("customer_id").alias("last_holder"),
        )
        .filter(col("first_holder") != col("last_holder"))
    )
    return lookup_join(links, shared_accounts, ["account_id"], "inner")


def groups(
    customers: DataFrame, links: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Return every customer in any input with the minimum ID, size and maximum risk of their connected component.

    Linking each account's holders to a single holder gives the same components as linking every pair.
    """
    edges = _get_shared_account_links(links).select("customer_id", "first_holder")
    edges = edges.union(relationships.select("customer_id1", "customer_id2")).toDF(
        "src", "dst"
    )
    null_component = lit(None).alias("component")
    null_score = lit(None).alias("risk_score")
    member_dfs = [
        connected_components(edges).select(
            col("node").alias("customer_id"), "component", null_score
        ),
        customers.select("customer_id", null_component, "risk_score"),
        links.select("customer_id", null_component, null_score),
    ]
    members = materialize(
        union_all(member_dfs)
        .groupBy("customer_id")
        .agg(
            coalesce(F.max("component"), "customer_id").alias("component"),
            F.max("risk_score").alias("risk_score"),
        )
    )
    component_stats = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_size"),
        F.max("risk_score").alias("group_max_risk"),
    )
    return lookup_join(members, component_stats, ["component"], "inner").drop(
        "component", "risk_score"
    )


def risk_proximity(
    customers: DataFrame,
    links: DataFrame,
    relationships: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each known customer's nearest high-risk customer and the distance in ``hops``; null if unreachable."""
    customer_pair = array_sort(array("customer_id1", "customer_id2"))
    holders = _get_shared_account_links(links).select(
        to_json(array("account_id")), "customer_id"
    )
    memberships = holders.union(
        relationships.select(to_json(customer_pair), explode(customer_pair))
    ).toDF("circle", "node")
    high_risk_nodes = customers.filter(rules.is_high_risk()).select(
        col("customer_id").alias("node")
    )
    nearest_sources = find_nearest_sources(memberships, high_risk_nodes).toDF(
        "customer_id", "hops", "nearest_source"
    )
    return customers.select("customer_id").join(nearest_sources, "customer_id", "left")
