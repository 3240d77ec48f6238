"""Linked identities: connected components of the customer-username graph.

Customers and usernames are the two node sets of a bipartite graph whose edges come
from enrolment contracts and from transactions. Each component is labelled with the
smallest customer id it reaches, however long the chains in it are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.functions.text import normalize_key
from bankpulse.operators.components import connected_components


def identity_edges(contracts: DataFrame, digital_txns: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, username)`` edges; NULL or empty usernames are ignored."""
    from_contracts = contracts.select("customer_id", normalize_key("contract_number").alias("username"))
    from_txns = digital_txns.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", normalize_key("contract_number").alias("username")
    )
    return (
        from_contracts.unionByName(from_txns)
        .filter(F.col("customer_id").isNotNull() & F.col("username").isNotNull() & (F.col("username") != ""))
        .distinct()
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """``customer_id, component``: the smallest customer id connected to each customer."""
    # Linking each customer of a username to the smallest one keeps what is connected.
    least = edges.groupBy("username").agg(F.min("customer_id").alias("least"))
    links = edges.join(least, "username").select("customer_id", "least")
    return connected_components(links).withColumnRenamed("node", "customer_id")


def username_customer_links(spark: SparkSession, contracts: DataFrame, digital_txns: DataFrame) -> DataFrame:
    """One row per node: its type, name, component label and component size."""
    edges = identity_edges(contracts, digital_txns)
    labels = component_labels(edges)
    customers = labels.select(
        F.lit("customer").alias("node_type"), F.col("customer_id").cast("string").alias("node"), "component"
    )
    users = (
        edges.join(labels, "customer_id")
        .groupBy("username")
        .agg(F.min("component").alias("component"))
        .select(F.lit("username").alias("node_type"), F.col("username").alias("node"), "component")
    )
    nodes = customers.unionByName(users)
    sizes = nodes.groupBy("component").agg(F.count("*").alias("component_size"))
    return nodes.join(sizes, "component").select("node_type", "node", F.col("component").cast("long"), "component_size")
