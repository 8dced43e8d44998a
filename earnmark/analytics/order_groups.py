"""Group orders that belong to the same sale, based on shared samples or barcodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.operators.graphs import connected_components
from earnmark.operators.skew import lookup, salted_lookup
from earnmark.runtime import stage
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.sources.tables import Tables


def _find_anchor_orders(orders: DataFrame, column: str) -> DataFrame:
    """Map each order that shares a ``column`` value to the lowest order id with that value."""
    order_keys = orders.select("order_id", column).dropna()
    shared_keys = (
        order_keys.groupBy(column)
        .agg(F.min("order_id").alias("anchor"), F.count("*").alias("holder_count"))
        .filter("holder_count > 1")
    )
    return (
        salted_lookup(order_keys, shared_keys, column, "order_id")
        .select("order_id", "anchor")
        .dropna()
    )


def linked_order_groups(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group orders that are transitively connected by shared samples or barcodes.

    Each shared sample or barcode is represented by its lowest order id (its anchor), and an order
    with two anchors forms an edge between them. Connected components runs on anchors only,
    regardless of how many orders each has. The group id is the group's lowest order id, which is
    always an anchor.
    """
    orders = Tables(spark, source, settings).order_header
    order_edges = stage(
        _find_anchor_orders(orders, "sample_id")
        .union(_find_anchor_orders(orders.filter("barcode != ''"), "barcode"))
        .groupBy("order_id")
        .agg(F.min("anchor").alias("node"), F.max("anchor").alias("peer"))
    )
    anchors = stage(
        order_edges.groupBy("node")
        .count()
        .join(connected_components(order_edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    groups = anchors.groupBy("component").agg(
        F.min("node").alias("group_id"), F.sum("count").alias("group_size")
    )
    grouped = salted_lookup(
        order_edges, lookup(anchors, groups, "component"), "node", "order_id"
    )
    return orders.join(grouped, "order_id", "left").selectExpr(
        "order_id",
        "coalesce(group_id, order_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
