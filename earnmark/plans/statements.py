"""Itemised commission statements for each rep, which reconcile with the payout summaries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.money import COMMISSION_TYPE, coalesce_zero
from earnmark.operators.orders import CHANNELS, union_channels
from earnmark.operators.reports import roster_by_channel
from earnmark.operators.sequences import Sequences
from earnmark.operators.skew import lookup
from earnmark.plans.payout import Payout
from earnmark.runtime import stage
from earnmark.settings import DEFAULT_SETTINGS, Settings
from earnmark.sources.publishing import read_published, replacing

_LINE_SORT_COLUMNS = ("channel", "order_id", "seller_id", "line_kind")
_ORDER_DETAIL_COLUMNS = ("sample_id", "customer_name", "comment")


def _build_statement_lines(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    sale_columns = ("channel", "order_id", "seller_id", *_ORDER_DETAIL_COLUMNS)
    amount_columns = ("commission_from_revenue", "paid_to_senior", "paid_total")
    sales = stage(
        ledger.withColumnRenamed("sales_user_id", "seller_id")
        .groupBy(*sale_columns, "paid_role_id")
        .agg(
            *(F.sum(name).cast(COMMISSION_TYPE).alias(name) for name in amount_columns)
        )
    )
    seller_lines = sales.selectExpr(
        "seller_id AS new_sales_id",
        *sale_columns,
        "inline(array(('earned' AS line_kind, commission_from_revenue AS amount),"
        " ('to_senior' AS line_kind, -paid_to_senior AS amount),"
        " ('to_house' AS line_kind, paid_to_senior - paid_total AS amount)))",
    )
    payees = roster.selectExpr(
        "channel", "role_id AS paid_role_id", "user_id AS new_sales_id"
    )
    senior_lines = lookup(
        sales, payees, "channel", "paid_role_id", how="inner"
    ).selectExpr(
        "new_sales_id",
        *sale_columns,
        "'received' AS line_kind",
        "paid_to_senior AS amount",
    )
    lines = seller_lines.unionByName(senior_lines).filter(
        "line_kind = 'earned' OR amount != 0"
    )
    return lines.withColumn("amount", F.col("amount").cast(COMMISSION_TYPE))


def rep_statement_lines(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish each rep's statement of commission earned, paid out and received per order.

    The output is partitioned by rep, and each partition's files are sorted by line number.
    """
    payout = Payout(spark, source, settings)
    ledger_builders = [partial(payout.named_ledger, channel) for channel in CHANNELS]
    *ledgers, roster = payout.screened(*ledger_builders, lambda: payout.roster)
    lines = _build_statement_lines(union_channels(*ledgers), roster_by_channel(roster))
    cumulative = Sequences.of(lines, ["new_sales_id"], _LINE_SORT_COLUMNS).look_back(
        sums={"lines_before": F.lit(1), "total_before": F.col("amount")}
    )
    running_total = F.col("total_before").cast(COMMISSION_TYPE) + coalesce_zero(
        "amount"
    )
    statements = cumulative.rows.select(
        "new_sales_id",
        (F.col("lines_before") + 1).alias("line_no"),
        *(*_LINE_SORT_COLUMNS, *_ORDER_DETAIL_COLUMNS, "amount"),
        running_total.cast(COMMISSION_TYPE).alias("running_total"),
    )
    sort_keys = ("new_sales_id", "line_no")
    destination = (payout.store, "statements", settings.month)
    with replacing(*destination) as staging_path:
        sorted_statements = statements.repartitionByRange(
            *sort_keys
        ).sortWithinPartitions(*sort_keys)
        sorted_statements.write.save(
            staging_path, "parquet", partitionBy="new_sales_id"
        )
    return read_published(statements, *destination)
