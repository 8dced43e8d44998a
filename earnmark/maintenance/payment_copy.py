"""A replica of the payments table, maintained from a CDC feed of inserts and soft deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.functions.periods import date_literal, month_start
from earnmark.settings import DEFAULT_SETTINGS, Month, Settings
from earnmark.sources.store import Store

# An 'insert' event contains the full payment. A 'delete' event contains only its id.
CHANGE_SCHEMA = (
    "payment_id bigint, change_kind string, changed_at timestamp_ntz,"
    " charge_id bigint, amount decimal(18,2), created_at timestamp_ntz"
)
_STORED_SCHEMA = (
    "payment_id bigint, charge_id bigint, amount decimal(18,2), created_at timestamp_ntz,"
    " inserted_at timestamp_ntz, deleted_at timestamp_ntz"
)
_VALUE_COLUMNS = ("charge_id", "amount", "created_at")
_FACT_COLUMNS = (*_VALUE_COLUMNS, "inserted_at", "deleted_at")


class PaymentReplica:
    """The current state of the payments, built from the changes applied so far.

    A change only ever fills in null columns, so applying changes is order-independent and
    idempotent: a delete may arrive before its insert, and a redelivered change has no effect.
    """

    def __init__(self, store: Store):
        self._table = store.table(
            "payment_copy",
            schema=_STORED_SCHEMA,
            key=["payment_id"],
            range_by="payment_id",
        )

    def touched_ranges(self) -> Column:
        """Return an aggregate expression for the key ranges that a batch touches.

        Pass its result to `apply` as ``ranges`` to avoid an extra scan of the batch.
        """
        return self._table.touched_ranges()

    def apply(
        self,
        changes_df: DataFrame,
        batch_name: str,
        ranges: Sequence[int] | None = None,
    ) -> None:
        """Upsert one batch of changes, unless a batch with this name was already applied."""
        if self._table.holds(batch_name):
            return
        incoming_df = changes_df.selectExpr(
            "payment_id",
            *_VALUE_COLUMNS,
            "if(change_kind = 'insert', changed_at, NULL) AS inserted_at",
            "if(change_kind = 'delete', changed_at, NULL) AS deleted_at",
            "true AS in_batch",
        )
        existing_df = self._table.read_among(changes_df, ranges)
        merged_df = (
            incoming_df.unionByName(existing_df.withColumn("in_batch", F.lit(False)))
            .groupBy("payment_id")
            .agg(
                *(F.max(name).alias(name) for name in (*_FACT_COLUMNS, "in_batch")),
                F.expr("if(bool_and(in_batch), 'insert', 'update') AS change"),
            )
        )
        self._table.merge(merged_df.filter("in_batch").drop("in_batch"), batch_name)

    def payments(self) -> DataFrame:
        """Return the replica, with the number of monthly batches that have touched each row."""
        spans_two_batches = month_start("inserted_at") != month_start("deleted_at")
        return self._table.read(in_one_scan=True).select(
            "payment_id",
            *_VALUE_COLUMNS,
            F.isnotnull("deleted_at").alias("is_deleted"),
            F.greatest("inserted_at", "deleted_at").alias("changed_at"),
            F.when(spans_two_batches, 2).otherwise(1).alias("batch_count"),
        )


def merge_payment_changes(
    changes_df: DataFrame, output: str | None = None
) -> DataFrame:
    """Apply a change feed to the replica in ``output``, and return the updated replica.

    The feed is partitioned in one pass into monthly batches by ``changed_at``. Batches are applied
    oldest first, and a restart resumes from the first one not recorded as applied. Batch names
    include a content checksum, so a month that has since received more changes is reapplied.
    """
    spark = changes_df.sparkSession
    replica = PaymentReplica(Store(spark, output))
    landing_table = Store(spark).table(
        "changes", schema=f"{CHANGE_SCHEMA}, batch date", partition_by=["batch"]
    )
    batches_df = landing_table.replace(
        changes_df.withColumn("batch", month_start("changed_at"))
    ).read()
    checksum_expr = F.expr(
        "sum(CAST(xxhash64(payment_id, change_kind, changed_at) AS decimal(28,0)))"
    )
    batch_stats_df = batches_df.groupBy("batch").agg(
        checksum_expr, replica.touched_ranges()
    )
    for batch_start, checksum, ranges in sorted(batch_stats_df.collect()):
        batch_df = batches_df.filter(F.col("batch") == date_literal(batch_start))
        replica.apply(batch_df, f"{Month.of(batch_start)}_{checksum}", ranges)
    return replica.payments()


def payment_feed_merge(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update the payments replica from the Parquet change feed in ``source``."""
    return merge_payment_changes(
        spark.read.schema(CHANGE_SCHEMA).parquet(source), settings.output
    )
