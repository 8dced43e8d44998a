"""Semi joins and membership flags for rows whose key occurs in another table."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnmark.operators.id_sets import bitmap_semi_join
from earnmark.operators.skew import lookup
from earnmark.runtime import stage_as_table
from earnmark.sources.schemas import TABLE_COLUMNS
from earnmark.sources.snapshots import CLUSTER_KEYS
from earnmark.sources.spans import build_id_range_filter
from earnmark.sources.tables import Tables


def _word_index(column: str) -> Column:
    return F.shiftright(column, 6)


def _bit_mask(column: str) -> Column:
    return F.expr(f"shiftleft(1L, int({column} & 63))")


def _packed(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(_word_index(column).alias("word")).agg(
        F.bit_or(_bit_mask(column)).alias("bits")
    )


def _is_bit_set(column: str) -> Column:
    return _bit_mask(column).bitwiseAND(F.col("bits")) != 0


def flag_members(
    rows: DataFrame, members: DataFrame, id_column: str, flag_column: str
) -> DataFrame:
    """Add a non-null ``flag_column`` for whether each row's ``id_column`` occurs in ``members``.

    Ids are sequential, so packing 64 adjacent ids into one bitmap word greatly shrinks ``members``
    before the join. The result is exact for any distribution of ids.
    """
    joined = lookup(
        rows.withColumn("word", _word_index(id_column)),
        _packed(members, id_column),
        "word",
    )
    return joined.withColumn(flag_column, _is_bit_set(id_column).eqNullSafe(True)).drop(
        "word", "bits"
    )


def add_bloom_filter_hint(rows: DataFrame, key: str) -> DataFrame:
    """Add an always-true filter so that Spark can inject a runtime Bloom filter.

    Before a large shuffle join, Spark can prune one side with a Bloom filter of the other's keys.
    It does so only if that other side is a filtered scan, which a staged DataFrame no longer is.
    """
    return rows.filter(F.hash(key) >= -(2**31))


def restrict_to(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose key occurs in ``rows``, using a skew-aware semi join."""
    keys = add_bloom_filter_hint(rows.select(key), key)
    return lookup(table, keys, key, how="left_semi").select(table.columns)


def restrict_to_ids(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Like `restrict_to`, but for ids of materialized rows. Uses a bitmap if it avoids a shuffle."""
    return bitmap_semi_join(table, rows, key, otherwise=restrict_to)


def fetch_referenced_rows(tables: Tables, name: str, rows: DataFrame) -> DataFrame:
    """Return the table rows that ``rows`` references by id. Ids may repeat. See `CLUSTER_KEYS`."""
    key = CLUSTER_KEYS[name]
    if tables.seeks_ids(name):
        return _fetch_by_ids(tables, name, stage_as_table(rows.select(key).distinct()))
    return bitmap_semi_join(
        getattr(tables, name), rows, key, otherwise=_restrict_to_distinct
    )


def prune_table_for_join(tables: Tables, name: str, rows: DataFrame) -> DataFrame:
    """Return a table to join with ``rows``, pruned to their ids if that needs no full shuffle."""
    if tables.seeks_ids(name):
        return fetch_referenced_rows(tables, name, rows)
    return getattr(tables, name)


def assignments_of(
    tables: Tables, orders: DataFrame, order_id_of: Callable[[str], Column]
) -> DataFrame:
    """Return the ``order_owner`` rows whose parsed ``order_ref`` is in materialized ``orders``."""
    if tables.snapshot.is_clustered("order_owner"):
        return _fetch_by_ids(tables, "order_owner", orders).filter(
            order_id_of("order_ref").isNotNull()
        )
    # The explode blocks predicate pushdown, so each reference is parsed only once here.
    parsed = tables.order_owner.withColumn(
        "order_id", F.explode(F.array(order_id_of("order_ref")))
    )
    if tables.seeks_ids("order_owner"):
        # No source can seek an id embedded in a string, but this keeps old rows out of the shuffle.
        parsed = parsed.filter(build_id_range_filter(orders, "order_id"))
    return restrict_to_ids(parsed, orders, "order_id").drop("order_id")


def restrict_tables_to_orders(
    tables: Tables, orders: DataFrame, order_id_of: Callable[[str], Column]
) -> Tables:
    """Restrict the tables to the given materialized orders wherever that saves work.

    Tables that are aggregated by order are always restricted. If the source can seek by id, so are
    the order headers and the samples and customers they reference. When reading from a snapshot,
    no other rows are then shuffled.
    """
    loaders = {
        "order_owner": partial(assignments_of, tables, orders, order_id_of),
        "order_items": partial(_fetch_by_ids, tables, "order_items", orders),
        "order_attributes": partial(_fetch_by_ids, tables, "order_attributes", orders),
    }
    if tables.seeks_ids("order_header"):
        loaders["order_header"] = load_headers = cache(
            partial(_fetch_by_ids, tables, "order_header", orders)
        )
        loaders["samples"] = lambda: fetch_referenced_rows(
            tables, "samples", load_headers()
        )
        loaders["customers"] = lambda: fetch_referenced_rows(
            tables, "customers", load_headers()
        )
    return tables.narrowed(**loaders)


def _fetch_by_ids(tables: Tables, name: str, ids: DataFrame) -> DataFrame:
    if tables.snapshot.is_clustered(name):
        return tables.snapshot.among(name, ids).select(*TABLE_COLUMNS[name])
    table = getattr(tables, name)
    key = CLUSTER_KEYS[name]
    candidates = (
        table.filter(build_id_range_filter(ids, key))
        if tables.seeks_ids(name)
        else table
    )
    return restrict_to_ids(candidates, ids, key)


def _restrict_to_distinct(table: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    return restrict_to(table, ids.distinct(), key)
