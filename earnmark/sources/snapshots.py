"""Snapshot storage for the input tables, laid out so that a monthly run skips historical data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from earnmark.functions.periods import month_start
from earnmark.functions.text import any_order_id
from earnmark.operators.id_sets import bitmap_semi_join
from earnmark.settings import Month
from earnmark.sources.amendments import Amendments
from earnmark.sources.clustered import ClusteredTable
from earnmark.sources.files import literal_glob, glob_paths, touch
from earnmark.sources.footers import NULL_COUNT_STATS_OPTIONS
from earnmark.sources.schemas import TABLE_COLUMNS, STORED_MONTH, get_schema_ddl
from earnmark.sources.store import Store, StoredTable

PARTITION_TIME_COLUMNS = {"payments": "created_at", "order_header": "created_date"}
CLUSTER_KEYS = {
    "charges": "charge_id",
    "order_header": "order_id",
    "order_owner": "order_id",
    "order_items": "order_id",
    "order_attributes": "order_id",
    "customers": "customer_id",
    "samples": "sample_id",
}
AMENDMENT_KEYS = CLUSTER_KEYS | {"profit_payloads": "payload_id"}
_LAYOUT_COLUMNS = {
    "payments": [f"{STORED_MONTH} date", "changed_on date"],
    "order_header": [f"{STORED_MONTH} date"],
    "order_owner": ["order_id bigint"],
}


class UnfinishedTopUp(RuntimeError):
    """Raised when only some snapshot tables were updated, which could cause incorrect payouts."""


def add_layout_columns(table_name: str, rows: DataFrame) -> DataFrame:
    """Add the derived columns used for partitioning, clustering and data skipping."""
    if table_name in PARTITION_TIME_COLUMNS:
        rows = rows.withColumn(
            STORED_MONTH, month_start(PARTITION_TIME_COLUMNS[table_name])
        )
    if table_name == "payments":
        # Spark can skip Parquet files on date filters, but not on timestamp_ntz filters.
        return rows.withColumn(
            "changed_on", F.to_date(F.greatest("received_at", "deleted_at"))
        )
    if table_name == "order_owner":
        # The explode blocks predicate pushdown, so each read parses order_ref only once.
        return rows.withColumn(
            "order_id", F.explode(F.array(any_order_id("order_ref")))
        )
    return rows


class Snapshot:
    """A folder of stored input tables. The manifest is written last and marks it as complete.

    Payments and orders are partitioned by month, and the tables they reference are clustered by id.
    A top-up (incremental refresh) leaves those copies unchanged and stores `Amendments` alongside.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._store = Store(spark, folder)
        self.manifest = self._store.table("manifest")
        self.table, self.amendments = cache(self._open), cache(self._open_amendments)

    def write(
        self,
        table_name: str,
        rows: DataFrame,
        rows_per_file: int,
        is_file_backed: bool = False,
    ) -> None:
        table = self.table(table_name)
        if isinstance(table, ClusteredTable):
            table.write(
                add_layout_columns(table_name, rows), rows_per_file, is_file_backed
            )
        else:
            table.replace(add_layout_columns(table_name, rows))

    def read(self, table_name: str) -> DataFrame:
        """Read a table's declared columns, plus its month partition column if it has one."""
        partition_cols = [STORED_MONTH] if table_name in PARTITION_TIME_COLUMNS else []
        df = self.table(table_name).read()
        if table_name in AMENDMENT_KEYS:
            df = self.amendments(table_name).applied_to(df)
        return df.select(*TABLE_COLUMNS[table_name], *partition_cols)

    def among(self, table_name: str, ids: DataFrame) -> DataFrame:
        """Return the rows for materialized ``ids``, with layout columns. See `AMENDMENT_KEYS`."""
        table = self.table(table_name)
        key = AMENDMENT_KEYS[table_name]
        if isinstance(table, ClusteredTable):
            base_df = table.among(ids)
        else:
            base_df = bitmap_semi_join(table.read(), ids, key)
        return self.amendments(table_name).applied_to(base_df, ids)

    @contextmanager
    def topping_up(self, month: Month) -> Iterator[list[Month]]:
        """Wrap a multi-table write in start and end markers, so that an interruption is detected.

        Yields the months to top up: ``month``, plus any that interrupted runs had started.
        """
        if not all(map(self.is_clustered, CLUSTER_KEYS)):
            raise ValueError(
                f"{self._store.root} is not stored by id, so build a snapshot on it"
            )
        spark = self._store.spark
        top_up_no = self.top_up_count() + 1
        touch(
            spark,
            self._store.path("top_ups", f"begun-{top_up_no}-{month}-{self._version()}"),
        )
        started_months = {
            "-".join(marker.split("-")[2:4])
            for marker in self._markers(f"begun-{top_up_no}-*")
        }
        yield sorted(map(Month.parse, started_months))
        payments_version = self.table("payments").version()
        touch(
            spark, self._store.path("top_ups", f"done-{top_up_no}-{payments_version}")
        )

    def top_up_count(self) -> int:
        return len(self._markers("done-*"))

    def raise_if_unfinished(self) -> None:
        """Raise `UnfinishedTopUp` if a top-up has written data but not completed."""
        start_markers = self._markers(f"begun-{self.top_up_count() + 1}-*")
        if (
            start_markers
            and min(map(_parse_label_number, start_markers)) < self._version()
        ):
            raise UnfinishedTopUp(
                f"run snapshot_top_up to its end on {self._store.root}"
            )

    def payments_since_top_up(self) -> DataFrame:
        """Return the payments ingested since the other tables were copied or last topped up."""
        initial_version = min(
            map(_parse_label_number, self.manifest.labels()), default=0
        )
        synced_version = max(
            map(_parse_label_number, self._markers("done-*")), default=initial_version
        )
        return self.table("payments").written_after(synced_version)

    def is_clustered(self, table_name: str) -> bool:
        return self.manifest.exists() and isinstance(
            self.table(table_name), ClusteredTable
        )

    def stream(self, table_name: str, reader: DataStreamReader) -> DataFrame:
        table = self.table(table_name)
        is_amended = (
            table_name in AMENDMENT_KEYS and self.amendments(table_name).version() > 0
        )
        if is_amended or (isinstance(table, StoredTable) and len(table.labels()) > 1):
            raise ValueError(
                f"{table.path} holds updates, which a stream cannot follow"
            )
        if isinstance(table, ClusteredTable):
            folder = table.folder
        else:
            # An empty table has no data files, so streaming from its root folder yields no rows.
            (folder,) = table.current_folders() or [table.path]
        reader = reader.schema(get_schema_ddl(table_name)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(literal_glob(folder))

    def _version(self) -> int:
        """Return a version number that increases with every write to a complete snapshot."""
        tables = (
            self.amendments(n) if n in AMENDMENT_KEYS else self.table(n)
            for n in TABLE_COLUMNS
        )
        return sum(table.version() for table in tables)

    def _markers(self, pattern: str) -> list[str]:
        paths = glob_paths(self._store.spark, self._store.path("top_ups"), pattern)
        return [path.rpartition("/")[2] for path in paths]

    def _open_amendments(self, table_name: str) -> Amendments:
        return Amendments(
            self._store,
            table_name,
            _stored_schema(table_name),
            AMENDMENT_KEYS[table_name],
        )

    def _open(self, table_name: str) -> ClusteredTable | StoredTable:
        partition_cols = [STORED_MONTH] if table_name in PARTITION_TIME_COLUMNS else []
        schema = _stored_schema(table_name)
        first_column = next(iter(TABLE_COLUMNS[table_name]))
        layout = {
            "schema": schema,
            "key": [first_column],
            "partition_by": partition_cols,
        }
        stored_table = self._store.table(
            table_name, **layout, write_options=NULL_COUNT_STATS_OPTIONS
        )
        # Backward compatibility: snapshots written by earlier versions have no clustered tables.
        if table_name not in CLUSTER_KEYS or stored_table.exists():
            return stored_table
        return ClusteredTable(
            self._store.spark,
            stored_table.path,
            schema,
            CLUSTER_KEYS[table_name],
            partition_cols,
        )


def _stored_schema(table_name: str) -> str:
    return ", ".join([get_schema_ddl(table_name), *_LAYOUT_COLUMNS.get(table_name, [])])


def _parse_label_number(label: str) -> int:
    return int(label.rpartition("-")[2])
