"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from earnmark import TableSource, sqlspec
from earnmark.sources.schemas import TABLE_COLUMNS

TEST_SESSION_CONF = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    # A time zone with daylight saving time exposes unintended timestamp conversions.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
    # The tests run thousands of tiny stages, too short to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        " -XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms3g"
    ),
    "spark.sql.maxPlanStringLength": "1024",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}
_SQL_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build a table from null-padded rows in schema order. Timestamps may be given as strings."""
    rows = list(rows)
    columns = {}
    for index, (column, data_type) in enumerate(TABLE_COLUMNS[name].items()):
        values = [row[index] if index < len(row) else None for row in rows]
        strings = pa.array(
            [None if value is None else str(value) for value in values], pa.string()
        )
        columns[column] = strings.cast(_ARROW_TYPES[data_type])
    return pa.table(columns)


def write_tables(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write all source tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_COLUMNS:
        pq.write_table(
            arrow_table(name, rows.pop(name, ())), folder / f"{name}.parquet"
        )
    assert not rows, f"unknown tables {list(rows)}"
    return str(folder)


def feeds(
    folder: Path, table: str, **feed_tables: pa.Table
) -> dict[str, list[TableSource]]:
    """Write each named feed as Parquet and return the source config that unions them."""
    paths = {name: str(folder / f"{table}-{name}.parquet") for name in feed_tables}
    for name, rows in feed_tables.items():
        pq.write_table(rows, paths[name])
    return {
        table: [
            TableSource("parquet", {"path": paths[name]}, name=name)
            for name in feed_tables
        ]
    }


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(folder: str, query: str, **statements: str) -> list[tuple]:
    """Run a DuckDB query, replacing each ``{alias}`` with one of the library's SQL statements."""
    subqueries = {
        alias: f"({sqlspec.render_statement(name)})"
        for alias, name in statements.items()
    }
    return connect_duckdb(folder).sql(query.format(**subqueries)).fetchall()


def write_dirty_copy(source: str, folder: Path) -> str:
    non_nullable_columns = {"received_at", "origin", "list_name"}
    keyless_tables = ("order_owner", "order_items", "exclusion_lists")
    february_filter = (
        "created_date >= '2026-02-20' AND created_date < '2026-03-01' AND note IS NULL"
    )
    card_orders, partner_orders = (
        f"FROM order_header WHERE charge_method = '{method}' AND {february_filter}"
        for method in ("card", "partner")
    )
    hot_values = {
        ("charges", "order_id"): f"SELECT min(order_id) {card_orders}",
        ("order_header", "sample_id"): f"SELECT max(sample_id) {card_orders}",
        ("order_header", "barcode"): f"SELECT max(barcode) {partner_orders}",
        ("order_header", "created_date"): "SELECT TIMESTAMP '2026-03-08 02:30:00'",
        ("order_owner", "order_ref"): f"SELECT min(order_id)::VARCHAR {partner_orders}",
        ("payments", "created_at"): "SELECT TIMESTAMP '2026-02-28 23:59:59.999999'",
        ("payments", "amount"): "SELECT 12.50::DECIMAL(18, 2)",
    }
    connection = connect_duckdb(source)
    for table, columns in TABLE_COLUMNS.items():
        select_exprs = []
        for index, column in enumerate(columns):
            hash_bucket = f"md5_number_lower('{table}.{column}' || n) % 100"
            expr = column
            if hot_value := hot_values.get((table, column)):
                expr = f"if({hash_bucket} >= 88, ({hot_value}), {column})"
            if column not in non_nullable_columns and (
                index > 0 or table in keyless_tables
            ):
                expr = f"if({hash_bucket} < 3, NULL, {expr})"
            select_exprs.append(f"{expr} AS {column}")
        duplicate_expr = (
            "unnest(if(n % 20 = 0, [1, 2], [1]))" if table in keyless_tables else "1"
        )
        numbered_sql = f"SELECT *, {duplicate_expr} FROM (SELECT *, row_number() OVER () AS n FROM {table})"
        connection.execute(
            f"COPY (SELECT {', '.join(select_exprs)} FROM ({numbered_sql})) TO '{folder}/{table}.parquet'"
        )
    return str(folder)


def plain(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted rows, converting decimals to floats so tests can use numeric literals."""
    rows = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_multiset(rows: Iterable[tuple]) -> Counter:
    """Count rows for unordered comparison. Floats are rounded to 7 places; decimals stay exact."""
    return Counter(
        tuple(round(v, 7) if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_equals_sql(df: DataFrame, statement: str, folder: str) -> None:
    """Assert that ``df`` has the same schema and rows as the DuckDB result of ``statement``."""
    reference = connect_duckdb(folder).sql(statement)
    schema = [(name, _SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes]
    assert schema == list(zip(reference.columns, map(str, reference.types))), schema
    actual = to_multiset(df.collect())
    expected = to_multiset(reference.fetchall())
    assert (
        actual == expected
    ), f"extra {list(actual - expected)[:3]}, lacking {list(expected - actual)[:3]}"


def run_cases_concurrently(
    request, test_name: str, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Run a parametrised test's selected cases concurrently, as a single case leaves cores idle."""
    cases = [
        item.callspec
        for item in request.session.items
        if item.originalname == test_name
    ]
    pool = ThreadPoolExecutor(5)
    yield {case.id: pool.submit(check, **case.params) for case in cases}
    pool.shutdown(cancel_futures=True)


@contextmanager
def configured(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def measured(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Collect input, output and shuffle-write row counts for the jobs run inside the block."""
    sc = spark.sparkContext
    metrics = SimpleNamespace()
    tag = uuid4().hex
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Spark evicts skipped stages from the status store early.
    retained_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stages = list(map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids))
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.rows_written = sum(stage.outputRecords() for stage in stages)
    metrics.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)


@contextmanager
def stopped_at(path_part: str, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure on writes to paths containing ``path_part``; expect the block to raise."""
    original_save = DataFrameWriter.save

    def failing_save(writer: DataFrameWriter, path: str, *args, **kwargs):
        if path_part not in path or after_writing:
            original_save(writer, path, *args, **kwargs)
        if path_part in path:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "save", failing_save)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
