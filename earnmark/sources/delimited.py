"""CSV report exports that round-trip exactly, whatever characters a customer name contains."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from earnmark.operators.profits import FAILED_MARKER
from earnmark.sources.files import literal_glob
from earnmark.sources.publishing import recover_interrupted_publish, replacing
from earnmark.sources.store import Store

# Columns that give a row's position within an export.
FILE_ORDER_COLUMNS = ("file_no", "file_place")

# RFC 4180 quoting. Spark's defaults would trim names and treat backslashes as escapes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(report_df: DataFrame, store: Store, *names: object) -> None:
    """Overwrite a CSV export. Part files are numbered in the report's sort order.

    Null amounts are written as NA, other nulls as empty fields, and empty strings as two quotes.
    """
    formatted_df = report_df.withColumns(
        {
            name: _format_amount(name, decimal_type)
            for name, decimal_type in _decimal_columns(report_df.schema).items()
        }
    )
    with replacing(store, *names) as staging_path:
        formatted_df.write.save(staging_path, "csv", **_CSV_OPTIONS)


def read_csv(schema: StructType, store: Store, *names: object) -> DataFrame:
    """Read a CSV export, adding the `FILE_ORDER_COLUMNS`."""
    recover_interrupted_publish(store.spark, store.path(*names))
    decimal_types = _decimal_columns(schema)
    csv_fields = [
        StructField(f.name, StringType()) if f.name in decimal_types else f
        for f in schema
    ]
    # With an unused null marker, only empty fields are null and quoted empty strings are preserved.
    reader = store.spark.read.options(
        **_CSV_OPTIONS,
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
        enforceSchema="false",
    )
    raw_df = reader.csv(literal_glob(store.path(*names)), StructType(csv_fields))
    return raw_df.withColumns(
        {
            **{
                name: F.nullif(name, F.lit(FAILED_MARKER)).cast(dtype)
                for name, dtype in decimal_types.items()
            },
            "file_no": F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast(
                "int"
            ),
            # A multi-line file is read by a single task, so these ids increase in line order.
            "file_place": F.monotonically_increasing_id(),
        }
    )


def _decimal_columns(schema: StructType) -> dict[str, DecimalType]:
    return {f.name: f.dataType for f in schema if isinstance(f.dataType, DecimalType)}


def _format_amount(col_name: str, decimal_type: DecimalType) -> Column:
    # A plain cast may write zero as 0E-16.
    formatted = F.replace(F.format_number(col_name, decimal_type.scale), F.lit(","))
    return F.coalesce(formatted, F.lit(FAILED_MARKER))
