"""Test that a monthly archive alone reproduces the payouts computed from the full history."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from earnmark import Month, Settings
from earnmark.plans.archive import month_input_archive
from earnmark.plans.monthly import monthly_payout_run
from earnmark.plans.steps import order_revenue
from earnmark.sources.schemas import TABLE_COLUMNS
from tests.helpers import to_multiset, plain, stopped_at
from tests.test_monthly_run import EXPECTED_REPORTS, read_stored_reports

USD_ONLY_RATES = {"usd": Decimal(5)}


def content(folder):
    tables = {name: pq.read_table(f"{folder}/{name}.parquet") for name in TABLE_COLUMNS}
    return {
        name: to_multiset(row.values() for row in table.to_pylist())
        for name, table in tables.items()
    }


def test_archive_is_unchanged_by_interrupted_run_or_other_month(
    spark, worked, tangled, settings
):
    month_input_archive(spark, worked, settings)
    archive = f"{settings.output}/archives/2026-02"
    original_content = content(archive)
    with stopped_at("archived_rates"):
        month_input_archive(spark, tangled, settings)
    march_settings = settings.changed(month=Month(2026, 3), rates=USD_ONLY_RATES)
    order_summary_df = month_input_archive(spark, worked, march_settings).filter(
        "table_name LIKE 'order%'"
    )
    assert plain(order_summary_df) == [
        ("order_header", "12", 1),
        ("order_owner", "12", 1),
    ]
    assert content(archive) == original_content
    with pytest.raises(ValueError, match="not the archive of 2026-03"):
        order_revenue(spark, archive, march_settings)


def test_archive_includes_profits_from_cache_folder(spark, worked, tmp_path, settings):
    cache_file = Path(tmp_path, "1.json")
    cache_file.write_text('{"B21": 600, "B26": "NA", "of another month": 1}')
    archive_settings = Settings(
        output=str(tmp_path / "first"), cache_files=str(tmp_path)
    )
    month_input_archive(spark, worked, archive_settings)
    cache_file.write_text('{"B21": 1}')
    replay_settings = archive_settings.changed(output=settings.output)
    monthly_payout_run(
        spark, f"{archive_settings.output}/archives/2026-02", replay_settings
    )
    assert read_stored_reports(spark, settings) == EXPECTED_REPORTS
