"""Tests for the CLI and the settings file."""

from decimal import Decimal
from pathlib import Path

import pytest

from earnmark import Month, Settings
from earnmark.cli import EXIT_BLOCKED, main
from earnmark.config import load_settings
from tests.worked_month import ExampleMonth


def test_list_prints_description_for_each_job(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert "monthly_payout_run" in descriptions
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_with_month_and_rates_saves_readable_result(
    spark, worked, tmp_path, capsys
):
    args = [
        "run",
        "order_revenue",
        "--source",
        worked,
        "--output",
        str(tmp_path),
        "--save",
    ]
    assert main([*args, "--month", "2026-03", "--rate", "usd=0.5"], spark) == 0
    capsys.readouterr()
    assert main(["show", f"{tmp_path}/results/2026-03/order_revenue"], spark) == 0
    assert "|12      |50.00000000 " in capsys.readouterr().out
    assert main(["locate", f"{tmp_path}/results/2026-03/order_revenue"], spark) == 0
    assert Path(capsys.readouterr().out.strip(), "_SUCCESS").exists()


def test_job_parameter_is_parsed_as_declared_type(spark, worked, tmp_path, capsys):
    args = [
        "run",
        "unpaid_order_aging",
        "--source",
        worked,
        "--param",
        "close=2026-06-01",
    ]
    assert main([*args, "--output", f"{tmp_path}/output"], spark) == 0
    assert "|101          |91+     |1 " in capsys.readouterr().out


def test_failed_release_gate_exits_blocked_and_reports_offending_ids(
    spark, tmp_path, capsys
):
    month = ExampleMonth()
    month.orders[21].users = month.orders[23].users = []
    args = ["run", "payout_release_gate", "--source", month.write(tmp_path)]
    assert main([*args, "--output", f"{tmp_path}/output"], spark) == EXIT_BLOCKED
    assert (
        "'partner unowned' failed on 2 rows; offending ids: 21, 23"
        in capsys.readouterr().err
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["--month", "2026-03"], "give the exchange rates of 2026-03"),
        (["--month", "2026-13"], "there is no month 13"),
        (["--rate", "usd=-1"], "the usd rate"),
        (["--param", "places=3"], "places"),
        ([], "needs an output folder"),
    ],
)
def test_invalid_arguments_are_rejected_before_job_runs(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(["run", "order_revenue", "--source", "nowhere", *arguments])
    assert complaint in capsys.readouterr().err


def test_archived_month_uses_archived_rates(spark, worked, tmp_path, capsys):
    args = ["--month", "2026-03", "--output", str(tmp_path)]
    main(
        ["run", "month_input_archive", "--source", worked, *args, "--rate", "usd=0.5"],
        spark,
    )
    main(
        ["run", "order_revenue", "--source", f"{tmp_path}/archives/2026-03", *args],
        spark,
    )
    assert "|12      |50.00000000 " in capsys.readouterr().out


def test_month_close_journal_requires_until_parameter(capsys):
    with pytest.raises(SystemExit):
        main(
            ["run", "month_close_journal", "--source", "nowhere", "--output", "nowhere"]
        )
    assert "--param until=" in capsys.readouterr().err


def test_example_settings_load():
    settings = load_settings(
        Path(__file__).parents[1] / "examples" / "settings.toml", strict=True
    )
    assert settings.strict and settings.rates == Settings().rates
    assert settings.rates["jpy"] == Decimal("0.0066")
    assert settings.sources["payments"].secrets["password"] == "BILLING_DB_PASSWORD"
    assert settings.sources["exclusion_lists"][1].columns["entry_text"] == "customer_id"
    assert settings.changed(month=Month(2026, 1)).rates["eur"] == Decimal("1.20")


def test_non_default_month_requires_exchange_rates():
    march, rates = Month(2026, 3), {"usd": Decimal(1)}
    for build_settings in (Settings, Settings().changed):
        with pytest.raises(ValueError, match="give the exchange rates of 2026-03"):
            build_settings(month=march)
        assert build_settings(month=march, monthly_rates={march: rates}).rates == rates
        assert build_settings(month=march, rates=rates).provisional_rates is None
