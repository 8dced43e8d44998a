"""Exchange rates that are permanently frozen when a month is closed or archived."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from earnmark.runtime import empty_frame, to_sql_literal
from earnmark.settings import Month, Rates
from earnmark.sources.store import Store

CLOSED_RATES = "closed_rates"
ARCHIVED_RATES = "archived_rates"

_SCHEMA = "rate_month date, currency string, rate decimal(10,6)"


def build_rates_df(
    spark: SparkSession, rates_by_month: Mapping[Month | None, Rates]
) -> DataFrame:
    """Build a ``(rate_month, currency, rate)`` DataFrame with lowercase currency codes."""
    values_sql = ", ".join(
        f"({to_sql_literal(str(month.start)) if month else 'NULL'}, {to_sql_literal(code)}, '{rate}')"
        for month, rates in rates_by_month.items()
        for code, rate in {code.lower(): rate for code, rate in rates.items()}.items()
    )
    if not values_sql:
        return empty_frame(spark, _SCHEMA)
    return spark.sql(
        "SELECT date(month) AS rate_month, currency, CAST(rate AS decimal(10,6)) AS rate"
        f" FROM VALUES {values_sql} AS listed(month, currency, rate)"
    )


class RateTable:
    """An append-only table of exchange rates by month."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self._table = Store(spark, folder).table(name, schema=_SCHEMA)

    def exists(self) -> bool:
        return self._table.exists()

    def fixed(self) -> dict[Month, Rates]:
        """Collect all stored rates. The table has only one row per month and currency."""
        rates_by_month = defaultdict(dict)
        for row in self._table.read().collect() if self.exists() else ():
            rates_by_month[Month.of(row.rate_month)][row.currency] = row.rate
        return dict(rates_by_month)

    def fix(self, rates_by_month: Mapping[Month, Rates]) -> None:
        """Append the rates for months that are not stored yet."""
        if new_rates := {
            month: rates_by_month[month]
            for month in rates_by_month.keys() - self.fixed().keys()
        }:
            self._table.append(build_rates_df(self._table.spark, new_rates))
