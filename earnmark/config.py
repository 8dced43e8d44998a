"""Load settings from a TOML file whose keys match the fields of `Settings`."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from decimal import Decimal
from pathlib import Path
from typing import Any

from earnmark.settings import (
    DEFAULT_SETTINGS,
    Kit,
    LookupPolicy,
    Month,
    Settings,
    TableSource,
)
from earnmark.sources.profit_service import HttpFetch


def _parse_rates(table: Mapping[str, Any]) -> dict[str, Decimal]:
    return {currency: Decimal(rate) for currency, rate in table.items()}


def _parse_lookup_policy(table: Mapping[str, Any]) -> LookupPolicy:
    return LookupPolicy(
        **{k: float(v) if isinstance(v, Decimal) else v for k, v in table.items()}
    )


def _parse_table_sources(
    given: Mapping[str, Any] | list,
) -> TableSource | list[TableSource]:
    return (
        list(map(_parse_table_sources, given))
        if isinstance(given, list)
        else TableSource(**given)
    )


_CONVERTERS = {
    "month": Month.parse,
    "rates": _parse_rates,
    "provisional_rates": _parse_rates,
    "monthly_rates": lambda months: {
        Month.parse(m): _parse_rates(rates) for m, rates in months.items()
    },
    "commission_rate": Decimal,
    "kits": lambda kits: tuple(
        Kit(**{**kit, "amount": Decimal(kit["amount"])}) for kit in kits
    ),
    "non_earning_types": tuple,
    "top_roles": tuple,
    "ordered_by_id": tuple,
    "sources": lambda sources: {
        name: _parse_table_sources(spec) for name, spec in sources.items()
    },
    "fetch": HttpFetch,
    "lookup": _parse_lookup_policy,
}


def load_settings(path: str | None = None, **overrides: Any) -> Settings:
    """Load settings from an optional TOML file and apply overrides.

    Overrides use the same format as values in the file. Those set to None are ignored.
    """
    text = Path(path).read_text(encoding="utf-8") if path else ""
    config = tomllib.loads(text, parse_float=Decimal)
    config.update(
        {name: value for name, value in overrides.items() if value is not None}
    )
    if unknown := sorted(config.keys() - vars(DEFAULT_SETTINGS).keys()):
        raise ValueError(f"unknown settings: {', '.join(unknown)}")
    for name in config.keys() & _CONVERTERS.keys():
        config[name] = _CONVERTERS[name](config[name])
    return Settings(**config)
