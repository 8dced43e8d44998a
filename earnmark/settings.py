"""Business rules and runtime configuration for a payout run."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from decimal import Decimal

# Dollars per unit of currency at the end of January and of February 2026.
JANUARY_2026_RATES = {
    "usd": Decimal("1"),
    "eur": Decimal("1.20"),
    "gbp": Decimal("1.38"),
    "chf": Decimal("1.31"),
    "nok": Decimal("0.104"),
    "sek": Decimal("0.114"),
    "mxn": Decimal("0.058"),
    "jpy": Decimal("0.0066"),
    "dkk": Decimal("0.16"),
}
FEBRUARY_2026_RATES = {
    "usd": Decimal("1"),
    "eur": Decimal("1.18"),
    "gbp": Decimal("1.37"),
    "chf": Decimal("1.29"),
    "nok": Decimal("0.103"),
    "sek": Decimal("0.112"),
    "mxn": Decimal("0.057"),
    "jpy": Decimal("0.0066"),
    "dkk": Decimal("0.159"),
}

# Dollars per unit of each currency.
Rates = Mapping[str, Decimal]
# One call to the profit service: (barcode, timeout in seconds) -> (HTTP status, body).
Fetch = Callable[[str, float], tuple[int, str]]


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, covering the half-open interval ``[start, end)``."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"there is no month {self.month}")

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a month in ``YYYY-MM`` format."""
        year, month = text.split("-")
        return cls(int(year), int(month))

    @classmethod
    def of(cls, day: date) -> Month:
        return cls(day.year, day.month)

    def shifted(self, months: int) -> Month:
        years, month = divmod(self.month - 1 + months, 12)
        return Month(self.year + years, month + 1)

    @property
    def start(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def end(self) -> date:
        return self.shifted(1).start

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


DEFAULT_MONTH = Month(2026, 2)


class MissingRates(ValueError):
    """Raised when no exchange rates are configured for the selected month."""

    def __init__(self, month: Month):
        super().__init__(f"give the exchange rates of {month}")
        self.month = month


@dataclass(frozen=True)
class ExchangeRates:
    """Exchange rates by payment month, falling back to the default rates in ``usual``."""

    usual: Rates
    by_month: Mapping[Month, Rates] = field(default_factory=dict)

    def rates_of(self, month: Month) -> Rates:
        return self.by_month.get(month, self.usual)

    def overruled(self, overrides: Mapping[Month, Rates]) -> ExchangeRates:
        return ExchangeRates(self.usual, {**self.by_month, **overrides})


@dataclass(frozen=True)
class Kit:
    """A product whose cost is deducted from the revenue of any order that contains it."""

    item_type_id: int
    amount: Decimal
    label: str


@dataclass(frozen=True)
class LookupPolicy:
    """Retry, timeout and rate-limit settings for the profit service."""

    max_calls: int = 5
    first_wait_seconds: int = 1
    longest_wait_seconds: int = 30
    jitter_seconds: float = 0.5
    timeout_seconds: float = 10.0
    calls_per_second: float = 1.0
    workers: int = 2
    calls_per_save: int = 600

    def wait_before(self, attempt: int) -> int:
        """Return the exponential backoff in seconds before a barcode's nth attempt, excluding jitter."""
        if attempt <= 1:
            return 0
        return min(
            self.first_wait_seconds * 2 ** (attempt - 2), self.longest_wait_seconds
        )


@dataclass(frozen=True)
class TableSource:
    """The Spark data source format and options for one input table.

    ``secrets`` maps an option, such as ``password``, to the environment variable that holds it.
    ``columns`` maps a declared column to a Spark SQL expression where the source schema differs.
    ``name`` identifies the source when a table is loaded from multiple feeds.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    secrets: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)
    name: str = ""


@dataclass(frozen=True)
class Settings:
    """A month's commission plan, plus the I/O and execution settings for its jobs."""

    month: Month = DEFAULT_MONTH
    # The month's exchange rates. Required unless it is the default month or is in ``monthly_rates``.
    rates: Rates | None = None
    # Rates used for the month's initial calculation. Defaults to the previous month's, if known.
    provisional_rates: Rates | None = None
    # Rates of other months, for multi-month jobs. Missing months fall back to ``rates``.
    monthly_rates: Mapping[Month, Rates] = field(default_factory=dict)
    commission_rate: Decimal = Decimal("0.04")

    # Kits in priority order. Other item types strictly inside the range earn no commission.
    kits: tuple[Kit, ...] = (
        Kit(30001, Decimal("1051"), "Kit A"),
        Kit(30003, Decimal("101"), "Kit B"),
    )
    non_earning_types: tuple[int, int] = (30000, 31000)
    # Top-level roles, each treated as its own senior.
    top_roles: tuple[int, ...] = (0, 7, 13, 31)

    # Marker values in the source tables, matched case-insensitively and without trimming.
    partner_method: str = "partner"
    redraw_note: str = "redraw"
    sales_role: str = "sales"
    consultation_key: str = "consultationFee"
    concierge_key: str = "conciergeFee"

    # Abort on the first failed check instead of quarantining invalid rows and continuing.
    strict: bool = False
    # Folder for reports, caches and streaming state. If unset, each run uses a new
    # folder under ``spark.checkpoint.dir``.
    output: str | None = None
    # Tables that are not Parquet files in the source folder. Multiple sources are unioned.
    sources: Mapping[str, TableSource | Sequence[TableSource]] = field(
        default_factory=dict
    )
    # Tables whose files are sorted by id. As with a database, id filters are pushed down to them.
    ordered_by_id: tuple[str, ...] = ()
    # Rows per snapshot file, which sets the granularity of file skipping in a monthly run.
    rows_per_file: int = 4_000_000

    # Folder of saved JSON cache files, used in place of those in ``profit_payloads``.
    cache_files: str | None = None
    # Client for the live profit service. If unset, the responses in ``profit_payloads`` are replayed.
    fetch: Fetch | None = None
    lookup: LookupPolicy = LookupPolicy()

    # Trigger interval, such as "1 minute". If unset, streams stop once they have caught up.
    stream_interval: str | None = None
    stream_files_per_batch: int = 1000

    def __post_init__(self) -> None:
        rates_by_month = dict(self.monthly_rates)
        if self.month == DEFAULT_MONTH:
            rates_by_month.setdefault(DEFAULT_MONTH, FEBRUARY_2026_RATES.copy())
            rates_by_month.setdefault(
                DEFAULT_MONTH.shifted(-1), JANUARY_2026_RATES.copy()
            )
        if self.rates is None:
            if self.month not in rates_by_month:
                raise MissingRates(self.month)
            object.__setattr__(self, "rates", rates_by_month[self.month])
        if self.provisional_rates is None:
            object.__setattr__(
                self, "provisional_rates", rates_by_month.get(self.month.shifted(-1))
            )
        for rates in (
            self.rates,
            self.provisional_rates or {},
            *self.monthly_rates.values(),
        ):
            for currency, rate in rates.items():
                _validate_precision(
                    f"the {currency} rate", rate, below=10_000, places=6
                )
        _validate_precision(
            "the commission rate", self.commission_rate, below=1, places=4
        )

    @property
    def exchange(self) -> ExchangeRates:
        """The configured rates. Jobs use `Tables.exchange`, where stored rates take precedence."""
        other_rates = {
            m: rates for m, rates in self.monthly_rates.items() if m != self.month
        }
        return ExchangeRates(self.rates, other_rates)

    def changed(self, **overrides) -> Settings:
        """Return a copy with the given fields overridden. Changing the month resets the rates."""
        if overrides.get("month", self.month) != self.month:
            overrides = {"rates": None, "provisional_rates": None, **overrides}
        elif self.month in overrides.get("monthly_rates", ()):
            overrides = {"rates": None, **overrides}
        return replace(self, **overrides)


def _validate_precision(name: str, value: Decimal, below: int, places: int) -> None:
    """Check that a factor is in range and can multiply the decimal columns without rounding."""
    if (
        not isinstance(value, Decimal)
        or not 0 < value < below
        or value != round(value, places)
    ):
        raise ValueError(
            f"{name} must be a Decimal between 0 and {below} with at most {places} places, "
            f"not {value!r}"
        )


DEFAULT_SETTINGS = Settings()
