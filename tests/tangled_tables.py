"""Generate fuzzed tables from small value domains so ties, collisions and edge cases are common."""

from __future__ import annotations

import random
from pathlib import Path

from tests.helpers import write_tables

TIMES = [
    "2024-02-29 12:00:00",
    "2025-11-30 23:59:59.999999",
    "2025-12-01 00:00:00",
    "2025-12-30 08:00:00",
    "2025-12-31 23:55:00",
    "2026-01-29 00:00:00",
    "2026-01-30 00:00:00",
    "2026-01-31 23:59:59.999999",
    *["2026-02-01 00:00:00", "2026-02-01 00:10:00", "2026-02-01 00:20:00.000001"] * 3,
    *["2026-02-07 23:59:59.999999", "2026-02-08 00:00:00", "2026-02-28 23:59:59.999999"]
    * 2,
    "2026-03-01 00:00:00",
    "2026-03-08 01:55:00",
    "2026-03-08 02:05:00",
    "2026-03-08 03:04:00",
    "9999-12-31 23:59:59",
]
AMOUNTS = [
    "0",
    "0.01",
    "12.50",
    "101",
    "101",
    "1051",
    "2000.13",
    "-101",
    "-0.01",
    "-1500",
]
CURRENCIES = [
    "usd",
    "usd",
    "usd",
    "USD",
    "Eur",
    "jpy",
    "nok",
    " usd",
    "cad",
    "unknown",
    "",
]
METHODS = ["card", "Card", "invoice", "", " partner", "partner", "partner", "PARTNER"]
ORDER_REFERENCE_FORMATS = ["{}"] * 8 + [
    " {}",
    "0{}",
    "+{}",
    "{}x",
    "{}.0",
    "{} ",
    "x{}",
]
FEES = ["45", "45.00", " 7.5 ", "-20", "+3", "0", "2000", "waived", "1.234"]
NAMES = ["Ann", "Bo", "", " NA ", 'a,"b"\\', "two\r\nlines", "Zoë"]
ITEM_TYPES = [1, 2, 3, 30000, 30001, 30002, 30003, 31000]
RATIOS = ["0", "12.5", "33.33", "50", "101", "-10"]
CACHED_VALUES = ["0", "250.125", "-40", '"NA"', '"12"', "null", '"pending"']
RESPONSE_BODIES = [
    "0",
    "12.345678905",
    "-7",
    '{"data": "3e2"}',
    '{"x": 1, "y": 2}',
    '{"7": 250}',
    "oops",
]


def write_fuzzed_tables(folder: Path, seed: int) -> str:
    rng = random.Random(seed)

    def make_rows(count: int, *domains) -> list[tuple]:
        return [
            tuple(
                None if rng.random() < 0.06 else rng.choice(domain)
                for domain in domains
            )
            for _ in range(count)
        ]

    def make_keyed_rows(ids, *domains) -> list[tuple]:
        sampled_ids = rng.sample(list(ids), round(len(ids) * 0.92))
        return [
            (key, *row)
            for key, row in zip(sampled_ids, make_rows(len(sampled_ids), *domains))
        ]

    orders = range(-5, 400)
    charges = range(-5, 400)
    samples = range(-3, 70)
    customers = range(-1, 9)
    users = range(-1, 14)
    roles = [0, 7, 13, *range(20, 28)]
    barcodes = ["", "b1", " B1", *(f"B{n}" for n in range(60))]
    payments = make_keyed_rows(
        range(1500), [*charges, *[7] * 100], AMOUNTS, TIMES, TIMES + [None] * 150
    )
    responses = make_keyed_rows(
        range(200), barcodes, [200, 200, 399, 400, 500, 599, 600], RESPONSE_BODIES
    )

    def make_cache_body(suffix: str) -> str:
        entries = [
            f'"{rng.choice(barcodes)}": {rng.choice(CACHED_VALUES)}' for _ in range(12)
        ]
        return "{" + ", ".join(entries) + suffix

    return write_tables(
        folder,
        payments=[(*payment, rng.choice(TIMES)) for payment in payments],
        charges=make_keyed_rows(charges, orders, CURRENCIES),
        order_header=make_keyed_rows(
            orders,
            [*samples, *[5] * 25],
            [*customers, *[2] * 6],
            [1, 1, 2],
            TIMES,
            METHODS,
            barcodes,
            ["redraw", "REDRAW", " redraw", *[None] * 9],
        ),
        order_owner=[
            (
                (
                    order_id
                    if order_id is None
                    else rng.choice(ORDER_REFERENCE_FORMATS).format(order_id)
                ),
                user,
            )
            for order_id, user in make_rows(800, orders, [*users, *[3] * 6])
        ],
        order_items=make_rows(450, orders, ITEM_TYPES, [0, 5, -5, 101]),
        order_attributes=make_keyed_rows(
            range(300),
            orders,
            ["consultationFee", "CONSULTATIONFEE", "conciergeFee", "memo"],
            FEES,
        ),
        customers=make_keyed_rows(customers, NAMES, NAMES),
        samples=make_keyed_rows(samples),
        staff=make_keyed_rows(
            users, NAMES, ["sales"] * 8 + ["SALES", " sales", "lab"], roles
        ),
        split_rules=make_keyed_rows(
            range(60), roles, [*customers, *[None] * 10], RATIOS, [*roles, 0, 99]
        ),
        exclusion_lists=[
            (name, rng.choice(["{}", " {} ", "{}.9", "{}x"]).format(rng.choice(ids)))
            for name, ids in [
                ("sandbox_customer", customers),
                ("Sandbox_Customer", customers),
            ]
            * 2
            + [("standard_sample", samples), ("partner_sample", samples)] * 6
        ],
        profit_payloads=[(key, "service", *response) for key, *response in responses]
        + [
            (-n, "cache", None, None, make_cache_body("}" if n > 1 else ""))
            for n in range(1, 5)
        ],
    )
