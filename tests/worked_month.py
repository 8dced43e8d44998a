"""A small synthetic dataset for February 2026 with hand-calculated expected payouts."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

from tests.helpers import write_tables

DEFAULT_TIMESTAMP = "2026-02-10 09:00:00"
SANDBOX_NOTE = "sandbox customer - commission forced to $0"

# Columns: sample, name, role, payment, refund, commission, final, comment
EXPECTED_STANDARD_DETAILS = [
    (
        1001,
        "Clinic One",
        20,
        900,
        -100,
        32,
        20.8,
        "$50.00 Markup; $30.00 Consultation Fee; $20.00 Concierge Fee",
    ),
    (1002, "Clinic Two", 20, 129, 0, 5.16, 2.58, "$1051.00 Kit A"),
    (1003, "Clinic One", 21, 500, 0, 20, 14, ""),
    (1004, "Clinic One", 7, -1, 0, -0.04, -0.04, "$101.00 Kit B; $10.00 Markup"),
    (1005, "Clinic One", 7, 0, 0, 0, 0, ""),
    (1006, "Direct Order", 7, 0, -200, -8, -8, "$1051.00 Kit A"),
    (1008, "Test Account", 20, 0, 0, 0, 0, SANDBOX_NOTE),
    (1009, "Clinic One", 7, 0, 0, 0, 0, ""),
]
EXPECTED_PARTNER_DETAILS = [
    (1021, "Clinic One", 20, 600, 0, 24, 15.6, ""),
    (1022, "Clinic Two", 22, 250, 0, 10, 10, ""),
    (1023, "Clinic One", 22, None, None, None, None, ""),
    (1024, "Clinic One", 22, 0, 0, 0, 0, ""),
    (1026, "Test Account", 22, None, None, None, None, SANDBOX_NOTE),
]
# Columns: user, role, senior, name, revenue, own, received, given, final
EXPECTED_STANDARD_SUMMARY = [
    (101, 7, 7, "Rep A", 49, 1.96, 10.58, 0, 12.54),
    (102, 20, 7, "Rep B", 929, 37.16, 0, -13.78, 23.38),
    (103, 21, 7, "Rep C", 500, 20, 0, -6, 14),
]
EXPECTED_PARTNER_SUMMARY = [
    (101, 7, 7, "Rep A", 0, 0, 6, 0, 6),
    (102, 20, 7, "Rep B", 600, 24, 0, -8.4, 15.6),
    (103, 21, 7, "Rep C", 0, 0, 0, 0, 0),
    (105, 22, 0, "Rep E", 200, 8, 0, 0, 8),
]


@dataclass
class Order:
    """A test order. By default, sample_id is 1000 + order_id and patient_id is 500 + order_id."""

    order_id: int
    customer_id: int | None
    users: list[int | None]
    amounts: tuple[int, ...] = ()
    currency: str = "usd"
    method: str = "card"
    barcode: str | None = None
    note: str | None = None

    def __post_init__(self) -> None:
        self.sample_id, self.patient_id = 1000 + self.order_id, 500 + self.order_id


class ExampleMonth:
    """Builder for the month's source tables. Tests override the data they need, then call write()."""

    def __init__(self) -> None:
        orders = [
            Order(1, 1, [102], (1000, -100)),
            Order(2, 2, [102], (1000,), currency="EUR"),
            Order(3, 1, [103], (500,)),
            Order(4, 1, [101], (100,)),
            Order(5, 1, [101], (300, -50)),
            Order(6, 3, [101], (-200,)),
            Order(7, 1, [102], (999,), note="Redraw"),
            Order(8, 9, [102], (400,)),
            Order(9, 1, [101], (100,), currency="xxx"),
            Order(10, 1, [None], (100,)),
            Order(11, 1, [101], (250,)),
            Order(12, 1, [101]),
            Order(21, 1, [102], method="partner", barcode="B21"),
            Order(22, 2, [105], method="Partner", barcode="B22"),
            Order(23, 1, [105], method="partner", barcode="B23"),
            Order(24, 1, [105], method="partner"),
            Order(25, 3, [105], method="partner", barcode="B25"),
            Order(26, 9, [105], method="partner", barcode="B26"),
            Order(27, 1, [105], method="partner", barcode="B27", note="redraw"),
        ]
        self.orders = {order.order_id: order for order in orders}
        self.orders[7].sample_id = 1001
        self.orders[11].patient_id = None
        self.samples = {order.sample_id for order in orders}
        # Columns: charge, amount, created, deleted, received
        self.other_payments = [
            (12, 100, DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP),
            (12, 100, "2026-03-01 00:00:00", None, "2026-03-01 00:00:00"),
        ]
        self.staff = {
            101: ("Rep A", "sales", 7),
            102: ("Rep B", "sales", 20),
            103: ("Rep C", "Sales", 21),
            104: ("Rep D", "sales", 13),
            105: ("Rep E", "sales", 22),
        }
        self.rules = [
            (1, 20, None, 25, 7),
            (2, 20, None, 10, 0),
            (3, 20, 2, 50, 7),
            (4, 21, None, 10, 7),
            (5, 21, None, 20, 13),
        ]
        self.attributes = [
            (1, 1, "consultationFee", "99"),
            (2, 1, "consultationFee", "30"),
            (3, 1, "conciergeFee", "20"),
        ]
        self.payloads = [
            (1, "cache", None, None, '{"B21": 600, "B26": "NA"}'),
            (2, "service", "B22", 503, "try later"),
            (3, "service", "B22", 200, '{"77": 250}'),
            (4, "service", "B25", 200, "-50"),
            (5, "service", "B26", 200, "75"),
        ]

    def write(self, output_dir: Path) -> str:
        orders = self.orders.values()
        payments = [
            (o.order_id, amount, DEFAULT_TIMESTAMP, None, DEFAULT_TIMESTAMP)
            for o in orders
            for amount in o.amounts
        ]
        return write_tables(
            output_dir,
            payments=[
                (n, *payment)
                for n, payment in enumerate(payments + self.other_payments)
            ],
            charges=[(o.order_id, o.order_id, o.currency) for o in orders],
            order_header=[
                (
                    o.order_id,
                    o.sample_id,
                    o.customer_id,
                    o.patient_id,
                    DEFAULT_TIMESTAMP,
                )
                + (o.method, o.barcode, o.note)
                for o in orders
            ],
            order_owner=[(o.order_id, user_id) for o in orders for user_id in o.users],
            order_items=[
                (1, 100, 20),
                (1, 101, 30),
                (2, 30001),
                (2, 30003),
                (4, 30003, 10),
                (5, 30500),
                (6, 30001),
            ],
            order_attributes=self.attributes,
            customers=[
                (1, "Clinic", "One"),
                (2, "Clinic", "Two"),
                (3, "Solo"),
                (9, "Test", "Account"),
            ],
            samples=[(sample_id,) for sample_id in self.samples],
            staff=[(user_id, *fields) for user_id, fields in self.staff.items()],
            split_rules=self.rules,
            exclusion_lists=[("sandbox_customer", " 9.0")],
            profit_payloads=self.payloads,
        )
