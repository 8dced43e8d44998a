"""Tests for parsing cache files and service responses.

All payloads are synthetic, and many are deliberately malformed.
"""

import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from earnmark.plans.profit_cache import profit_cache_import, profit_reply_parse
from tests.helpers import plain, write_tables

EXPECTED_BY_RESPONSE = {
    "12.5": ("bare", "12.5"),
    " -1.25e2\n": ("bare", "-125"),
    "1e400": ("bare", None),
    '{"result": 1, "data": 2}': ("named", "2"),
    '{"data": null, "profit": "3.5"}': ("named", "3.5"),
    '{"labProfit": 0, "result": 9}': ("named", "0"),
    '{"profit": 1, "profit": 2}': ("named", "2"),
    '{"data": 1, "data": null, "result": 3}': ("named", "3"),
    '{"d\\u0061ta": "\\u0034"}': ("named", "4"),
    '{"data": 12345678901234.123456785}': ("named", "12345678901234.12345679"),
    '{"data": 99999999999999.999999995}': ("named", None),
    '{"data": 1e-999999999}': ("named", "0"),
    '{"data": 0e99}': ("named", "0"),
    '{"data": "bad", "profit": 1}': ("named", None),
    '{"data": {"profit": 1}}': ("named", None),
    '{"data": true}': ("named", None),
    '{"data": "NaN"}': ("named", None),
    '{"data": " 1"}': ("named", None),
    '{"data": "01"}': ("named", None),
    '{"77": 250}': ("single", "250"),
    '{"a": 1, "a": 2}': ("single", "2"),
    '{"data": null}': ("single", None),
    '{"msg": "x\\": 5", "Data": 4, "ok": true, "lines": [1]}': ("only_numeric", "4"),
    '{"trace": "' + "a: 1, \\n" * 20_000 + '", "net": 6}': ("only_numeric", "6"),
}
UNKNOWN_SHAPE_BODIES = [
    '{"a": 1, "b": 2}',
    "{}",
    "[1]",
    '[{"a": 1}]',
    '"12.5"',
    "null",
    "true",
    "NaN",
    "",
    None,
]
MALFORMED_BODIES = [
    '{"a": 1',
    '{"a": 1,}',
    "{'a': 1}",
    '{"a": 01}',
    '{"a": NaN}',
    "{1: 2}",
    "012",
]
TRAILING_TEXT_BODIES = [
    '{"a": 1} x',
    '{"a": 1}{"a": 1}',
    '{"a": 1},{"seal": "0"}]',
    '{"a": 1}]',
]


def parse_with_spark(spark, folder, bodies):
    payloads = [(n, "service", "B", 200, body) for n, body in enumerate(bodies)]
    rows = profit_reply_parse(
        spark, write_tables(folder, profit_payloads=payloads)
    ).collect()
    return {bodies[row.payload_id]: (row.shape, row.profit) for row in rows}


def test_parses_each_response_shape(spark, tmp_path):
    expected = {
        body: (shape, text and Decimal(text))
        for body, (shape, text) in EXPECTED_BY_RESPONSE.items()
    }
    expected |= dict.fromkeys(
        UNKNOWN_SHAPE_BODIES + MALFORMED_BODIES + TRAILING_TEXT_BODIES,
        ("unknown", None),
    )
    assert parse_with_spark(spark, tmp_path, list(expected)) == expected


def parse_with_json_module(body):
    def parse_amount(value):
        if isinstance(value, str) and re.fullmatch(
            r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", value
        ):
            value = Decimal(value)
        if isinstance(value, Decimal) and value.copy_abs() < Decimal(
            "99999999999999.999999995"
        ):
            return value.quantize(Decimal("1e-8"), ROUND_HALF_UP)
        return None

    try:
        response = json.loads(
            body, parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    except ValueError:
        return "unknown", None
    if isinstance(response, Decimal):
        return "bare", parse_amount(response)
    fields = response if isinstance(response, dict) else {}
    named_values = [
        fields.get(key) for key in ("data", "profit", "labProfit", "result")
    ]
    numeric_values = [
        value for value in fields.values() if parse_amount(value) is not None
    ]
    candidates = [("named", value) for value in named_values if value is not None]
    candidates += [("single", value) for value in fields.values() if len(fields) == 1]
    candidates += [
        ("only_numeric", value) for value in numeric_values if len(numeric_values) == 1
    ]
    shape, value = next(iter(candidates), ("unknown", None))
    return shape, parse_amount(value)


def generate_random_body(rng):
    keys = [
        '"data"',
        '"profit"',
        '"labProfit"',
        '"result"',
        '"a"',
        '"b:1"',
        '"\\""',
        '""',
    ]
    integer_part = rng.randrange(-(10**15), 10**15) // 10 ** rng.randrange(15)
    number = f"{integer_part}.{rng.randrange(10**10)}"
    values = [number, f'"{number}"', "7e-2", "0", "null", "true"]
    values += ['"x: 1"', '[1, {"a": 2}]', '"\\\\"']
    fields = [
        f"{rng.choice(keys)} : {rng.choice(values)}" for _ in range(rng.randrange(4))
    ]
    body = "{" + ",".join(fields) + "}" if rng.random() < 0.9 else rng.choice(values)
    if rng.random() < 0.5:
        position = rng.randrange(len(body) + 1)
        mutation = rng.choice(["", *'{}[]",:.-+0 \\\n'])
        body = body[:position] + mutation + body[position + rng.randrange(2) :]
    return body


def test_parser_matches_json_module_on_fuzzed_responses(spark, tmp_path):
    rng = random.Random(7)
    bodies = [generate_random_body(rng) for _ in range(5000)]
    assert parse_with_spark(spark, tmp_path, bodies) == {
        body: parse_with_json_module(body) for body in bodies
    }


CACHE_PAYLOADS = [
    '{"B1": 10.5, "B2": "NA", "B1": 11, "B3": 1, "B4": 4, "b1": "2.50"}',
    '{"B3": 2, "B\\u0033": null, "B5": "pending", "B6": "na"}',
    '{"B4": 5, "B7": 1',
]
EXPECTED_CACHE_ENTRIES = [
    ("B1", 11, False),
    ("B2", None, True),
    ("B3", None, False),
    ("B4", 4, False),
    ("B5", None, False),
    ("B6", None, False),
    ("b1", 2.5, False),
]


def test_cache_import_keeps_latest_entry_and_quarantines_truncated_file(
    spark, tmp_path, settings
):
    payloads = [(n, "cache", None, None, body) for n, body in enumerate(CACHE_PAYLOADS)]
    source = write_tables(tmp_path, profit_payloads=reversed(payloads))
    assert plain(profit_cache_import(spark, source, settings)) == EXPECTED_CACHE_ENTRIES
    quarantined_df = spark.read.parquet(f"{settings.output}/quarantine/cache_files")
    assert plain(quarantined_df) == [(2, CACHE_PAYLOADS[2])]


def test_cache_import_handles_missing_and_populated_directory(
    spark, tmp_path, settings
):
    cache_dir = tmp_path / "saved"
    settings = settings.changed(cache_files=str(cache_dir))
    assert profit_cache_import(spark, tmp_path, settings).isEmpty()

    cache_dir.mkdir()
    for n, body in enumerate(CACHE_PAYLOADS):
        (cache_dir / f"cache-{n}.json").write_text(body)
    assert (
        plain(profit_cache_import(spark, tmp_path, settings)) == EXPECTED_CACHE_ENTRIES
    )
