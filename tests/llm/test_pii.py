"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from earnmark.llm.pii import find_pii, redact
from earnmark.llm.queries import personal_data
from tests.helpers import to_multiset
from tests.llm.helpers import EDGE_CASE_ROWS, documents


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    weighted_digits = [
        n * (1 + i % 2) for i, n in enumerate(extract_digits(match)[::-1])
    ]
    return (
        14 <= len(weighted_digits) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted_digits) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_row(doc_id, text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in REFERENCE_DETECTORS]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def evaluate_expression(spark, expression, texts):
    rows = documents(spark, enumerate(texts)).select("doc_id", expression).collect()
    return [value for _, value in sorted(rows)]


def test_query_matches_reference_regexes_on_fuzzed_texts(spark, tmp_path):
    parts = [
        "a.b@ex.org",
        "@",
        "_x",
        ".",
        "-",
        " ",
        "+",
        "10.0.0.1",
        "256",
        "0007",
        "😀",
        "é",
        "\n",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (555) 010-0199",
        "(",
        "x.y",
        "٣",
    ]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randrange(40)))) for n in range(1500)
    ] + EDGE_CASE_ROWS
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = personal_data(spark, tmp_path).drop("top_score").collect()
    assert to_multiset(actual) == to_multiset(reference_row(*row[:2]) for row in rows)
    assert all(sum(row[col_index] for row in actual) > 100 for col_index in range(1, 5))


def test_checksum_validation_and_context_scoring(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": [("iban", 4, 31, 0.7)],
        "IBAN: DE89370400440532013000": [("iban", 6, 28, 1.0)],
        "IBAN: DE88370400440532013000": [],
        "Visa 4111111111111111": [("card", 5, 21, 1.0)],
        "4111111111111111 is the tracking code": [("card", 0, 16, 0.4)],
        f"Visa{' ' * 40}4111111111111111": [("card", 44, 60, 0.7)],
        "version 1.2.3.4": [("ip", 8, 15, 0.3)],
        "SSN 078-05-1120": [("ssn", 4, 15, 0.6)],
        "SSN 666-05-1120": [],
        "see 078-05-1120": [],
        "routing 123456780": [("routing", 8, 17, 0.6)],
        "routing 123456781": [],
    }
    assert evaluate_expression(spark, find_pii(F.col("text")), cases) == list(
        cases.values()
    )


def test_long_runs_and_many_matches_avoid_stack_overflow_and_quadratic_time(spark):
    runs = ["a" * 300_000, "7" * 300_000, "1 " * 150_000, "a@b" + ".c" * 150_000]
    spans = evaluate_expression(
        spark, find_pii(F.col("text")), [*runs, "1.1.1.1," * 20_000]
    )
    assert list(map(len, spans)) == [0, 0, 0, 1, 20_000]
    assert spans[-1][-1][:3] == ("ip", 159_992, 159_999)


def test_redaction_replaces_spans_and_merges_overlaps(spark):
    cases = {
        "😀 a@ex.org, 10.0.0.1": "😀 <EMAIL>, <IP>",
        "x10.0.0.1_10.0.0.2@ex.org!": "<EMAIL>!",
        "\ufeffa@ex.org\ufeff": "\ufeff<EMAIL>\ufeff",
        "é1.1.1.1" * 60_000: "é<IP>" * 60_000,
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    text = F.col("text")
    assert evaluate_expression(spark, redact(text, find_pii(text)), cases) == list(
        cases.values()
    )
    assert evaluate_expression(spark, find_pii(text), []) == []
