"""Tests that operators tolerate invalid UTF-8. The malformed texts are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from earnmark.llm import pieces, pii
from earnmark.llm.quality import fit_quality
from earnmark.llm.toxicity import fit_toxicity
from tests.helpers import plain
from tests.llm.helpers import random_text, table

MALFORMED_BYTES = b"caf\xe9 \xff a@ex.org cut \xc3"
REPAIRED_TEXT = MALFORMED_BYTES.decode(errors="replace")


def make_raw_documents(spark, texts):
    df = table(spark, enumerate(texts), doc_id=pa.int64(), text=pa.binary())
    return df.withColumn("text", F.col("text").cast("string"))


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_classifiers_treat_malformed_text_as_repaired(spark, fit):
    rng = random.Random(0)
    texts = [
        random_text(rng, 20).encode() + MALFORMED_BYTES * (n % 2) for n in range(60)
    ]
    labels_df = table(
        spark, [(n, n % 2) for n in range(60)], doc_id=pa.int64(), label=pa.int32()
    )
    model = fit(make_raw_documents(spark, texts), labels_df, max_examples=100)
    scored_df = model.score(
        make_raw_documents(spark, [MALFORMED_BYTES, REPAIRED_TEXT.encode(), texts[0]])
    )
    malformed, repaired, negative = (
        score for _, score in plain(scored_df, "doc_id", "score")
    )
    assert malformed == repaired > negative


def test_encoding_and_redaction_treat_malformed_text_as_repaired(spark):
    text = F.col("text")
    model = pieces.PieceModel.load()
    result_df = make_raw_documents(
        spark, [MALFORMED_BYTES, REPAIRED_TEXT.encode()]
    ).select(
        pieces.decode(pieces.encode(text, model), model).alias("decoded"),
        pieces.encoded_length(text, model).alias("length"),
        pieces.encode_and_verify(text, model).alias("verified"),
        pii.redact(text, pii.find_pii(text)).alias("redacted"),
    )
    malformed, repaired = result_df.collect()
    assert malformed == repaired and malformed.decoded == REPAIRED_TEXT
    assert malformed.redacted == REPAIRED_TEXT.replace("a@ex.org", "<EMAIL>")
