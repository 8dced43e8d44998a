"""From raw documents to the token ids of a cleaned, deduplicated and mixed training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables,
and processes the full output of the previous stage. Every stage except the last returns rows
unmodified and preserves the input schema. Null text is treated as an empty string, and empty
input produces empty output.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from earnmark.llm import exact_dedup, queries, simhash
from earnmark.llm.corpus import read_table
from earnmark.llm.pieces import PieceModel
from earnmark.session import build_session
from earnmark.sources.files import (
    exists,
    literal_glob,
    read_json,
    write_json,
    write_parquet,
)
from earnmark.sources.publishing import recover_interrupted_publish, replacing
from earnmark.sources.store import Store

LINEAGE_FILE = "_lineage.json"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a text-only model trained on the labelled documents in ``sf_dir``."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id (null ids last)."""
    return exact_dedup.drop_exact_duplicates(docs, queries.DEDUP_KEEP_STRATEGY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the row with the smallest id (null ids last)."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of words."""
    return queries.build_training_mixture(docs).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece ids and verify the round trip."""
    return queries.verify_round_trip(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to ``output/<stage>``.

    ``output`` defaults to a new directory under ``spark.checkpoint.dir``. A stage's Parquet output
    is published only once complete, along with its lineage metadata. With ``resume``, a stage is
    skipped if its input is unchanged: the same source files, or the same run of the previous stage.
    """
    # Fail fast if the tokenizer model is missing, although only the last stage needs it.
    PieceModel.load()
    store = Store(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    input_id = _source_fingerprint(spark, sf_dir)
    for name, transform in STAGES:
        lineage_path = store.path(name, LINEAGE_FILE)
        recover_interrupted_publish(spark, store.path(name))
        if not (
            resume
            and exists(spark, lineage_path)
            and read_json(spark, lineage_path)["input"] == input_id
        ):
            with replacing(store, name) as staging_path:
                write_parquet(transform(spark, docs, sf_dir), staging_path)
                lineage = {"input": input_id, "run": uuid.uuid4().hex}
                write_json(spark, f"{staging_path}/{LINEAGE_FILE}", lineage)
        docs = spark.read.parquet(literal_glob(store.path(name)))
        input_id = read_json(spark, lineage_path)["run"]
    return docs


def _source_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Return a checksum of input file paths, sizes and modification times, reading no contents."""
    input_glob = f"{literal_glob(str(sf_dir))}/{{documents,labels}}.parquet"
    files = spark.read.load(input_glob, "binaryFile", recursiveFileLookup=True)
    checksum = "sum(CAST(xxhash64(path, length, modificationTime) AS decimal(28,0)))"
    return str(files.selectExpr(checksum).first()[0])


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="folder for the result of each stage")
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages already stored"
    )
    args = parser.parse_args()
    encoded = run(build_session(), args.source, args.output, args.resume)
    encoded.selectExpr("count(*) AS documents", "sum(n_pieces) AS tokens").show()


if __name__ == "__main__":
    main()
