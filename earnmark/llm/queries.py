"""Queries that run each operator with production parameters on the full tables of a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.llm import (
    exact_dedup,
    mixing,
    pieces,
    pii,
    sharding,
    simhash,
    token_counts,
)
from earnmark.llm.alignment import alignment_statistics
from earnmark.llm.corpus import read_table, text_or_empty
from earnmark.llm.examples import is_held_out
from earnmark.llm.manifest import build_manifest
from earnmark.llm.neighbours import find_nearest_neighbours
from earnmark.llm.quality import fit_quality
from earnmark.llm.substring_dedup import remove_duplicate_substrings
from earnmark.llm.toxicity import ToxicityModel, fit_toxicity
from earnmark.llm.vocabularies import (
    ByteLevelTokenizer,
    PieceTokenizer,
    resolve_tokenizer_path,
)
from earnmark.runtime import stage

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
DEDUP_KEEP_STRATEGY = "largest"
QUERY_SAMPLE_INTERVAL = 100
SOURCE_WEIGHTS = (3, 1, 2)
MIXTURE_SCALE = 1.5
MAX_COPIES = 2
NUM_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")
MIN_REPEAT_BYTES = 50
BYTE_LEVEL_MODEL = "byte_bpe_50k.json"


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality and flag those held out from training."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, _read_training_labels(spark, folder, "quality"))
    return _verdicts(model.score(docs), QUALITY_THRESHOLD)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    docs = read_table(spark, folder, "documents")
    components = simhash.find_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    scored = train_toxicity_model(spark, folder).score(
        read_table(spark, folder, "documents")
    )
    return _verdicts(scored, TOXICITY_THRESHOLD)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member is kept."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, folder, "documents"), DEDUP_KEEP_STRATEGY
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding among all embeddings."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    return build_training_mixture(read_table(spark, folder, "documents")).plan()


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document to a shard, balancing row counts and source proportions."""
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return sharding.assign_shards(stage(records), NUM_SHARDS).selectExpr(
        *("doc_id", "size", "text_crc32", "'rows' AS law", "shard", "slot"),
        *("int(NULL) AS grown_shard", "source"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count, list and score the PII spans in every document."""

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", pii.find_pii(F.col("text")).alias("found")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found")).alias("spans"),
        F.array_max("found.score").alias("top_score"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into SentencePiece ids and check that they decode to its text."""
    return verify_round_trip(read_table(spark, folder, "documents"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents of each encoded length and the tokens kept at that context limit."""
    length = pieces.encoded_length(F.col("text"), pieces.PieceModel.load())
    return token_counts.length_histogram(read_table(spark, folder, "documents"), length)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove substrings that occur in an earlier document and summarize the result per document."""
    return remove_duplicate_substrings(
        read_table(spark, folder, "documents"), MIN_REPEAT_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def tokenizer_alignment(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and compute alignment weights."""
    byte_tokenizer = ByteLevelTokenizer.load(
        resolve_tokenizer_path(BYTE_LEVEL_MODEL, tokenizer_folder)
    )
    piece_tokenizer = PieceTokenizer.load(
        resolve_tokenizer_path(pieces.DEFAULT_MODEL, tokenizer_folder)
    )
    return alignment_statistics(
        read_table(spark, folder, "documents"), byte_tokenizer, piece_tokenizer
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a root hash over all documents and an inclusion proof for each one."""
    return build_manifest(read_table(spark, folder, "documents"))


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    docs = read_table(spark, folder, "documents")
    return fit_toxicity(docs, _read_training_labels(spark, folder, "toxic"))


def build_training_mixture(docs: DataFrame) -> mixing.Mixture:
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.balance_sources(docs, weights, MIXTURE_SCALE, MAX_COPIES)


def verify_round_trip(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, piece_ids, n_pieces, decodes_exactly)`` per row. Null text is empty."""
    encoded = pieces.encode_and_verify(F.col("text"), pieces.PieceModel.load())
    return docs.select("doc_id", encoded.alias("encoded")).selectExpr(
        "doc_id",
        "encoded.piece_ids",
        "bigint(size(encoded.piece_ids)) AS n_pieces",
        "encoded.decodes_exactly",
    )


def _read_training_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return labels.select("doc_id", F.col(column).alias("label"))


def _verdicts(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
