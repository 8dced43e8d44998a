"""Sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnmark.llm.corpus import text_or_empty

MAX_EXAMPLES = 20_000
EXAMPLES_PER_TASK = 4_000
NUM_FOLDS = 5
CALIBRATION_FOLD = 0


def is_held_out() -> Column:
    """Return true for the 20% of ids held out for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``(doc_id, text, label, fold)`` by id hash.

    Only rows of ``labels(doc_id, label)`` with a non-null id and a label of 0 or 1 are used. Ids
    with conflicting labels are dropped, and an id with several texts uses the lexicographically
    largest. Identical texts are assigned to the same fold.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    sampled_labels = consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    # Broadcast the labels, whose size the limit bounds, to avoid shuffling unsampled texts.
    examples = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)).cast("int"))
    )
    return repartition_deterministically(examples, max_examples)


def repartition_deterministically(examples: DataFrame, max_examples: int) -> DataFrame:
    """Partition and sort by id only, so that training is exactly reproducible on any cluster."""
    num_partitions = -(-max_examples // EXAMPLES_PER_TASK)
    return examples.repartition(num_partitions, "doc_id").sortWithinPartitions("doc_id")
