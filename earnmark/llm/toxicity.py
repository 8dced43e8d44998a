"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The features are the densities of several lexicons, the proximity of their words to second-person
pronouns, and the rates of capitals, punctuation and obfuscation. One lexicon is a fixed list of
insults. The others are learnt from the examples, as whole words and as stems, so they cover any
labelled language.

Training features are computed out of fold, from lexicons learnt without the example's own fold, so
they reflect how the lexicons perform on unseen text. Calibration uses a fold held out from the trees.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnmark.llm.batches import (
    WordBatch,
    hash_to_bucket,
    hash_strings,
    list_array,
    iter_text_chunks,
)
from earnmark.llm.corpus import text_or_empty, sanitize_utf8
from earnmark.llm.examples import (
    CALIBRATION_FOLD,
    NUM_FOLDS,
    MAX_EXAMPLES,
    repartition_deterministically,
    sample_labelled_examples,
)
from earnmark.llm.parameters import read_parameters, write_parameters
from earnmark.runtime import stage, union_all

# Common English insults and profanity.
INSULTS = """
    asshole bastard bitch cretin dickhead dumb dumbass fuck fucker fucking idiot idiots imbecile
    jackass jerk loser losers moron morons prick scum scumbag shit slut stupid twat wanker whore
""".split()
# Second-person words in English, German, French and Spanish.
SECOND_PERSON_WORDS = """
    you your yours yourself yourselves you're u ur
    du dich dir dein deine euch euer
    tu toi ton tes vous votre vos
    tú tus usted ustedes vosotros
""".split()
# Maps leetspeak characters to the letters they replace.
LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi"))
PUNCTUATION = "!\"#%&'()*,-./:;<>?[]_{|}~¡¿«»“”„‘’…"
# Matches a digit or symbol between letters, or letters spelled out with separators.
OBFUSCATION_PATTERN = r"\pL[0-9@$!*#%]+\pL|(?:^|\PL)(?:\pL[._-]){3}\pL"

PROXIMITY_WINDOW_WORDS = 4
# Lexicon density is also measured over a sliding window of this many words.
PASSAGE_WORDS = 192
STEM_LENGTHS = (4, 6)
# An example casts one vote for a stem per distinct word with that stem, capped at this value.
VOTES_PER_EXAMPLE = 4
# Terms are hashed to this many bits, which bounds the lexicon size without dropping any term.
TERM_BITS = 22
# Each threshold defines a learnt lexicon: the terms with at least this share of votes from toxic
# examples, after smoothing with PRIOR_VOTES pseudo-counts split by the overall class balance.
TOXIC_SHARE_THRESHOLDS = (0.5, 0.7, 0.85)
PRIOR_VOTES = 2
# Number of evenly spaced, perfectly calibrated points added to the calibration data as a prior.
# With few examples, they stop a single one from pulling a whole range of scores to 0 or 1.
PRIOR_POINTS = 41
# Weight of the raw probability in the score, to preserve ranking where the calibration is flat.
TIE_BREAK_WEIGHT = 1e-3


@dataclass(frozen=True)
class Lexicons:
    insults: Sequence[str]
    # Hashed words and stems, and the number of TOXIC_SHARE_THRESHOLDS that each meets.
    terms: np.ndarray
    grades: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    lexicons: Lexicons
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    toxic_share: float

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add a column with the probability that each row's full ``text`` is toxic.

        The score depends only on the text. Null is treated as the empty string, whose features are
        all 0, and invalid UTF-8 is replaced with U+FFFD. A model without trees gives every text the
        toxic share of the training examples. Each text must fit in memory. Duplicate rows are kept,
        empty input gives empty output, and the only existing column overwritten is ``column``.
        """
        if self.trees is None:
            return docs.withColumn(column, F.lit(self.toxic_share))
        features_col, raw_col, calibrated_col = (uuid.uuid4().hex for _ in range(3))
        features_df = docs.withColumn(
            features_col, dense_features(text_or_empty(), self.lexicons)
        )
        calibrator = (
            self.calibration.copy()
            .setFeaturesCol(raw_col)
            .setPredictionCol(calibrated_col)
        )
        scored_df = calibrator.transform(
            _add_raw_probability(self.trees, features_df, features_col, raw_col)
        )
        score = F.col(calibrated_col) + TIE_BREAK_WEIGHT * (
            F.col(raw_col) - F.col(calibrated_col)
        )
        return scored_df.withColumn(column, score).drop(
            features_col, raw_col, calibrated_col
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, unchanged and including duplicates."""
        score_col = uuid.uuid4().hex
        return (
            self.score(docs, score_col)
            .filter(F.col(score_col) < threshold)
            .drop(score_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, so that later documents can be scored consistently."""
        write_parameters(
            spark,
            f"{path}/lexicons",
            insults=np.array(self.lexicons.insults, str),
            terms=self.lexicons.terms,
            grades=self.lexicons.grades,
            toxic_share=np.array([self.toxic_share]),
        )
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
            self.calibration.save(f"{path}/calibration")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        params = read_parameters(spark, f"{path}/lexicons")
        lexicons = Lexicons(
            params["insults"].tolist(), params["terms"], params["grades"]
        )
        toxic_share = params["toxic_share"].item()
        if toxic_share in (0, 1):
            return cls(lexicons, None, None, toxic_share)
        trees = GBTClassificationModel.load(f"{path}/trees")
        calibration = IsotonicRegressionModel.load(f"{path}/calibration")
        return cls(lexicons, trees, calibration, toxic_share)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    insults: Sequence[str] = INSULTS,
    trees: int = 20,
    depth: int = 2,
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` of ``labels(doc_id, label)``, where 1 is toxic.

    See `sample_labelled_examples` for how nulls and duplicates are handled. Unless both classes
    are present the model has no trees, and with no examples at all it always scores 0.
    """
    examples_df = stage(sample_labelled_examples(docs, labels, max_examples))
    is_training = F.col("fold") != CALIBRATION_FOLD
    toxic_share = (
        examples_df.filter(is_training).select(F.avg("label")).first()[0] or 0.0
    )
    *out_of_fold_lexicons, lexicons = _learn_lexicons(examples_df, toxic_share, insults)
    if toxic_share in (0, 1):
        return ToxicityModel(lexicons, None, None, toxic_share)

    fold_dfs = (
        examples_df.filter(F.col("fold") == fold).select(
            "doc_id",
            "fold",
            "label",
            dense_features(F.col("text"), fold_lexicons).alias("features"),
        )
        for fold, fold_lexicons in enumerate(out_of_fold_lexicons)
    )
    features_df = stage(
        repartition_deterministically(union_all(fold_dfs), max_examples)
    )
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        maxBins=128,
        minInstancesPerNode=3,
        stepSize=0.3,
        seed=0,
    )
    gbt_model = classifier.fit(features_df.filter(is_training))
    predictions_df = _add_raw_probability(
        gbt_model, features_df.filter(~is_training), "features", "vote"
    )
    return ToxicityModel(
        lexicons, gbt_model, _fit_calibrator(predictions_df), toxic_share
    )


def dense_features(text: Column, lexicons: Lexicons) -> Column:
    """Return the output of `extract_features` as a vector column."""

    @F.arrow_udf("array<double>")
    def toxicity_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            matrix = np.column_stack([*extract_features(texts, lexicons).values()])
            yield list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))

    return array_to_vector(toxicity_features(sanitize_utf8(text)))


def extract_features(texts: pa.Array, lexicons: Lexicons) -> dict[str, np.ndarray]:
    """Compute the features of a batch of texts, keyed by feature name.

    All features are rates, so that incidental matches do not accumulate in long texts. To keep
    length from diluting abuse, a lexicon's density is at least that of its densest passage, minus
    the matches expected by chance at the rate of the remaining text. Repeat densities exclude the
    first match, which may also be incidental in a short text.
    """
    words = WordBatch.of(texts)
    normalized = _normalize_words(words.distinct)
    grade_by_term = np.zeros(2**TERM_BITS, np.int8)
    grade_by_term[lexicons.terms] = lexicons.grades
    lexicon_masks = {"insults": _is_in_word_list(normalized, lexicons.insults)}
    for kind, hashes in _hash_terms(normalized).items():
        grades = grade_by_term[hash_to_bucket(hashes, TERM_BITS)]
        lexicon_masks |= {
            f"{kind}_{share}": grades > n
            for n, share in enumerate(TOXIC_SHARE_THRESHOLDS)
        }

    def sum_by_text(per_word: np.ndarray | pa.Array) -> np.ndarray:
        return words.total(np.asarray(per_word)[words.code])

    num_words = np.maximum(words.total(np.ones(len(words.code))), 1)
    num_chars = np.maximum(sum_by_text(pc.utf8_length(words.distinct)), 1)
    features = {}
    for name, is_member in lexicon_masks.items():
        matches = sum_by_text(is_member)
        max_matches = _max_matches_per_passage(words, is_member)
        expected = (matches - max_matches) * PASSAGE_WORDS / num_words
        excess = max_matches - expected - np.sqrt(2 * expected * np.log(num_words))
        for kind, discount in (("density", 0), ("repeat_density", 1)):
            density = np.maximum(
                (matches - discount) / num_words, (excess - discount) / PASSAGE_WORDS
            )
            features[f"{name}_{kind}"] = np.maximum(density, 0)
    is_second_person = _is_in_word_list(normalized, SECOND_PERSON_WORDS)
    in_lexicon = np.logical_or.reduce([*lexicon_masks.values()])
    nearby_matches = words.total(
        in_lexicon[words.code]
        & _is_near_marked_word(words, is_second_person[words.code])
    )
    return features | {
        "second_person_density": sum_by_text(is_second_person) / num_words,
        "density_near_second_person": nearby_matches / num_words,
        "share_near_second_person": nearby_matches
        / np.maximum(sum_by_text(in_lexicon), 1),
        "capital_rate": sum_by_text(pc.count_substring_regex(words.distinct, r"\p{Lu}"))
        / num_chars,
        "shouting_rate": sum_by_text(pc.utf8_is_upper(words.distinct)) / num_words,
        "punctuation_rate": sum_by_text(
            pc.count_substring_regex(words.distinct, r"\pP")
        )
        / num_chars,
        "exclamation_rate": sum_by_text(pc.count_substring(words.distinct, "!"))
        / num_chars,
        "obfuscation_rate": sum_by_text(
            pc.match_substring_regex(words.distinct, OBFUSCATION_PATTERN)
        )
        / num_words,
    }


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, strip surrounding punctuation and replace leetspeak with letters."""
    normalized = pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)
    for leet_char, letter in LEETSPEAK_MAP.items():
        normalized = pc.replace_substring(normalized, leet_char, letter)
    return normalized


def _hash_terms(normalized: pa.Array) -> dict[str, np.ndarray]:
    stems = {n: pc.utf8_slice_codeunits(normalized, 0, n) for n in STEM_LENGTHS}
    stem_hashes = {
        f"stems_{n}": hash_strings(stem, seed=n) for n, stem in stems.items()
    }
    return {"words": hash_strings(normalized), **stem_hashes}


def _term_votes(texts: pa.Array) -> pa.ListArray:
    words = WordBatch.of(texts)
    normalized = _normalize_words(words.distinct).dictionary_encode()
    unique_pairs = np.unique(
        words.owner << 32 | normalized.indices.to_numpy()[words.code]
    )
    text_idx, word_idx = np.divmod(unique_pairs, 2**32)
    term_hashes = (
        (text_idx, hashes[word_idx])
        for hashes in _hash_terms(normalized.dictionary).values()
    )
    return words.buckets(term_hashes, TERM_BITS, VOTES_PER_EXAMPLE)


def _is_in_word_list(normalized: pa.Array, word_list: Sequence[str]) -> np.ndarray:
    return np.asarray(
        pc.is_in(normalized, _normalize_words(pa.array(word_list, pa.string())))
    )


def _max_matches_per_passage(words: WordBatch, is_member: np.ndarray) -> np.ndarray:
    """Return each text's maximum number of matches in any window of PASSAGE_WORDS words."""
    match_idx = np.flatnonzero(is_member[words.code])
    # Offset the texts by one window each, so that no window spans two texts.
    positions = match_idx + words.owner[match_idx] * PASSAGE_WORDS
    max_matches = np.zeros(words.text_count, np.int64)
    window_counts = np.searchsorted(positions, positions + PASSAGE_WORDS) - np.arange(
        len(match_idx)
    )
    np.maximum.at(max_matches, words.owner[match_idx], window_counts)
    return max_matches


def _is_near_marked_word(words: WordBatch, is_marked: np.ndarray) -> np.ndarray:
    """Flag the word occurrences within PROXIMITY_WINDOW_WORDS of a marked one in the same text."""
    marked_idx = np.flatnonzero(is_marked)[:, None]
    window_idx = np.clip(
        marked_idx + np.arange(-PROXIMITY_WINDOW_WORDS, PROXIMITY_WINDOW_WORDS + 1),
        0,
        len(is_marked) - 1,
    )
    is_near = np.zeros_like(is_marked)
    is_near[window_idx[words.owner[window_idx] == words.owner[marked_idx]]] = True
    return is_near


def _learn_lexicons(
    examples_df: DataFrame, toxic_share: float, insults: Sequence[str]
) -> list[Lexicons]:
    """Return the out-of-fold lexicons for each fold, followed by those learnt from all folds."""

    @F.arrow_udf("array<int>")
    def term_votes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_term_votes, iter_text_chunks(batches))

    def compute_grade(held_out_fold: int) -> Column:
        label = F.when(F.col("fold") != held_out_fold, F.col("label"))
        toxic_votes = F.count_if(label == 1) + PRIOR_VOTES * toxic_share
        share = toxic_votes / (F.count(label) + PRIOR_VOTES)
        return sum(
            (share >= threshold).cast("tinyint") for threshold in TOXIC_SHARE_THRESHOLDS
        )

    terms = term_votes(sanitize_utf8(F.col("text")))
    votes_df = examples_df.select("fold", "label", F.explode_outer(terms).alias("term"))
    grades_df = votes_df.groupBy("term").agg(
        F.array(*map(compute_grade, range(NUM_FOLDS + 1))).alias("grades")
    )
    lexicon_table = grades_df.filter(
        "term IS NOT NULL AND array_max(grades) > 0"
    ).toArrow()
    grades = (
        pc.list_flatten(lexicon_table["grades"]).to_numpy().reshape(-1, NUM_FOLDS + 1)
    )
    return [
        Lexicons(insults, lexicon_table["term"].to_numpy(), column.copy())
        for column in grades.T
    ]


def _fit_calibrator(predictions_df: DataFrame) -> IsotonicRegressionModel:
    prior_df = predictions_df.sparkSession.range(0, PRIOR_POINTS, 1, 1).selectExpr(
        f"id / {PRIOR_POINTS - 1} AS vote", "vote AS label"
    )
    # Most non-toxic examples share the same raw probability, so aggregate ties before the sort.
    grouped = prior_df.union(predictions_df[prior_df.columns]).groupBy("vote")
    points_df = stage(
        grouped.agg(F.avg("label").alias("label"), F.count("*").alias("weight"))
    )
    return IsotonicRegression(featuresCol="vote", weightCol="weight").fit(points_df)


def _add_raw_probability(
    trees: GBTClassificationModel, rows: DataFrame, features_col: str, output_col: str
) -> DataFrame:
    """Add the GBT model's uncalibrated probability as ``output_col``."""
    model = trees.copy().setFeaturesCol(features_col).setProbabilityCol(output_col)
    predictions_df = model.setRawPredictionCol("").setPredictionCol("").transform(rows)
    return predictions_df.withColumn(output_col, vector_to_array(F.col(output_col))[1])
