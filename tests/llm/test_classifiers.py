"""Unit tests and held-out accuracy tests for the quality and toxicity classifiers."""

import random
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import xxhash

from earnmark.llm import quality, toxicity
from earnmark.llm.examples import sample_labelled_examples
from earnmark.llm.queries import quality_scores, train_toxicity_model, toxicity_scores
from tests.helpers import to_multiset, plain
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    random_text,
    table,
)


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), label=pa.int32())


def save_and_reload(spark, model, folder):
    model.save(spark, f"{folder}/model")
    return type(model).load(spark, f"{folder}/model")


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(quality_scores, "quality", 0.3), (toxicity_scores, "toxic", 0.5)],
)
def test_classifies_held_out_rows_without_label_leakage(
    spark, supplied, tmp_path, query, label, threshold
):
    scores = query(spark, supplied).toPandas()
    labels_pdf = pq.read_table(f"{supplied}/labels.parquet").to_pandas()
    assert (
        scores.held_out == [zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id]
    ).all()
    assert scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= threshold)).all()
    held_out = scores[scores.held_out].merge(labels_pdf)
    positives, negatives = (
        held_out.score[held_out[label] == value].to_numpy() for value in (1, 0)
    )
    assert (held_out.predicted == held_out[label]).mean() >= 0.95
    assert (1 + np.sign(positives[:, None] - negatives).mean()) / 2 >= 0.9

    # Scores must not depend on held-out labels, non-text columns or row order.
    labels_pdf.loc[labels_pdf.doc_id.isin(held_out.doc_id), label] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    docs = pq.read_table(f"{supplied}/documents.parquet").to_pandas()
    docs[["doc_id", "text"]][::-1].to_parquet(tmp_path / "documents.parquet")
    assert len(scores) == len(docs)
    assert to_multiset(query(spark, tmp_path).collect()) == to_multiset(
        scores.itertuples(index=False)
    )


def test_sampling_respects_limit_and_drops_invalid_labels(spark):
    docs = documents(spark, [(2, None), *zip([1, 1, 3, 4, 5, None], "abcdef")])
    labels_df = labels(
        spark, [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 7), (None, 1)]
    )
    assert plain(
        sample_labelled_examples(docs, labels_df, 9), "doc_id", "text", "label"
    ) == [
        (1, "b", 1),
        (2, "", 0),
    ]
    assert sample_labelled_examples(docs, labels_df, 1).count() == 1


@pytest.mark.parametrize("fit", [quality.fit_quality, toxicity.fit_toxicity])
def test_trains_on_edge_cases_and_scores_full_text(spark, tmp_path, fit):
    # Synthetic words starting with "zork" mark the positive examples.
    rng = random.Random(0)
    marker = " zorkan zorkel zorkan zorkus"
    rows = [(n, random_text(rng, 40) + marker * (n % 3 == 0)) for n in range(150)]
    label_rows = [(n, int(n % 3 == 0)) for n in range(150)] + [
        (row[0], 0) for row in EDGE_CASE_ROWS
    ]
    model = fit(
        documents(spark, rows + EDGE_CASE_ROWS),
        labels(spark, label_rows),
        max_examples=1000,
    )

    prefix = random_text(rng, 30_000)
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, prefix), (2, prefix + marker * 750)])
    scored_df = model.score(docs)
    assert_columns_preserved(scored_df, docs, replaced=["score"])
    scores = scored_df.select("doc_id", "score").collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= score <= 1 for _, score in scores
    )
    score_by_id = dict(scores)
    assert score_by_id[9001] == score_by_id[9002] == score_by_id[9003]
    assert score_by_id[1] < min(0.5, score_by_id[2] - 0.1)
    assert model.score(docs.limit(0)).isEmpty()

    rescored_df = save_and_reload(spark, model, tmp_path).score(docs)
    assert plain(rescored_df, "doc_id", "score") == plain(scored_df, "doc_id", "score")


@pytest.mark.parametrize(
    ("fit", "label", "expected"),
    [
        (quality.fit_quality, None, 0.5),
        (quality.fit_quality, 1, pytest.approx(0.95, abs=0.04)),
        (toxicity.fit_toxicity, None, 0),
        (toxicity.fit_toxicity, 0, 0),
    ],
)
def test_score_is_constant_when_a_class_is_missing(
    spark, tmp_path, fit, label, expected
):
    docs = documents(spark, [(n, f"text {n}") for n in range(30)])
    model = fit(docs, labels(spark, [(n, label) for n in range(30)]))
    for scorer in (model, save_and_reload(spark, model, tmp_path)):
        assert plain(scorer.score(docs).select("score").distinct()) == [(expected,)]


def make_training_df(spark, rows):
    return table(
        spark, rows, doc_id=pa.int64(), sign=pa.float64(), ngrams=pa.list_(pa.int32())
    )


def test_log_count_ratios_match_known_values(spark):
    training_df = make_training_df(spark, [(1, 1, [0, 1]), (2, 1, [0]), (3, -1, [1])])
    ratios = quality.log_count_ratios(training_df)
    assert ratios[:3] == pytest.approx(
        np.log([(3 / 5) / (1 / 3), (2 / 5) / (2 / 3), 1])
    )


def test_distributed_svm_converges_near_hinge_loss_optimum(spark):
    rng = np.random.default_rng(0)
    has_feature = rng.random((200, 30)) < 0.3
    ratios = rng.normal(size=30)
    signs = np.sign(has_feature @ ratios + rng.normal(size=200))
    rows = [(n, signs[n], np.flatnonzero(has_feature[n])) for n in range(200)]
    training_df = make_training_df(spark, rows).repartition(2, "doc_id")
    weights = quality.fit_linear_svm(training_df, ratios, cost=1.0, max_sweeps=40)

    scaled = (
        has_feature
        * ratios
        / np.linalg.norm(has_feature * ratios, axis=1, keepdims=True)
    )
    signed = signs[:, None] * np.c_[scaled, np.ones(200)]
    gram, duals = signed @ signed.T, np.zeros(200)
    for step in [1 / np.linalg.norm(gram, 2)] * 5000:
        duals = np.clip(duals + step * (1 - gram @ duals), 0, 1)
    lower_bound = duals.sum() - duals @ gram @ duals / 2
    assert (
        weights @ weights / 2 + np.maximum(1 - signed @ weights, 0).sum()
        < 1.05 * lower_bound
    )


def test_svm_raises_when_not_converged(spark):
    training_df = make_training_df(spark, [(1, 1, [0, 1]), (2, 1, [0]), (3, -1, [1])])
    with pytest.raises(ArithmeticError, match="did not converge in 1 sweeps"):
        quality.fit_linear_svm(training_df, np.ones(2), cost=1.0, max_sweeps=1)


def make_edge_case_texts():
    # The insults are synthetic test data.
    words = "you Tu idiot ID10T m0r0n! a.b.c.d zorkan Zorkel, «é» 42 the the ka lo mi ren".split()
    rng = random.Random(0)
    return [
        rng.choice(" \n").join(rng.choices(words, k=n))
        for n in (0, 1, 2, 9, 40, 700, 0, 5)
    ]


def test_quality_scores_match_reference(spark):
    def hash_ngrams(tokens, max_n):
        for start in range(len(tokens)):
            ngram_hash = 0
            for token in tokens[start : start + max_n]:
                ngram_hash = (
                    ngram_hash * int(quality.NGRAM_MULTIPLIER) + token
                ) % 2**64
                yield ngram_hash >> 64 - quality.FEATURE_BITS

    def hash_shape(previous_word, word):
        if previous_word.lower() == word.lower():
            return int(quality.REPEATED_WORD_SHAPE_HASH)
        for pattern, symbol in quality.SHAPE_RULES.items():
            word = regex.sub(pattern, symbol, word)
        return xxhash.xxh64_intdigest(word.encode(), 1)

    def reference_score(words):
        word_hashes = [xxhash.xxh64_intdigest(word.lower().encode()) for word in words]
        indices = list(
            {
                *hash_ngrams(word_hashes, 2),
                *hash_ngrams(list(map(hash_shape, ["", *words], words)), 4),
            }
        )
        margin = (
            ratios[indices] @ weights[indices] / (np.linalg.norm(ratios[indices]) or 1)
            + weights[-1]
        )
        return 1 / (1 + np.exp(-(2 * margin - 0.5)))

    rng = np.random.default_rng(0)
    texts = make_edge_case_texts()
    ratios = rng.normal(size=quality.NUM_FEATURES)
    weights = rng.normal(size=quality.NUM_FEATURES + 1)
    model = quality.QualityModel(ratios, weights, (2.0, -0.5))
    actual = dict(
        model.score(documents(spark, enumerate(texts)))[["doc_id", "score"]].collect()
    )
    assert actual == pytest.approx(
        {n: reference_score(text.split()) for n, text in enumerate(texts)}
    )


def test_toxicity_features_match_reference():
    def hash_term(text, seed):
        return xxhash.xxh64_intdigest(text.encode(), seed) >> 64 - toxicity.TERM_BITS

    grades = {
        hash_term("zorkan", 0): 3,
        hash_term("ka", 0): 1,
        hash_term("zork", 4): 2,
        hash_term("zorkel", 6): 1,
    }

    def reference_features(words):
        leet_table = str.maketrans(toxicity.LEETSPEAK_MAP)
        tokens = [
            word.lower().strip(toxicity.PUNCTUATION).translate(leet_table)
            for word in words
        ]
        hits = {"insults": [token in ("idiot", "moron") for token in tokens]}
        for term_type, stem_length in (("words", 0), ("stems_4", 4), ("stems_6", 6)):
            token_grades = [
                grades.get(hash_term(token[: stem_length or None], stem_length), 0)
                for token in tokens
            ]
            for level, threshold in enumerate(toxicity.TOXIC_SHARE_THRESHOLDS):
                hits[f"{term_type}_{threshold}"] = [
                    grade > level for grade in token_grades
                ]
        word_count = len(words) or 1
        characters = "".join(words) or " "
        positions = range(len(words))
        for name, is_hit in hits.items():
            window, total_hits = toxicity.PASSAGE_WORDS, sum(is_hit)
            max_window_hits = max(
                (sum(is_hit[n : n + window]) for n in positions), default=0
            )
            baseline = (total_hits - max_window_hits) * window / word_count
            peak = (
                max_window_hits - baseline - (2 * baseline * np.log(word_count)) ** 0.5
            )
            yield f"{name}_density", max(total_hits / word_count, peak / window)
            yield f"{name}_repeat_density", max(
                (total_hits - 1) / word_count, (peak - 1) / window, 0
            )
        pronoun_positions = [
            n for n in positions if tokens[n] in toxicity.SECOND_PERSON_WORDS
        ]
        hit_positions = [
            n for n in positions if any(is_hit[n] for is_hit in hits.values())
        ]
        nearby_hits = sum(
            any(
                abs(n - pos) <= toxicity.PROXIMITY_WINDOW_WORDS
                for pos in pronoun_positions
            )
            for n in hit_positions
        )
        categories = list(map(unicodedata.category, characters))
        yield "second_person_density", len(pronoun_positions) / word_count
        yield "density_near_second_person", nearby_hits / word_count
        yield "share_near_second_person", nearby_hits / (len(hit_positions) or 1)
        yield "capital_rate", categories.count("Lu") / len(categories)
        yield "shouting_rate", sum(map(str.isupper, words)) / word_count
        yield "punctuation_rate", sum(
            category[0] == "P" for category in categories
        ) / len(categories)
        yield "exclamation_rate", characters.count("!") / len(categories)
        yield "obfuscation_rate", sum(
            w in ("ID10T", "m0r0n!", "a.b.c.d") for w in words
        ) / word_count

    texts = make_edge_case_texts()
    lexicons = toxicity.Lexicons(
        ["idiot", "moron"], *map(np.array, zip(*grades.items()))
    )
    features = toxicity.extract_features(pa.array(texts), lexicons)
    for index, text in enumerate(texts):
        actual = {name: values[index] for name, values in features.items()}
        assert actual == pytest.approx(dict(reference_features(text.split())))


def test_detects_toxic_passage_diluted_with_10x_clean_text(spark, data_dir):
    docs, labels_pdf = (
        pq.read_table(data_dir / "sf0.1" / f"{name}.parquet").to_pandas()
        for name in ("documents", "labels")
    )
    held_out = docs.merge(
        labels_pdf[[zlib.crc32(b"%d" % n) % 5 == 0 for n in labels_pdf.doc_id]]
    )
    rng = random.Random(0)
    clean_texts = held_out.text[held_out.toxic == 0].tolist()

    def dilute(text):
        original_length = len(text)
        while len(text) < 11 * original_length:
            text += "\n" + rng.choice(clean_texts)
        return text

    model = train_toxicity_model(spark, data_dir / "sf0.1")

    def detect_toxic(texts):
        scored_df = model.score(table(spark, zip(texts), text=pa.string()))
        return [row.text for row in scored_df.filter("score >= 0.5").collect()]

    true_positives = detect_toxic(held_out.text[held_out.toxic == 1])
    assert (
        len(detect_toxic(map(dilute, true_positives)))
        >= 0.9 * len(true_positives)
        >= 0.8 * held_out.toxic.sum()
    )
    assert len(detect_toxic(map(dilute, clean_texts[:200]))) <= 0.05 * 200


def test_toxicity_features_match_known_values():
    # The insults are synthetic test data.
    texts = ["YOU utter 1d!0t!!", "an idiot is one thing and you another", "idiot", ""]
    empty = np.zeros(0, int)
    features = toxicity.extract_features(
        pa.array(texts), toxicity.Lexicons(["idiot"], empty, empty)
    )
    expected = {
        "insults_density": [1 / 3, 1 / 8, 1, 0],
        "density_near_second_person": [1 / 3, 0, 0, 0],
        "capital_rate": [3 / 15, 0, 0, 0],
        "punctuation_rate": [3 / 15, 0, 0, 0],
        "obfuscation_rate": [1 / 3, 0, 0, 0],
    }
    assert {name: features[name].tolist() for name in expected} == expected
