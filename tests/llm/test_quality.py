"""Test the quality classifier against the discriminant formula and held-out labels."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.llm import QualityModel
from foldwise.llm.kernels.discriminant import text_statistics
from foldwise.llm.quality import N_FOLDS, POOLINGS, SHRINKAGES
from tests.llm.corpora import (
    assert_extra_columns_intact,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality int"


def sample(no):
    """Generate sample text, deliberately corrupting every fourth sample in one of three ways."""
    text = generate_text(no, 20 + no % 90)
    corrupted = [
        text.replace(" ", " | "),
        text.upper().replace(" ", "!! "),
        f"{text[:6]} " * 50,
    ]
    return text if no % 4 else corrupted[no % 3]


def collect_scores(model, docs_df):
    return [score for (score,) in docs_df.select(model.score(F.col("text"))).collect()]


def build_feature_matrix(texts):
    return np.array([text_statistics((text or "").encode()) for text in texts])


def compute_reference_scores(features, labels, test_features, pooling, shrinkage):
    class_features = [features[labels == label] for label in (0, 1)]
    priors = [(len(x) + 1) / (len(features) + 2) for x in class_features]
    pooled_cov = sum(
        prior * np.cov(x.T, bias=True) for prior, x in zip(priors, class_features)
    )

    def compute_log_joint(prior, x):
        blended_cov = (1 - pooling) * np.cov(x.T, bias=True) + pooling * pooled_cov
        covariance = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * features.var(axis=0) + 1e-6
        )
        centred = test_features - x.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        return np.log(prior) - np.linalg.slogdet(covariance)[1] / 2 - distances / 2

    log_negative, log_positive = map(compute_log_joint, priors, class_features)
    return np.exp(log_positive - np.logaddexp(log_positive, log_negative))


@pytest.fixture(scope="module")
def model(spark):
    docs = [(i, sample(i), "a") for i in range(200)] + make_edge_case_rows()
    labels = [(i, int(i % 4 > 0)) for i in range(200)]
    ignored_labels = [
        (1, 1),
        (9004, 0),
        (9004, 1),
        (9005, None),
        (None, 0),
        (9006, 7),
        (777, 0),
    ]
    return QualityModel.fit(
        make_corpus_df(spark, docs),
        make_corpus_df(spark, labels + ignored_labels, LABEL_SCHEMA),
        0.2,
        0.1,
    )


def test_scores_match_regularised_discriminant_formula(spark, model):
    features = build_feature_matrix(map(sample, range(200)))
    labels = np.arange(200) % 4 > 0
    rows = make_edge_case_rows() + [
        (i, sample(i)[: i - 195], "a") for i in range(200, 240)
    ]
    expected = compute_reference_scores(
        features, labels, build_feature_matrix(text for _, text, _ in rows), 0.2, 0.1
    )
    assert collect_scores(model, make_corpus_df(spark, rows)) == pytest.approx(
        expected, abs=1e-7
    )


def test_tuned_regularisation_matches_brute_force_cross_validation(spark, either_path):
    texts = [sample(i)[: 10 + i] for i in range(150)]
    # Flip every eleventh label so that no hyperparameter candidate fits perfectly.
    labels = np.array([int((i % 4 > 0) != (i % 11 == 0)) for i in range(150)])
    features = build_feature_matrix(texts)
    features_df = spark.createDataFrame(
        [(vector,) for vector in features.tolist()], "point array<double>"
    )
    hashes = np.array(
        [hashed for (hashed,) in features_df.select(F.xxhash64("point")).collect()]
    )
    validation_masks = [hashes % N_FOLDS == fold for fold in range(N_FOLDS)]

    def compute_cv_loss(params):
        errors = [
            compute_reference_scores(
                features[~mask], labels[~mask], features[mask], *params
            )
            - labels[mask]
            for mask in validation_masks
        ]
        return np.square(np.concatenate(errors)).sum()

    docs_df = make_corpus_df(spark, [(i, text, "a") for i, text in enumerate(texts)])
    tuned_model = QualityModel.fit(
        docs_df, make_corpus_df(spark, list(enumerate(labels.tolist())), LABEL_SCHEMA)
    )
    assert (tuned_model.pooling, tuned_model.shrinkage) == min(
        product(POOLINGS, SHRINKAGES), key=compute_cv_loss
    )


def test_drops_only_low_quality_held_out_documents(spark, model):
    filtered_df = model.keep_good(
        make_corpus_df(spark, [(i, sample(i), "a") for i in range(300, 400)])
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        i for i in range(300, 400) if i % 4
    ]
    assert_extra_columns_intact(filtered_df)


def test_single_class_training_set_predicts_smoothed_prior(spark, either_path):
    docs_df = make_corpus_df(spark, make_edge_case_rows())
    model = QualityModel.fit(
        docs_df, make_corpus_df(spark, [(9000, 1), (9003, 1)], LABEL_SCHEMA)
    )
    assert collect_scores(model, docs_df) == pytest.approx(
        [5 / 6] * len(make_edge_case_rows()), abs=1e-6
    )


def test_empty_training_set_predicts_uniform_prior(spark):
    model = QualityModel.fit(
        make_corpus_df(spark, []), make_corpus_df(spark, [], LABEL_SCHEMA)
    )
    assert collect_scores(model, make_corpus_df(spark, [(1, "text", "a")])) == [0.5]
    assert collect_scores(model, make_corpus_df(spark, [])) == []
