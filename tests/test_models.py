"""Tests for model quality on the sample tables, reproducibility and absence of data leakage."""

import hashlib
import math
import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelwatch.functions.ratios import FEATURES
from keelwatch.functions.splits import stable_split
from keelwatch.ml import forest, validation
from keelwatch.ml.weights import REG_PARAM, refit_weights, build_weight_examples
from keelwatch.plans import (
    examples,
    examples_sql,
    inputs,
    models,
    statements,
    statements_sql,
)
from keelwatch.plans import inputs_sql as sql
from keelwatch.sources.topics import FolderTopic
from keelwatch.streaming.scoring import LivePredictions
from tests.helpers import assert_jit_compilable, assert_same_rows, create_df, run_sql
from tests.odd_tables import make_message, write_rows

SMALL_FOREST = forest.ForestSettings(trees=5, max_depth=3)
EXAMPLE_SCHEMA = "id bigint, ticker string, year int, label double, " + ", ".join(
    f"{name} double" for name in FEATURES
)
HAS_RATIOS = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)


def make_toy_examples(count=600):
    """Generate synthetic examples labelled as a gain when ``roa`` is positive."""
    rng = random.Random(8)
    rows = []
    for i in range(count):
        ratios = {name: rng.gauss(0, 1) for name in FEATURES}
        key = {"id": i, "ticker": f"T{i // 6}", "year": 2015 + i % 6}
        rows.append({**key, **ratios, "label": float(ratios["roa"] > 0)})
    return rows


def assert_predictions_favour_profits(predictions_df, incomes):
    """Assert that profitable rows have a higher mean gain probability than unprofitable rows.

    ``incomes`` maps keys to net income for exactly the rows that must have a prediction.
    """
    by_key = {row[0]: row for row in predictions_df.collect()}
    assert by_key.keys() == incomes.keys()
    assert all(row.prediction == (row.probability > 0.5) for row in by_key.values())
    profitable_mean, unprofitable_mean = (
        fmean(
            by_key[key].probability
            for key, income in incomes.items()
            if sign * income > 0
        )
        for sign in (1, -1)
    )
    assert profitable_mean > unprofitable_mean + 0.1


def compute_pairwise_auc(pairs):
    """Return the row count, positive count and brute-force ROC AUC of (label, score) pairs."""
    positives, negatives = (
        np.array([s for label, s in pairs if label == c]) for c in (1, 0)
    )
    return (
        len(pairs),
        len(positives),
        (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2,
    )


def check_training(spark, data_dir):
    _, [(count, positives)] = run_sql(
        data_dir,
        f"SELECT count(*), sum(label) FROM ({examples_sql.BUILD_TRAINING_SET})",
    )
    metrics = models.train_price_classifier(spark, data_dir).first()
    assert (metrics.examples, metrics.positives) == (count, positives)
    assert metrics.train_rows + metrics.test_rows == count
    assert abs(metrics.test_rows - count / 5) <= 2 * math.sqrt(count)
    assert metrics.accuracy > metrics.majority_share + 0.02


def check_learning_chain(spark, data_dir):
    query = statements_sql.STATEMENTS_TO_TRAINING_SET
    _, expected = run_sql(
        data_dir, f"SELECT ticker, report_date, year, label FROM ({query})"
    )
    rows = statements.statements_to_predictions(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert all((row.prediction is None) == row.is_train for row in rows)
    test_rows = [row for row in rows if not row.is_train]
    assert abs(len(test_rows) - len(rows) / 5) <= 2 * math.sqrt(len(rows))
    assert fmean(row.prediction == row.label for row in test_rows) >= 0.62


def check_holdout(spark, data_dir):
    _, holdout_rows = run_sql(
        data_dir,
        f"""SELECT report_id, ticker, year, label
        FROM ({examples_sql.STABLE_TRAIN_TEST_SPLIT}) WHERE NOT is_train""",
    )
    predictions = models.holdout_predictions(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in predictions], holdout_rows)
    assert fmean(row.prediction == row.label for row in predictions) >= 0.62


def check_calibration(spark, data_dir):
    by_bin = defaultdict(list)
    for row in models.holdout_predictions(spark, data_dir).collect():
        by_bin[min(int(row.probability * 10), 9) / 10].append(
            (row.probability, row.label)
        )
    bins = models.holdout_calibration(spark, data_dir).collect()
    expected = [
        (start, len(rows), *map(fmean, zip(*rows))) for start, rows in by_bin.items()
    ]
    assert_same_rows(bins, expected)
    large_bins = [bin_row for bin_row in bins if bin_row.examples > 300]
    assert len(large_bins) > 2
    assert all(
        abs(bin_row.mean_probability - bin_row.gain_share) < 0.1
        for bin_row in large_bins
    )


def check_ranking_power(spark, data_dir):
    scores = dict(
        run_sql(data_dir, f"SELECT report_id, z_score FROM {sql.scored(sql.ARCHIVE)}")[
            1
        ]
    )
    holdout_rows = models.holdout_predictions(spark, data_dir).collect()
    scored_rows = [row for row in holdout_rows if scores[row.report_id] is not None]
    pairs_by_model = {
        "forest": [(row.label, row.probability) for row in holdout_rows],
        "forest_where_scored": [(row.label, row.probability) for row in scored_rows],
        "z_score": [(row.label, scores[row.report_id]) for row in scored_rows],
    }
    expected = {
        name: compute_pairwise_auc(pairs) for name, pairs in pairs_by_model.items()
    }
    result_df = models.holdout_ranking_power(spark, data_dir)
    assert_same_rows(
        result_df, [(name, *metrics) for name, metrics in expected.items()]
    )
    assert len(scored_rows) < len(holdout_rows) and expected["forest"][2] > 0.65


def check_importances(spark, data_dir):
    actual = {
        row.feature: row for row in models.feature_importance(spark, data_dir).collect()
    }
    assert actual.keys() == set(FEATURES)
    assert sum(row.importance for row in actual.values()) == pytest.approx(1)
    assert actual["roa"].rank < min(
        actual["current_ratio"].rank, actual["debt_to_equity"].rank
    )


def check_zones(spark, data_dir):
    _, counts = run_sql(
        data_dir,
        f"""SELECT {sql.zone()}, label, count(*)
        FROM ({examples_sql.STABLE_TRAIN_TEST_SPLIT})
        JOIN {sql.scored(sql.ARCHIVE)} USING (report_id) WHERE NOT is_train GROUP BY ALL""",
    )
    cells = models.classifier_versus_zones(spark, data_dir).collect()
    assert_same_rows([cell[:3] for cell in cells], counts)
    for _, label, count, predicted_gain, correct in cells:
        assert correct == (predicted_gain if label else count - predicted_gain)
    assert sum(cell.correct for cell in cells) >= 0.62 * sum(
        cell.examples for cell in cells
    )


def check_latest_reports(spark, data_dir):
    _, incomes = run_sql(
        data_dir,
        f"""SELECT ticker, net_income FROM {sql.with_ratios(sql.CURRENT)}
        QUALIFY year = max(year) OVER (PARTITION BY ticker) AND {HAS_RATIOS}""",
    )
    assert_predictions_favour_profits(
        models.predict_latest_reports(spark, data_dir), dict(incomes)
    )


def check_streamed_reports(spark, data_dir):
    _, incomes = run_sql(
        data_dir,
        f"SELECT msg_offset, net_income FROM {sql.with_ratios(sql.TOPIC_REPORTS)} WHERE {HAS_RATIOS}",
    )
    assert_predictions_favour_profits(
        models.stream_predictions(spark, data_dir), dict(incomes)
    )


def check_cross_validation(spark, data_dir):
    _, tickers = run_sql(data_dir, f"SELECT ticker FROM {sql.ARCHIVE_EXAMPLES}")
    folds = [
        int(hashlib.md5(ticker.encode()).hexdigest()[:8], 16) % 3
        for (ticker,) in tickers
    ]
    trials = models.forest_cross_validation(spark, data_dir).collect()
    sizes = [
        (fold, len(folds) - folds.count(fold), folds.count(fold)) for fold in range(3)
    ]
    assert_same_rows(
        [t[:4] for t in trials], [(d, *size) for d in (3, 5, 8) for size in sizes]
    )
    assert min(trial.accuracy for trial in trials) >= 0.6
    best_depth = max(
        (3, 5, 8), key=lambda d: fmean(t.accuracy for t in trials if t.max_depth == d)
    )
    assert all(trial.chosen == (trial.max_depth == best_depth) for trial in trials)


def check_walk_forward(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        f"""SELECT year, sum(count(*)) OVER (ORDER BY year) - count(*), count(*), sum(label)::INT
        FROM ({examples_sql.CONSECUTIVE_YEAR_LABELS}) GROUP BY year ORDER BY year DESC LIMIT 5""",
    )
    trials = models.walk_forward_accuracy(spark, data_dir).collect()
    assert_same_rows([trial[:4] for trial in trials], expected)
    assert min(trial.accuracy for trial in trials if trial.test_rows >= 2000) >= 0.6


def check_random_split(spark, data_dir):
    _, expected = run_sql(
        data_dir, f"SELECT report_id, ticker, year, label FROM {sql.ARCHIVE_EXAMPLES}"
    )
    split_df = examples.random_train_test_split(spark, data_dir)
    assert_same_rows(split_df.drop("is_train"), expected)
    groups = (
        split_df.cube("label", "year")
        .agg(F.count("*"), F.count_if("is_train"))
        .collect()
    )
    assert all(
        abs(n_train - 0.8 * count) <= 2 * math.sqrt(count)
        for *_, count, n_train in groups
    )


@pytest.mark.parametrize(
    "check",
    [
        check_cross_validation,
        check_walk_forward,
        check_training,
        check_holdout,
        check_calibration,
        check_ranking_power,
        check_learning_chain,
        check_importances,
        check_zones,
        check_latest_reports,
        check_streamed_reports,
        check_random_split,
    ],
)
def test_sample_tables(spark, data_root, side_by_side, check):
    side_by_side(lambda check: check(spark, str(data_root / "sf0.1")))


def minimize_log_loss(features, labels):
    """Minimize L2-penalised log loss by damped Newton steps; return the minimum and objective."""
    design = np.column_stack([np.ones(len(labels)), features])
    ridge = np.diag([0.0] + [2 * REG_PARAM] * features.shape[1])

    def objective(weights):
        margins = design @ weights
        return (
            np.mean(np.logaddexp(0, margins) - labels * margins)
            + weights @ ridge @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (probs - labels) / len(labels) + ridge @ weights
        hessian = (design.T * (probs * (1 - probs))) @ design / len(labels) + ridge
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step / 2**halvings for halvings in range(20)), key=objective
        )
    return objective(weights), objective


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_refitted_weights_minimize_log_loss(
    spark, data_root, odd_dir, side_by_side, size
):
    def check(size):
        data_dir = odd_dir if size == "odd" else str(data_root / size)
        _, rows = run_sql(
            data_dir,
            f"""SELECT a.x1, a.x2, a.x3, a.x4, a.x5,
                (b.close_price - a.close_price) / a.close_price > 0.05e0
            FROM {sql.NON_NULL_SCORES} a
            JOIN {sql.CURRENT} b ON a.ticker = b.ticker AND a.year::BIGINT + 1 = b.year
            WHERE a.close_price > 0 AND b.close_price > 0""",
        )
        values = np.array(rows, dtype=float)
        min_loss, objective = minimize_log_loss(values[:, :-1], values[:, -1])
        count, positives, *weights, loss = models.refit_score_weights(
            spark, data_dir
        ).first()
        assert (count, positives) == (len(values), values[:, -1].sum())
        assert loss == pytest.approx(objective(np.array(weights)), abs=1e-12)
        assert loss == pytest.approx(min_loss, abs=1e-9)

    side_by_side(check)


def test_auc_handles_ties_extreme_values_and_nulls(spark):
    rng = random.Random(9)
    scores = [
        None,
        0.0,
        -0.0,
        1e300,
        -1e300,
        *[2.5] * 20,
        *(n / 100 for n in range(-20, 20)),
    ]
    rows = [(float(rng.random() < 0.4), rng.choice(scores), 7.0) for _ in range(500)]
    df = create_df(spark, "label double, rating double, constant double", rows)
    count, positives, auc = compute_pairwise_auc(
        [row[:2] for row in rows if row[1] is not None]
    )
    assert_same_rows(
        validation.compute_auc(df, ["rating", "constant"]),
        [
            ("rating", count, positives, auc),
            ("constant", 500, sum(r[0] == 1 for r in rows), 0.5),
        ],
    )
    assert (
        validation.compute_auc(df.filter("label = 1"), ["rating"]).first().auc is None
    )


def test_refit_returns_null_weights_for_single_class(spark, odd_dir):
    positives_df = build_weight_examples(
        inputs.archive(spark, odd_dir), "report_id"
    ).filter("label = 1")
    count, positives, *fitted = refit_weights(positives_df).first()
    assert count == positives > 0 and fitted == [None] * 7


def test_predictions_are_independent_of_test_labels_and_partitioning(spark):
    def predict_probs(df):
        predictions_df = validation.predict_holdout(df, ["id"], SMALL_FOREST)
        return dict(predictions_df.select("id", "probability").collect())

    df = create_df(spark, EXAMPLE_SCHEMA, make_toy_examples())
    flipped_label = F.when(stable_split(), F.col("label")).otherwise(1 - F.col("label"))
    assert predict_probs(df) == predict_probs(
        df.withColumn("label", flipped_label).repartition(7)
    )


def test_walk_forward_validation_trains_only_on_prior_years(spark):
    rows = [
        {**r, "label": 1 - r["label"]} if r["year"] == 2020 else r
        for r in make_toy_examples()
    ]
    trials_df = validation.walk_forward_validate(
        create_df(spark, EXAMPLE_SCHEMA, rows), ["id"], 2, SMALL_FOREST
    )
    accuracy = dict(trials_df.select("test_year", "accuracy").collect())
    assert accuracy[2019] > 0.9 and accuracy[2020] < 0.1


@pytest.mark.parametrize(
    ("kept", "probability"), [("label = 0", 0), ("label = 1", 1), ("false", 0.5)]
)
def test_forest_handles_single_class_or_empty_training_set(spark, kept, probability):
    df = create_df(spark, EXAMPLE_SCHEMA, make_toy_examples(60))
    model = forest.fit_forest(df.filter(kept), ["id"], SMALL_FOREST)
    assert_same_rows(
        forest.predict(model, df).select("probability").distinct(), [[probability]]
    )
    assert_same_rows(
        forest.importances(spark, model), [(name, 0.0, 1) for name in FEATURES]
    )


def test_constant_feature_is_scaled_to_zero(spark):
    df = create_df(spark, EXAMPLE_SCHEMA, make_toy_examples()).withColumn(
        "roe", F.lit(0.1)
    )
    stats_df = forest.scale_features(df).agg(F.max(F.abs("roe")), F.stddev("roa"))
    assert_same_rows(stats_df, [(0.0, 1.0)])


def test_streaming_job_reuses_saved_model_after_restart(spark, tmp_path):
    model = forest.fit_forest(
        create_df(spark, EXAMPLE_SCHEMA, make_toy_examples()), ["id"], SMALL_FOREST
    )
    denominators = (
        "current_liabilities",
        "total_revenue",
        "stockholders_equity",
        "total_assets",
    )
    report = {
        "ticker": "A",
        "year": 2020,
        "net_income": 1,
        **dict.fromkeys(denominators, 1),
    }
    providers = [lambda: model, lambda: pytest.fail("the stored model was not used")]
    for i, provider in enumerate(providers):
        messages = [
            make_message(2 * i, **report),
            make_message(2 * i + 1, ticker="B", year=2020),
        ]
        write_rows(tmp_path / f"topic/{i}.parquet", "report_messages", messages)
        job = LivePredictions(spark, str(tmp_path / "out"), model=provider)
        predictions = job.catch_up(FolderTopic(str(tmp_path / "topic"))).collect()
    assert sorted(row.msg_offset for row in predictions) == [0, 2]
    assert predictions[0].probability == predictions[1].probability > 0.5
    assert_jit_compilable(
        job.transform(FolderTopic(str(tmp_path / "topic")).read(spark))
    )
