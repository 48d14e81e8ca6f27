"""Test the logistic models and their experiments against a brute-force reference and MLlib."""

import math

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.classification import LogisticRegression

from pregame.models import blocks
from pregame.models.logistic import Logistic
from pregame.models.mllib import Mllib
from pregame.models.newton import NewtonOptimizer
from pregame.models.specs import ModelSpec
from pregame.operators.matrix import filter_complete_rows
from pregame.plans.experiments import fit_model
from pregame.queries import games_sql, modeling, players_sql, streams
from pregame.schemas import ELO_FEATURE, LABELS
from pregame.sources.tables import read_dataset
from tests.brute_force import (
    FEATURES,
    ReferenceLogisticRegression,
    complete,
    hold_out_latest,
    load_complete_rows,
    log_loss,
    get_probabilities,
)
from tests.support import assert_same_rows, make_dataset, run_sql


@pytest.fixture(scope="module")
def rows(awkward_dir):
    return load_complete_rows(awkward_dir)


def assert_predicts(predictions, key_col, expected_keys, expected_probabilities):
    actual = predictions.orderBy(key_col).toPandas()
    assert list(actual[key_col]) == list(expected_keys)
    assert_allclose(get_probabilities(actual), expected_probabilities, atol=1e-8)
    assert list(actual.y_pred) == [
        LABELS[index] for index in expected_probabilities.argmax(axis=1)
    ]


@pytest.mark.parametrize(
    ("query", "options"),
    [
        (modeling.model_elo, {"features": [ELO_FEATURE]}),
        (modeling.model_logistic, {}),
        (modeling.model_logistic_balanced, {"balanced": True}),
    ],
)
def test_predictions_match_reference(spark, awkward_dir, rows, query, options):
    train, test = hold_out_latest(rows)
    assert_predicts(
        query(spark, awkward_dir),
        "row_id",
        test.row_id,
        ReferenceLogisticRegression(train, **options).predict(test),
    )


def test_label_unseen_in_training_gets_probability_zero(spark, awkward_dir, rows):
    train, test = hold_out_latest(rows)
    predictions = modeling.model_decisive_games(spark, awkward_dir)
    assert_predicts(
        predictions,
        "row_id",
        test.row_id,
        ReferenceLogisticRegression(train[train.label != "draw"]).predict(test),
    )
    assert predictions.where("proba_draw != 0").isEmpty()


def test_two_stage_model_multiplies_stage_probabilities(spark, awkward_dir, rows):
    train, test = hold_out_latest(rows)
    p_draw = ReferenceLogisticRegression(
        train.assign(label=train.label == "draw")
    ).predict(test, [True])
    p_win = ReferenceLogisticRegression(
        train[train.label != "draw"], scaling=train
    ).predict(test, ["win"])
    expected = np.hstack([(1 - p_draw) * p_win, p_draw, (1 - p_draw) * (1 - p_win)])
    assert_predicts(
        modeling.two_stage_draw_model(spark, awkward_dir),
        "row_id",
        test.row_id,
        expected,
    )


def test_coefficients(spark, awkward_dir, rows):
    reference = ReferenceLogisticRegression(hold_out_latest(rows)[0])
    actual = (
        modeling.logistic_coefficients(spark, awkward_dir)
        .toPandas()
        .pivot(index="feature", columns="label")
    )
    assert_allclose(
        actual.odds_factor.loc[FEATURES], np.exp(reference.weights[:-1]), atol=1e-8
    )
    assert_allclose(actual.feature_mean.win[FEATURES], reference.mean)
    assert_allclose(actual.feature_scale.win[FEATURES], reference.scale)


def test_saved_model_scores_new_season(spark, awkward_dir, rows):
    season = (
        run_sql(awkward_dir, games_sql.DATASET)
        .to_pandas()
        .dropna(subset="rating_diff")
        .sort_values("seq")
    )
    predictions = modeling.saved_model_scoring(spark, awkward_dir)
    assert_predicts(
        predictions,
        "seq",
        season.seq,
        ReferenceLogisticRegression(rows).predict(season),
    )


def test_predicts_unplayed_games(spark, awkward_dir, rows):
    is_unplayed = "verdict = 'unlabelable' AND coalesce(white_result, black_result) IS NULL AND rating_diff IS NOT NULL"
    games = run_sql(
        awkward_dir,
        f"{games_sql.WITH_GAMES} FROM judged JOIN game_form USING (seq) WHERE {is_unplayed}",
    )
    games = games.to_pandas().sort_values("seq")
    assert len(games) > 5
    predictions = modeling.upcoming_game_predictions(spark, awkward_dir)
    assert_predicts(
        predictions, "seq", games.seq, ReferenceLogisticRegression(rows).predict(games)
    )


def test_history_feature_set_losses_match_reference(spark, awkward_dir):
    defaults = {
        "prior_games": 0,
        "mean_score": 0.5,
        "draw_share": 0,
        "timeout_share": 0,
        "recent_score": 0.5,
    }
    history = {
        f"{side}_{name}": f"coalesce({side}.{name}, {defaults[name]})"
        for name in defaults
        for side in "wb"
    }
    sql = f"""{games_sql.WITH_GAMES}, history AS ({players_sql.PLAYER_HISTORY})
        SELECT dataset.*, h.* EXCLUDE (seq), {", ".join(f"{expr} AS {name}" for name, expr in history.items())}
        FROM dataset JOIN games USING (seq, event) JOIN ({players_sql.HEAD_TO_HEAD}) h USING (seq)
        LEFT JOIN history w ON w.event = games.event AND w.player = white_player
        LEFT JOIN history b ON b.event = games.event AND b.player = black_player"""
    train, test = hold_out_latest(complete(run_sql(awkward_dir, sql).to_pandas()))
    h2h_cols = [name for name in train if name.startswith("h2h")]
    extra_cols = {
        "base": [],
        "with_history": [*history],
        "with_head_to_head": h2h_cols,
        "all": [*history, *h2h_cols],
    }
    actual = {
        row.feature_set: row.log_loss
        for row in modeling.history_feature_trial(spark, awkward_dir).collect()
    }
    assert actual == pytest.approx(
        {
            name: ReferenceLogisticRegression(train, FEATURES + extra_cols[name]).loss(
                test
            )
            for name in extra_cols
        }
    )


def test_saved_model_scores_stream(spark, awkward_dir, rows):
    games = (
        run_sql(awkward_dir, games_sql.RATING_FEATURES)
        .to_pandas()
        .dropna()
        .sort_values("seq")
    )
    predictions = streams.stream_score_games(spark, awkward_dir)
    assert_predicts(
        predictions,
        "seq",
        games.seq,
        ReferenceLogisticRegression(rows, [ELO_FEATURE]).predict(games),
    )


def test_feature_ablation(spark, awkward_dir, rows):
    train, test = hold_out_latest(rows)
    feature_ranges = {
        "round": (0, 1),
        "ratings": (1, 6),
        "elo": (6, 7),
        "form": (7, 16),
        "without_form": (0, 7),
        "all": (0, 16),
    }
    actual = {
        row[0]: tuple(row)[1:5]
        for row in modeling.feature_family_ablation(spark, awkward_dir).collect()
    }
    assert actual == {
        name: pytest.approx(
            (
                end - start,
                len(train),
                len(test),
                ReferenceLogisticRegression(train, FEATURES[start:end]).loss(test),
            )
        )
        for name, (start, end) in feature_ranges.items()
    }


def test_regularization_search(spark, awkward_dir, rows):
    train, test = hold_out_latest(rows)
    actual = (
        modeling.regularization_search(spark, awkward_dir)
        .orderBy("c_exponent")
        .toPandas()
    )
    models = [
        ReferenceLogisticRegression(train, c=10.0**exponent)
        for exponent in range(-4, 2)
    ]
    assert_allclose(
        actual[["train_log_loss", "test_log_loss"]],
        [(model.loss(train), model.loss(test)) for model in models],
    )
    assert list(actual.place) == list(actual.test_log_loss.rank())


def test_rolling_backtest(spark, awkward_dir, rows):
    events = sorted(rows.event.dropna().unique())
    fold_ids = rows.event.map(
        {event: 5 * i // len(events) for i, event in enumerate(events)}
    ).fillna(0)
    results = modeling.rolling_backtest(spark, awkward_dir).collect()
    assert len({(result.fold, result.model) for result in results}) == 12
    for result in results:
        train = rows[fold_ids < result.fold]
        test = rows[fold_ids == result.fold]
        features = {"elo": [ELO_FEATURE], "logistic": FEATURES}.get(result.model)
        class_priors = train.label.value_counts(normalize=True)[list(LABELS)].to_numpy()
        loss = (
            ReferenceLogisticRegression(train, features).loss(test)
            if features
            else log_loss(test.label, class_priors)
        )
        assert tuple(result)[2:] == (
            test.event.min(),
            len(train),
            len(test),
            pytest.approx(loss),
        )


def test_learning_curve(spark, awkward_dir, rows):
    full_train, test = hold_out_latest(rows.dropna(subset="event"))
    events = sorted(full_train.event.unique())
    expected = []
    for percent in (10, 25, 50, 100):
        recent_events = events[-math.ceil(len(events) * percent / 100) :]
        train = full_train[full_train.event.isin(recent_events)]
        reference = ReferenceLogisticRegression(train)
        expected.append(
            (
                percent,
                len(recent_events),
                len(train),
                reference.loss(train),
                reference.loss(test),
            )
        )
    assert_allclose(
        modeling.learning_curve(spark, awkward_dir).orderBy("percent").toPandas(),
        expected,
    )


@pytest.mark.parametrize("learner", [Logistic(), Logistic(two_stage=True)])
def test_single_class_gets_probability_one(spark, learner):
    dataset = make_dataset(
        spark, {"label": "draw"}, {"label": "draw", "white_rating": 5}
    )
    predictions = (
        fit_model(dataset, ModelSpec("m", learner, FEATURES))
        .predict(dataset)
        .toPandas()
    )
    assert get_probabilities(predictions).tolist() == [[0, 1, 0]] * 2


def test_numerically_stable_with_separable_labels_and_extreme_features(spark):
    dataset = make_dataset(
        spark, *({"label": LABELS[n // 5], "rating_diff": n} for n in range(15))
    )
    model = fit_model(dataset, ModelSpec("m", Logistic(c=1000), ["rating_diff"]))
    predictions = model.predict(
        make_dataset(spark, {"rating_diff": -(10**18)}, {"rating_diff": 10**18})
    ).toPandas()
    assert get_probabilities(predictions).tolist() == [[1, 0, 0], [0, 0, 1]]


def test_fit_with_tree_aggregation_matches_mllib(spark, awkward_dir, rows, monkeypatch):
    monkeypatch.setattr(blocks, "_FAN_IN", 3)
    dataset = filter_complete_rows(read_dataset(spark, awkward_dir))
    features = ["rating_diff", "round_number"]
    classifier = LogisticRegression(
        regParam=1 / len(rows), standardization=False, tol=1e-12
    )
    newton_model = fit_model(
        dataset.repartition(12), ModelSpec("newton", Logistic(), features)
    )
    mllib_model = fit_model(dataset, ModelSpec("mllib", Mllib(classifier), features))
    assert_same_rows(
        newton_model.predict(dataset), mllib_model.predict(dataset), tolerance=1e-5
    )


def test_newton_recovers_from_steps_that_overshoot():
    optimizer = NewtonOptimizer(np.array([3.0]), penalty=np.zeros(1))
    while not optimizer.done:
        loss = np.hypot(1, optimizer.point)
        optimizer.advance(loss[0], optimizer.point / loss, np.diag(loss**-3))
    assert optimizer.point[0] == pytest.approx(0, abs=1e-9)
