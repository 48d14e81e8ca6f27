"""Dataset profiling before training: size, class balance, consistency checks and feature distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregame.functions.ratings import expected_score
from pregame.functions.results import score
from pregame.operators.matrix import feature_columns, unpivot_features, is_complete
from pregame.operators.running import (
    running_sum,
    with_row_number,
    with_running_aggregates,
)
from pregame.operators.skew import lookup_join
from pregame.operators.splits import Split
from pregame.schemas import COLOURS, ELO_FEATURE, LABELS
from pregame.storage import reliable_checkpoint

_TOLERANCE = 1e-9


def row_counts(dataset: DataFrame) -> dict[str, int]:
    """Return `n_rows`, `count_win`, `count_draw` and `count_loss`, including incomplete rows."""
    label_count_exprs = (
        f"count_if(label = '{label}') AS count_{label}" for label in LABELS
    )
    return dataset.selectExpr("count(*) AS n_rows", *label_count_exprs).first().asDict()


def label_distribution(dataset: DataFrame) -> DataFrame:
    """Return each label's count, share of all rows (including unlabelled ones) and frequency rank."""
    counts = reliable_checkpoint(
        dataset.groupBy("label").agg(F.count("*").alias("n_rows"))
    )
    ranked = with_row_number(
        counts.filter("label IS NOT NULL"), [F.desc("n_rows"), "label"]
    )
    share = F.col("n_rows") / counts.select(F.sum("n_rows")).scalar()
    return ranked.select("label", "n_rows", share.alias("share"), "place")


def event_profile(dataset: DataFrame) -> DataFrame:
    """Return each event's chronological rank, row count and complete row count, plus the dataset's dimensions."""
    counts = reliable_checkpoint(
        dataset.groupBy("event").agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_complete(dataset)).alias("n_complete"),
        )
    )
    return with_row_number(
        counts.filter("event IS NOT NULL"), ["event"], "event_rank"
    ).select(
        "event",
        "event_rank",
        "n_rows",
        "n_complete",
        counts.select(F.sum("n_rows")).scalar().alias("dataset_rows"),
        F.lit(len(feature_columns(dataset))).cast("bigint").alias("n_features"),
    )


def preview(dataset: DataFrame, n_rows: int = 3) -> DataFrame:
    """Return the first `n_rows` rows ordered by `row_id`."""
    return dataset.orderBy("row_id").limit(n_rows)


def _inconsistency_conditions() -> dict[str, Column]:
    def differs(name: str, expected: Column) -> Column:
        return F.abs(F.col(name) - expected) > _TOLERANCE

    def matches_either_side(condition: str) -> Column:
        return F.expr(
            " OR ".join(
                condition.format(side=f"in_tourn_{colour}") for colour in COLOURS
            )
        )

    rating_diff = F.expr("double(white_rating) - black_rating")
    return {
        "rating_math": differs("rating_diff", rating_diff)
        | differs("abs_rating_diff", F.abs(rating_diff))
        | differs("mean_rating", F.expr("(double(white_rating) + black_rating) / 2")),
        "elo_math": differs(
            ELO_FEATURE, expected_score("white_rating", "black_rating")
        ),
        "points_math": differs(
            "in_tourn_points_diff_pre",
            F.expr("in_tourn_white_points_pre - in_tourn_black_points_pre"),
        ),
        "form_range": matches_either_side(
            "greatest({side}_points_pre, abs(double({side}_streak))) > {side}_games_played"
        ),
        "first_round_form": F.expr("round_number = 1")
        & matches_either_side("{side}_games_played != 0"),
    }


def find_violations(dataset: DataFrame) -> DataFrame:
    """Return one `(row_id, violation)` row for each data quality check that a row fails.

    All rows are checked for `incomplete`, `no_event` and `repeated_url` (a duplicate of an earlier URL).
    In complete rows, derived features must also match their inputs (`rating_math`, `elo_math`,
    `points_math`), and pre-game form values must be feasible (`form_range`, `first_round_form`).
    """
    checks = {
        "incomplete": ~F.col("_complete"),
        "no_event": F.isnull("event"),
        **{
            name: F.col("_complete") & is_violated
            for name, is_violated in _inconsistency_conditions().items()
        },
    }
    failed_checks = F.array(
        *(F.when(is_violated, name) for name, is_violated in checks.items())
    )
    row_violations = (
        dataset.withColumn("_complete", is_complete(dataset))
        .select("row_id", F.explode(failed_checks).alias("violation"))
        .filter("violation IS NOT NULL")
    )
    urls = dataset.filter("game_url != ''").select("row_id", "game_url")
    duplicate_urls = (
        urls.groupBy("game_url")
        .agg(F.min("row_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicate_rows = lookup_join(urls, duplicate_urls, ["game_url"], "inner").filter(
        "row_id > first"
    )
    return row_violations.union(duplicate_rows.select("row_id", F.lit("repeated_url")))


def _feature_name(df: DataFrame) -> Column:
    return F.get(F.lit(feature_columns(df)), "slot").alias("feature")


def feature_quantiles(
    df: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Compute approximate quantiles of each feature per label, with a rank error of at most `1 / accuracy`."""
    approx_quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        unpivot_features(df, feature_columns(df), "label")
        .groupBy("label", "slot")
        .agg(F.count("*").alias("n_rows"), approx_quantiles.alias("quantile_value"))
        .withColumn("percent", F.lit(list(percentiles)).cast("array<bigint>"))
        .select(
            "label",
            _feature_name(df),
            "n_rows",
            F.inline(F.arrays_zip("percent", "quantile_value")),
        )
        .select("label", "feature", "percent", "n_rows", "quantile_value")
    )


def feature_drift(df: DataFrame, split: Split) -> DataFrame:
    """Compute each feature's train and test means and the exact Kolmogorov-Smirnov distance between the two sets."""
    split_flags = split.is_train.alias("is_train"), split.is_test.alias("is_test")
    counts = reliable_checkpoint(
        unpivot_features(df, feature_columns(df), *split_flags)
        .groupBy("slot", "value")
        .agg(F.count_if("is_train").alias("train"), F.count_if("is_test").alias("test"))
    )
    split_sizes = counts.groupBy("slot").agg(
        F.sum("train").alias("n_train"), F.sum("test").alias("n_test")
    )
    cumulative = with_running_aggregates(
        counts,
        ["slot"],
        ["value"],
        train_so_far=running_sum("train"),
        test_so_far=running_sum("test"),
    )
    return (
        cumulative.join(
            F.broadcast(split_sizes), "slot"
        )  # Safe to broadcast: one row per feature.
        .groupBy(_feature_name(df))
        .agg(
            F.expr("sum(value * (train / n_train)) AS train_mean"),
            F.expr("sum(value * (test / n_test)) AS test_mean"),
            F.expr(
                "max(abs(train_so_far / n_train - test_so_far / n_test)) AS ks_distance"
            ),
        )
    )


def elo_fit_by_gap(
    df: DataFrame, gap_bin_width: int = 100, rating_bin_width: int = 200
) -> DataFrame:
    """Compute White's mean actual and expected score and the draw rate, binned by rating gap and mean rating."""
    return df.groupBy(
        F.expr(
            f"try_subtract(rating_diff, pmod(rating_diff, {gap_bin_width})) AS gap_band"
        ),
        F.expr(
            f"try_multiply(floor(mean_rating / {rating_bin_width}), {rating_bin_width}) AS level_band"
        ),
    ).agg(
        F.count("*").alias("n_games"),
        F.expr("avg(int(label = 'draw')) AS draw_share"),
        F.avg(score("label")).alias("mean_score"),
        F.avg(ELO_FEATURE).alias("mean_expected"),
    )


def streak_effect(df: DataFrame) -> DataFrame:
    """Compute players' mean actual and expected score, grouped by pre-game streak."""
    explode_sides_expr = f"""inline(array(
        struct(in_tourn_white_streak AS streak, white_score AS score, {ELO_FEATURE} AS expected),
        struct(in_tourn_black_streak AS streak, 1 - white_score AS score, 1 - {ELO_FEATURE} AS expected)
    ))"""
    return (
        df.withColumn("white_score", score("label"))
        .selectExpr(explode_sides_expr)
        .groupBy("streak")
        .agg(
            F.count("*").alias("n_sides"),
            F.avg("score").alias("mean_score"),
            F.avg("expected").alias("mean_expected"),
        )
    )
