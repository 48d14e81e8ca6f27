"""Streaming queries. Each replays a stored table as a stream and runs until all input is processed."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pregame.models.persistence import save_model
from pregame.models.specs import standard_specs
from pregame.operators.matrix import filter_complete_rows, feature_columns
from pregame.plans.experiments import fit_model
from pregame.plans.incremental import GameLedger, GameView, IncrementalDataset
from pregame.session import clone_session
from pregame.sources.responses import ResponseStore
from pregame.sources.tables import read_dataset, read_games, read_table
from pregame.storage import allocate_work_folder
from pregame.streaming.feeds import replay_as_stream
from pregame.streaming.fetched import FetchedGames, follow_responses
from pregame.streaming.games import EventAudit, HourlyOutcomes, PlayerForm
from pregame.streaming.predictions import RunMonitor, append_to_table, score_games


def _catch_up(
    df: DataFrame,
    order_col: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> None:
    work_dir = allocate_work_folder(df.sparkSession, "stream")
    start_query(
        replay_as_stream(df, order_col, f"{work_dir}/inbox"), f"{work_dir}/checkpoint"
    ).awaitTermination()


def _read_game_columns(
    spark: SparkSession, data_dir: str, columns: Iterable[str]
) -> DataFrame:
    games = read_games(spark, data_dir)
    selected_columns = {"uuid", "game_url", *columns}
    return games.select(*(name for name in games.columns if name in selected_columns))


def _stream_games_into_view(
    spark: SparkSession, data_dir: str, view: GameView
) -> DataFrame:
    _catch_up(
        _read_game_columns(spark, data_dir, view.ledger.columns), "seq", view.follow
    )
    return view.read()


def stream_response_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the response store from a stream of fetch attempts and return its checksums."""
    store = ResponseStore(spark, allocate_work_folder(spark, "responses"))
    file_stream = replay_as_stream(
        read_table(spark, data_dir, "stored_responses"),
        "file_name",
        allocate_work_folder(spark, "files"),
        batches=1,
    )
    _catch_up(
        read_table(spark, data_dir, "fetch_attempts"),
        "attempt_id",
        partial(follow_responses, store, file_stream),
    )
    return store.checksums()


def stream_fetched_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract games from a stream of tournament group responses."""
    games = FetchedGames(spark, allocate_work_folder(spark, "fetched"))
    _catch_up(read_table(spark, data_dir, "fetch_attempts"), "attempt_id", games.follow)
    return games.read()


def stream_dedup_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of game records."""
    ledger = GameLedger(spark, allocate_work_folder(spark, "games"), ["game_key"])
    _catch_up(_read_game_columns(spark, data_dir, ledger.columns), "seq", ledger.follow)
    return ledger.read().select(
        "seq", "game_key", "event", "round_number", "group_number"
    )


def stream_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of kept and dropped games per event."""
    removals = read_table(spark, data_dir, "fair_play_removals")
    return _stream_games_into_view(
        spark,
        data_dir,
        EventAudit(spark, allocate_work_folder(spark, "audit"), removals),
    )


def stream_hourly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of labels and upsets in hourly windows of game end time."""
    return _stream_games_into_view(
        spark, data_dir, HourlyOutcomes(spark, allocate_work_folder(spark, "hourly"))
    )


def stream_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each player's current form in each event."""
    return _stream_games_into_view(
        spark, data_dir, PlayerForm(spark, allocate_work_folder(spark, "form"))
    )


def stream_build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training dataset incrementally, updating later rounds' form features when a game arrives late."""
    dataset = IncrementalDataset(spark, allocate_work_folder(spark, "dataset"))
    dataset.remove_accounts(read_table(spark, data_dir, "fair_play_removals"))
    return _stream_games_into_view(spark, data_dir, dataset)


def stream_score_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of games with a saved model trained on the Elo expected score."""
    train_df = filter_complete_rows(read_dataset(spark, data_dir))
    work_dir = allocate_work_folder(spark, "scores")
    save_model(
        spark,
        fit_model(train_df, *standard_specs(feature_columns(train_df), "elo")),
        f"{work_dir}/model",
    )
    games = read_games(spark, data_dir).select("seq", "white_rating", "black_rating")
    predictions = score_games(
        replay_as_stream(games, "seq", f"{work_dir}/inbox"), f"{work_dir}/model"
    )
    append_to_table(
        predictions, f"{work_dir}/predictions", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return spark.read.schema(predictions.schema).parquet(f"{work_dir}/predictions")


def stream_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each run's accuracy, draw recall and log loss from a stream of predictions."""
    work_dir = allocate_work_folder(spark, "monitor")
    monitor = RunMonitor(spark, f"{work_dir}/metrics")
    stream_session = clone_session(spark, {"spark.sql.shuffle.partitions": 4})
    predictions = replay_as_stream(
        read_table(stream_session, data_dir, "run_predictions"),
        "row_id",
        f"{work_dir}/inbox",
    )
    monitor.follow(predictions, f"{work_dir}/checkpoint").awaitTermination()
    return monitor.read().select(
        "run_id", "n_rows", "accuracy", "recall_draw", "log_loss"
    )
