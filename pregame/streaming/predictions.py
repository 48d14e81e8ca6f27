"""Streaming inference on games and monitoring of prediction quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pregame.models.persistence import load_model
from pregame.operators.features import ELO, RATINGS, apply_blocks
from pregame.operators.metrics import METRICS, evaluate
from pregame.schemas import PROBABILITIES, ddl
from pregame.sources.changelog import ChangeLog
from pregame.storage import reliable_checkpoint
from pregame.streaming.feeds import start_foreach_batch, start


def score_games(games: DataFrame, model_dir: str) -> DataFrame:
    """Score every game that has both ratings. The saved model must use only rating-derived features."""
    model = load_model(games.sparkSession, model_dir)
    features_df = apply_blocks(
        games.dropna(subset=["white_rating", "black_rating"]), [RATINGS, ELO]
    )
    return model.predict(features_df).select(
        "seq", *model.features, "y_pred", *PROBABILITIES
    )


def append_to_table(
    stream: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append the stream to the Parquet table at `path` with exactly-once semantics."""
    return start(
        stream.writeStream.format("parquet").option("path", path), checkpoint, interval
    )


class RunMonitor(ChangeLog):
    """Running prediction count (`n_rows`) and evaluation metrics for each run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        columns = {
            "run_id": "bigint",
            "n_rows": "bigint",
            **dict.fromkeys(METRICS, "double"),
        }
        super().__init__(spark, path, ddl(columns), key=["run_id"])

    def follow(
        self, predictions: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that upserts the latest metrics into the table.

        Each task pre-aggregates its rows, and the state store holds a dozen numbers per run regardless of its size.
        Every state partition writes files in every micro-batch, so create the stream in a session from
        `clone_session` with few shuffle partitions.
        """
        metrics = evaluate(predictions, "run_id").select(*self.columns)
        # Checkpoint the micro-batch, or each action on it would recompute the stateful aggregation.
        return start_foreach_batch(
            metrics,
            lambda batch: self.upsert(reliable_checkpoint(batch)),
            checkpoint,
            interval,
        )
