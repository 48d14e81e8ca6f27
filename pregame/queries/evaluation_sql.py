"""DuckDB reference queries for `pregame.queries.evaluation`."""

from pregame.schemas import LABELS

_BY_CLASS = ", ".join(
    f"max({metric}) FILTER (label = '{label}') AS {metric}_{label}"
    for label in LABELS
    for metric in ("precision", "recall", "f1")
)


def build_metric_ctes(predictions_table: str) -> str:
    """Build the `labels`, `counted`, `classes` and `metrics` CTEs for a predictions table."""
    return f"""
labels AS (SELECT unnest(['win', 'draw', 'loss']) AS label),
counted AS (
    SELECT *, [least(greatest(p, 1e-15), 1) FOR p IN [proba_win, proba_draw, proba_loss] IF NOT isnan(p)] AS ps,
           CASE WHEN len(ps) = 3
                THEN -ln(ps[list_position(['win', 'draw', 'loss'], y_true)] / list_sum(ps)) END AS loss
    FROM {predictions_table} WHERE y_true IN (FROM labels) AND y_pred IN (FROM labels)),
classes AS (
    SELECT run_id, label, count(*) FILTER (y_true = label) AS support,
           count(*) FILTER (y_pred = label) AS predicted,
           count(*) FILTER (y_true = label AND y_pred = label) AS hits,
           if(predicted = 0, 0, hits / predicted) AS precision, if(support = 0, 0, hits / support) AS recall,
           if(hits = 0, 0, 2 * precision * recall / (precision + recall)) AS f1
    FROM (SELECT *, unnest(['win', 'draw', 'loss']) AS label FROM counted) GROUP BY run_id, label),
metrics AS (
    SELECT run_id, sum(support)::BIGINT AS n_rows, sum(hits) / sum(support) AS accuracy,
           avg(recall) FILTER (support > 0) AS balanced_accuracy, avg(f1) AS macro_f1,
           sum(f1 * support) / sum(support) AS weighted_f1,
           (SELECT avg(loss) FROM counted WHERE counted.run_id = classes.run_id) AS log_loss, {_BY_CLASS}
    FROM classes GROUP BY run_id)"""


_WITH_METRICS = f"WITH {build_metric_ctes('run_predictions')}"

RUN_METRICS = f"{_WITH_METRICS} FROM metrics"
CLASS_REPORT = (
    f"{_WITH_METRICS} SELECT run_id, label, support, precision, recall, f1 FROM classes"
)

CONFUSION_MATRICES = f"""{_WITH_METRICS}
SELECT run_id, 'true_' || label AS true_label,
       count(*) FILTER (y_true = label AND y_pred = 'win') AS pred_win,
       count(*) FILTER (y_true = label AND y_pred = 'draw') AS pred_draw,
       count(*) FILTER (y_true = label AND y_pred = 'loss') AS pred_loss
FROM (SELECT *, unnest(['win', 'draw', 'loss']) AS label FROM counted) GROUP BY run_id, label"""

LEADERBOARD = f"""{_WITH_METRICS}
SELECT run_id, experiment, split, model,
       row_number() OVER (PARTITION BY experiment, split
                          ORDER BY round(log_loss, 6) NULLS LAST, model, run_id) AS place,
       coalesce(n_rows, 0) AS n_rows, accuracy, balanced_accuracy, macro_f1, weighted_f1, recall_draw, log_loss
FROM model_runs LEFT JOIN metrics USING (run_id)"""

EXPORTED_PREDICTIONS = """
SELECT run_id, row_id, model || '__' || split AS run_name, nullif(y_true, '') AS y_true,
       nullif(y_pred, '') AS y_pred, nullif(proba_win, 'NaN'::DOUBLE) AS proba_win,
       nullif(proba_draw, 'NaN'::DOUBLE) AS proba_draw, nullif(proba_loss, 'NaN'::DOUBLE) AS proba_loss
FROM run_predictions JOIN model_runs USING (run_id)"""

POOLED_TEMPORAL_GAP = f"""{_WITH_METRICS},
latest AS (
    SELECT *, regexp_extract(split, '^(pooled|temporal)') AS kind FROM model_runs JOIN metrics USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY experiment, model, kind ORDER BY started_at DESC, run_id DESC) = 1)
SELECT experiment, model, p.run_id AS pooled_run_id, t.run_id AS temporal_run_id,
       p.accuracy AS pooled_accuracy, t.accuracy AS temporal_accuracy,
       p.log_loss AS pooled_log_loss, t.log_loss AS temporal_log_loss,
       CASE WHEN p.log_loss >= 1e-9 THEN t.log_loss / p.log_loss END AS log_loss_ratio
FROM latest p JOIN latest t USING (experiment, model) WHERE p.kind = 'pooled' AND t.kind = 'temporal'"""

PAIRED_COMPARISON = f"""{_WITH_METRICS},
entries AS (FROM counted JOIN model_runs USING (run_id))
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_shared,
       count(*) FILTER (a.y_pred = a.y_true AND b.y_pred != b.y_true) AS only_a_right,
       count(*) FILTER (a.y_pred != a.y_true AND b.y_pred = b.y_true) AS only_b_right,
       count(*) FILTER (b.loss - a.loss > 1e-9) AS a_lower_loss,
       count(*) FILTER (a.loss - b.loss > 1e-9) AS b_lower_loss
FROM entries a JOIN entries b USING (experiment, split, row_id) WHERE a.run_id < b.run_id GROUP BY ALL"""

METRICS_BY_RATING_GAP = f"""{_WITH_METRICS}
SELECT run_id, if(abs_rating_diff >= 0, least(abs_rating_diff // 100 * 100, 500), -1) AS gap_band,
       count(*) AS n_rows, avg((y_true = y_pred)::INT) AS accuracy, avg((y_true = 'draw')::INT) AS draw_share,
       avg(loss) AS log_loss
FROM counted LEFT JOIN labeled_games USING (row_id) GROUP BY ALL"""

CALIBRATION_TABLE = f"""{_WITH_METRICS}
SELECT run_id, label, least(floor(10 * p), 9)::BIGINT AS bin, count(*) AS n_rows, avg(p) AS mean_proba,
       avg((y_true = label)::INT) AS observed_share
FROM (SELECT run_id, y_true, unnest(['win', 'draw', 'loss']) AS label,
             unnest([proba_win, proba_draw, proba_loss]) AS p FROM counted)
WHERE p BETWEEN 0 AND 1 GROUP BY ALL"""

DRAW_TRADEOFF = """
WITH counted AS (
    FROM run_predictions
    WHERE y_true IN ('win', 'draw', 'loss') AND y_pred IN ('win', 'draw', 'loss')
      AND isfinite(proba_win) AND isfinite(proba_draw) AND isfinite(proba_loss)),
calls AS (
    SELECT run_id, threshold, y_true,
           CASE WHEN proba_draw >= threshold THEN 'draw' WHEN proba_win > proba_loss THEN 'win' ELSE 'loss' END AS call
    FROM (SELECT DISTINCT run_id, proba_draw AS threshold FROM counted) JOIN counted USING (run_id))
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY threshold DESC) AS threshold_rank, threshold,
       count(*) FILTER (call = 'draw') AS n_draw_calls,
       avg((y_true = 'draw')::INTEGER) FILTER (call = 'draw') AS precision_draw,
       coalesce(avg((call = 'draw')::INTEGER) FILTER (y_true = 'draw'), 0) AS recall_draw,
       avg((call = y_true)::INTEGER) AS accuracy
FROM calls GROUP BY run_id, threshold"""
