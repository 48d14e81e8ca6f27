"""DuckDB reference SQL for the queries in `pregame.queries.modeling` that need no iterative training."""

from pregame.queries.datasets_sql import WITH_SPLITS
from pregame.queries.evaluation_sql import build_metric_ctes

_WITH_BASELINES = f"""{WITH_SPLITS},
priors AS (
    SELECT split, first(label ORDER BY train DESC, label) AS y_pred,
           sum(if(label = 'win', train, 0)) / sum(train) AS proba_win,
           sum(if(label = 'draw', train, 0)) / sum(train) AS proba_draw,
           sum(if(label = 'loss', train, 0)) / sum(train) AS proba_loss
    FROM split_counts GROUP BY ALL),
baselines AS (
    SELECT 'prior' AS model, * FROM priors
    UNION ALL
    SELECT 'majority', split, y_pred, (y_pred = 'win')::INT, (y_pred = 'draw')::INT, (y_pred = 'loss')::INT
    FROM priors)"""

BASELINE_PREDICTIONS = f"""{_WITH_BASELINES}
SELECT model, row_id, label AS y_true, y_pred, proba_win, proba_draw, proba_loss
FROM temporal JOIN baselines USING (split) WHERE split_part = 'test'"""

BASELINE_RECORDS = f"""{_WITH_BASELINES},
predictions AS (
    SELECT model || '__' || split AS run_id, label AS y_true, baselines.*, unnest(range(test)) AS repetition
    FROM split_counts JOIN baselines USING (split)),
{build_metric_ctes("predictions")},
params AS (
    SELECT model || '__' || split AS run_id, sum(train) AS n_train, sum(test) AS n_test, 42 AS seed,
           (SELECT count(*) FROM labeled_games) AS n_rows,
           (SELECT count(*) FROM labeled_games WHERE label = 'win') AS count_win,
           (SELECT count(*) FROM labeled_games WHERE label = 'draw') AS count_draw,
           (SELECT count(*) FROM labeled_games WHERE label = 'loss') AS count_loss
    FROM split_counts JOIN baselines USING (split) GROUP BY 1)
SELECT run_id AS run_name, entry, 'param' AS kind, number::DOUBLE AS entry_value
FROM params UNPIVOT (number FOR entry IN (* EXCLUDE (run_id)))
UNION ALL
SELECT run_id, entry, 'metric', number FROM metrics UNPIVOT (number FOR entry IN (* EXCLUDE (run_id, n_rows)))"""
