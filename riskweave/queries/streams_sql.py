"""DuckDB SQL for the expected results of streaming jobs that have no equivalent batch query."""

from riskweave.queries.common_sql import cells, finite_or_default, missing_counts
from riskweave.queries.evaluation_sql import TRAIN_WITH_FOLDS

PREVIOUS_APPLICATION_MISSING_PROFILE = f"""
    SELECT *, 100 * n_missing / n_rows AS missing_percent
    FROM ({missing_counts("previous_application")})"""

_EXT_SOURCE_COLUMNS = "ext_source_1, ext_source_2, ext_source_3"
_UNPIVOTED_TRAIN = cells(
    f"SELECT target, fold, {_EXT_SOURCE_COLUMNS} FROM ({TRAIN_WITH_FOLDS})",
    "target, fold",
)
_UNPIVOTED_TEST = cells(
    f"SELECT sk_id_curr, {_EXT_SOURCE_COLUMNS} FROM application_test", "sk_id_curr"
)

NAIVE_BAYES_SCORES = f"""
    WITH fitting AS (
        SELECT *, {finite_or_default("value", "fill")} AS x FROM (
            SELECT *, avg({finite_or_default("value")}) OVER (PARTITION BY model, column_name) AS fill
            FROM ({_UNPIVOTED_TRAIN}) JOIN (SELECT unnest(range(5)) AS model) ON fold != model)
        WHERE fill IS NOT NULL),
    smoothing AS (
        SELECT model, 1e-9 * max(spread) AS epsilon
        FROM (SELECT model, var_pop(x) AS spread FROM fitting GROUP BY model, column_name)
        GROUP BY model),
    classes AS (
        SELECT model, target, column_name, any_value(fill) AS fill, count(*) AS n, avg(x) AS mean,
            var_pop(x) + any_value(epsilon) AS spread
        FROM fitting JOIN smoothing USING (model) GROUP BY ALL),
    evidence AS (
        SELECT sk_id_curr, model, target,
            ln(max(n)) - sum(ln(spread) + ({finite_or_default("value", "fill")} - mean) ^ 2 / spread) / 2
                AS weight
        FROM ({_UNPIVOTED_TEST}) JOIN classes USING (column_name) GROUP BY ALL),
    odds AS (
        SELECT *, exp(weight - max(weight) OVER (PARTITION BY sk_id_curr, model)) AS share
        FROM evidence)
    SELECT sk_id_curr, avg(probability) AS score FROM (
        SELECT sk_id_curr, sum(target * share) / sum(share) AS probability
        FROM odds GROUP BY sk_id_curr, model)
    GROUP BY sk_id_curr"""
