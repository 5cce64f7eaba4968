"""Folds, ROC AUC and cross-validated default rates in DuckDB SQL."""

from riskweave.queries.common_sql import nan_to_null

TRAIN_WITH_FOLDS = """
    SELECT *, (ntile(5) OVER (ORDER BY sk_id_curr) - 1)::INT AS fold FROM application_train"""

FOLDS = f"SELECT sk_id_curr, fold FROM ({TRAIN_WITH_FOLDS})"


def _auc(scores_sql: str, group_keys: str) -> str:
    """Build a query for ROC AUC per group, using the Mann-Whitney statistic with mid-ranks."""
    return f"""
        WITH ranked AS (
            SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY s)
                + (count(*) OVER (PARTITION BY {group_keys}, s) - 1) / 2 AS mid_rank
            FROM (SELECT *, coalesce({nan_to_null("score")}, 0) AS s FROM ({scores_sql})))
        SELECT {group_keys}, count(*) FILTER (target = 1) AS n_positive,
            count(*) - n_positive AS n_negative,
            (sum(mid_rank) FILTER (target = 1) - n_positive * (n_positive + 1) / 2)
                / nullif(n_positive * n_negative, 0) AS auc
        FROM ranked GROUP BY {group_keys}"""


POOLED_AUC = _auc("SELECT * FROM base_scores_train", "feature_version, model_name")

AUC_PER_FOLD = _auc(
    """
    SELECT *, (ntile(5) OVER (
        PARTITION BY feature_version, model_name ORDER BY sk_id_curr) - 1)::INT AS fold
    FROM base_scores_train""",
    "feature_version, model_name, fold",
)

DEFAULT_RATE_SCORES = f"""
    WITH train AS ({TRAIN_WITH_FOLDS}),
    models AS (SELECT unnest(range(5)) AS model),
    fitting AS (SELECT model, organization_type, target FROM train JOIN models ON fold != model),
    rates AS (SELECT model, organization_type, avg(target) AS rate FROM fitting GROUP BY ALL),
    overall AS (SELECT model, avg(target) AS overall_rate FROM fitting GROUP BY model),
    scored AS (
        SELECT sk_id_curr, 0 AS test, target, fold, organization_type, fold AS model FROM train
        UNION ALL
        SELECT sk_id_curr, 1, NULL, NULL, organization_type, unnest(range(5)) FROM application_test)
    SELECT sk_id_curr, test, target, fold, avg(coalesce(rate, overall_rate)) AS score
    FROM scored JOIN overall USING (model)
    LEFT JOIN rates ON rates.model = scored.model
        AND rates.organization_type IS NOT DISTINCT FROM scored.organization_type
    GROUP BY ALL"""
