"""DuckDB SQL for merged and exported predictions."""

from riskweave.queries.common_sql import nan_to_null


def _merge_scores_sql(table: str, join_keys: str) -> str:
    first, *others = (
        f"""(
        SELECT {join_keys}, coalesce({nan_to_null("score")}, 0) AS base_{suffix} FROM {table}
        WHERE feature_version = '1.3' AND model_name = 'base-{suffix}')"""
        for suffix in "abcdef"
    )
    return f"SELECT * FROM {first} {' '.join(f'JOIN {subquery} USING ({join_keys})' for subquery in others)}"


MERGED_TEST_SCORES = _merge_scores_sql("base_scores_test", "sk_id_curr")

MERGED_SCORES = f"""
    SELECT sk_id_curr, 0 AS test, * EXCLUDE (sk_id_curr)
    FROM ({_merge_scores_sql("base_scores_train", "sk_id_curr, target")})
    UNION ALL BY NAME
    SELECT *, 1 AS test FROM ({MERGED_TEST_SCORES})"""

EXPORTED_SCORES = f"""
    SELECT feature_version, model_name, 0 AS test, sk_id_curr, target,
        coalesce({nan_to_null("score")}, 0) AS score
    FROM base_scores_train
    UNION ALL
    SELECT feature_version, model_name, 1, sk_id_curr, NULL, {nan_to_null("score")}
    FROM base_scores_test"""
