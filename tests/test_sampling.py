"""Tests for seeded sampling of applicants and histories."""

from collections import Counter

import pytest

from riskweave.operators.ordering import MAX_SINGLE_PARTITION_ROWS
from riskweave.operators.sampling import sample_entities, sample_one_history
from riskweave.queries import profiles, profiles_sql, selection
from riskweave.sources.schemas import RAW_TABLES
from riskweave.sources.tables import read_table
from tests.support import (
    assert_same_table,
    max_partition_fraction,
    collect_sorted_rows,
    run_sql,
)


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(50_000)
    sampled_rows = collect_sorted_rows(sample_entities(df, "id", 40, seed=1))
    assert len(set(sampled_rows)) == 40
    assert (
        collect_sorted_rows(sample_entities(df.repartition(5), "id", 40, seed=1))
        == sampled_rows
    )
    assert collect_sorted_rows(sample_entities(df, "id", 40, seed=2)) != sampled_rows


@pytest.mark.parametrize("n_rows", [0, 7])
def test_returns_all_rows_when_sample_size_exceeds_row_count(spark, n_rows):
    assert sample_entities(spark.range(n_rows), "id", 10).count() == n_rows


def test_large_sample_contains_smaller_sample_and_stays_distributed(unmerged_spark):
    df = unmerged_spark.range(3 * MAX_SINGLE_PARTITION_ROWS)
    small_df, large_df = (
        sample_entities(df, "id", MAX_SINGLE_PARTITION_ROWS + offset)
        for offset in (0, 1)
    )
    assert large_df.count() == MAX_SINGLE_PARTITION_ROWS + 1
    assert small_df.join(large_df, "id", "left_anti").isEmpty()
    assert max_partition_fraction(large_df) < 0.5


def test_sampled_cohort_is_representative_with_complete_histories(spark, medium_tables):
    sample_pdf = selection.sample_cohort(spark, medium_tables).toPandas()
    population_pdf = run_sql(
        """
        SELECT sk_id_curr, target, count(row_id) AS n_card_rows
        FROM application_train LEFT JOIN credit_card_balance USING (sk_id_curr) GROUP BY ALL""",
        medium_tables,
    ).to_pandas()
    assert (
        sample_pdf.sk_id_curr.nunique() == len(sample_pdf.merge(population_pdf)) == 1000
    )
    assert sample_pdf.target.mean() == pytest.approx(
        population_pdf.target.mean(), abs=0.03
    )
    assert (
        sample_pdf.sk_id_curr < population_pdf.sk_id_curr.median()
    ).mean() == pytest.approx(0.5, abs=0.05)


def test_history_sampling_is_weighted_by_row_count(spark):
    df = spark.range(20).selectExpr("IF(id < 15, -1, id) AS key")
    sample_counts = Counter(
        tuple(collect_sorted_rows(sample_one_history(df, "key", seed)))
        for seed in range(24)
    )
    assert 12 <= sample_counts[((-1,),) * 15] < 24
    assert all(len(set(rows)) == 1 for rows in sample_counts)


def test_sampled_credit_includes_all_its_balance_records(spark, awkward_tables):
    sample_df = selection.sample_one_history(spark, awkward_tables)
    balance_sql = f"SELECT * FROM bureau_balance WHERE sk_id_bureau = {sample_df.first().sk_id_bureau}"
    assert_same_table(sample_df, run_sql(balance_sql, awkward_tables))


def test_sampled_profile_approximates_exact_profile(spark, medium_tables):
    exact = run_sql(profiles_sql.COLUMN_PROFILES, medium_tables).to_pandas()
    exact = (
        exact[exact.table_name == "application_train"]
        .set_index("column_name")
        .missing_percent
    )
    sampled = profiles.sampled_missing_profile(spark, medium_tables).collect()
    assert {row.n_sampled for row in sampled} == {5000}
    estimates = {row.column_name: row.missing_percent for row in sampled}
    assert estimates == pytest.approx(exact.to_dict(), abs=2.0)


def test_sample_raw_tables_keeps_all_rows_for_sampled_applicants(
    spark, small_tables, tmp_path
):
    row_counts = dict(
        selection.sample_raw_tables(spark, small_tables, str(tmp_path), 200).collect()
    )
    assert row_counts["application_train"] + row_counts["application_test"] == 200
    applicants_sql = f"SELECT sk_id_curr FROM '{tmp_path}/application_*/*.parquet'"
    credits_sql = (
        f"SELECT sk_id_bureau FROM bureau WHERE sk_id_curr IN ({applicants_sql})"
    )
    for name in RAW_TABLES:
        predicate = f"sk_id_curr IN ({applicants_sql})"
        if name == "bureau_balance":
            predicate = f"sk_id_bureau IN ({credits_sql})"
        expected = run_sql(f"SELECT * FROM {name} WHERE {predicate}", small_tables)
        assert_same_table(read_table(spark, str(tmp_path), name), expected)
        assert row_counts[name] == expected.num_rows > 0
