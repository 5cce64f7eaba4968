"""Tests for writing a single sorted CSV file from multiple partitions."""

import pytest

from riskweave.sources.csv_files import (
    range_partition_and_sort,
    write_csv,
    write_csv_file,
)
from tests.support import max_partition_fraction


@pytest.mark.parametrize("n_rows", [0, 1200])
def test_merged_csv_matches_single_partition_output(spark, tmp_path, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id * 7 % 1200 AS place",
        "IF(id % 5 = 0, NULL, ' a,\"' || char(10) || id) AS note",
    )
    write_csv_file(
        range_partition_and_sort(df, "place", 200), str(tmp_path / "joined.csv")
    )
    write_csv(df.repartition(1).sortWithinPartitions("place"), str(tmp_path / "single"))
    (part_file,) = (tmp_path / "single").glob("part-*")
    assert (tmp_path / "joined.csv").read_bytes() == part_file.read_bytes()


@pytest.mark.parametrize("n_rows", [1000, 4000])
def test_partition_size_stays_bounded_as_table_grows(spark, n_rows):
    df = spark.range(n_rows).selectExpr("-id AS place")
    assert (
        max_partition_fraction(range_partition_and_sort(df, "place", 200)) * n_rows
        < 400
    )
