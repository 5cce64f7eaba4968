"""Tests for CSV I/O, line validation, feature sets, prediction files and keyed tables."""

import gzip
from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from riskweave.queries.features import cash_features
from riskweave.sources.csv_files import scan_csv, write_csv
from riskweave.sources.csv_lines import validate_lines
from riskweave.sources.feature_sets import (
    FeatureSet,
    load_feature_set,
    write_feature_set,
)
from riskweave.sources.keyed_table import KeyedTable
from riskweave.sources.predictions import PredictionFiles
from riskweave.sources.schemas import SCHEMAS
from riskweave.sources.tables import read_table, write_table
from riskweave.storage import (
    new_shared_path,
    read_json,
    encode_file_name,
    scratch_tables,
    get_shared_folder,
    write_json,
)
from tests.support import assert_same_table, collect_sorted_rows


@pytest.mark.parametrize("name", SCHEMAS)
def test_csv_and_parquet_reads_match(spark, tiny_tables, tmp_path, name):
    df = read_table(spark, tiny_tables, name)
    write_csv(df, str(tmp_path / f"{name}.csv.gz"), compression="gzip")
    expected_df = df.replace(["", "NA", "N/A"], None)
    assert_same_table(
        read_table(spark, str(tmp_path), name), expected_df, rtol=0, atol=0
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table bureau"):
        read_table(spark, str(tmp_path), "bureau")


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = [
        " a ",
        '"',
        'x,"y"',
        "back\\",
        "two\nlines",
        "cr\r\nlf",
        "#",
        "null",
        "é" * 5000,
    ]
    numbers = [inf, -inf, 1e-320, 0.1 + 0.2, 1e308, 365243.0, None, 0.0, -1.0]
    df = spark.createDataFrame(zip(texts, numbers, strict=True), "t string, x double")
    write_csv(df, str(tmp_path / "t"))
    assert_same_table(
        scan_csv(spark, str(tmp_path / "t"), df.schema), df, rtol=0, atol=0
    )


def test_csv_with_strings_is_read_in_parallel_and_numbered_in_file_order(
    spark, tmp_path
):
    session = spark.newSession()
    csv_dir = tmp_path / "pos_cash_balance.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    csv_dir.mkdir()
    for name, row_nums in {
        "a": range(1, 41),
        "b": range(41, 41),
        "c": range(41, 901),
    }.items():
        lines = [
            "SK_DPD,contract_status",
            *(f'{row_num},"say ""a,b"""' for row_num in row_nums),
        ]
        (csv_dir / f"{name}.csv").write_text("\n".join(lines))
    assert scan_csv(session, str(csv_dir)).rdd.getNumPartitions() > 8
    df = read_table(session, str(tmp_path), "pos_cash_balance")
    assert collect_sorted_rows(df) == [
        (row_num, 'say "a,b"', row_num) for row_num in range(1, 901)
    ]
    assert not any(path.endswith(".csv") for path in df.inputFiles())


def test_overwriting_table_archives_previous_version(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "t")
    assert write_table(spark.range(5), str(tmp_path), "t").count() == 5
    assert spark.read.parquet(f"{tmp_path}/_archive/t.parquet-*").count() == 3


def test_schema_is_inferred_from_all_rows(spark, tmp_path):
    lines = ["id,gappy,ratio,code", *["1,2,3,4"] * 2000, "2,NA,-inf,x"]
    (tmp_path / "t.csv").write_text("\n".join(lines))
    df = read_table(spark, str(tmp_path), "t")
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "double", "string"]
    assert collect_sorted_rows(df)[-1] == (2, None, -inf, "x")


def test_aggregates_export_with_nonstandard_casing_and_columns(spark, tmp_path):
    lines = ["MONTHS_BALANCE,SK_ID_CURR,STATE,SK_DPD,SK_DPD_DEF,FEE"]
    lines += [f"-1,7,open,{days}.0,,1.5" for days in (0, 0, 0, 0, 0, 6, 99)]
    (tmp_path / "POS_CASH_balance.csv").write_text("\n".join(lines))
    (row,) = cash_features(spark, str(tmp_path)).collect()
    assert (row.sk_id_curr, row.cash_state_max, row.cash_fee_mean) == (7, 0, 1.5)
    assert (row.cash_sk_dpd_mean_over_6, row.cash_sk_dpd_mean_over_12) == (1, 15)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("a,b\n1,seven", "b is not of type int: seven"),
        ("b,a\n1,2", "header does not conform"),
    ],
)
def test_csv_schema_mismatch_raises(spark, tmp_path, content, complaint):
    (tmp_path / "first.csv").write_text("a,b\n1,2")
    (tmp_path / "second.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        scan_csv(spark, str(tmp_path), StructType.fromDDL("a int, b int")).collect()


def test_lines_are_skipped_accepted_or_rejected_with_first_error(spark):
    # Synthetic malformed lines, mapped to the expected error type and column.
    errors = {
        "1,a,2": ("shape", None),
        "1,a,2,3,4": ("shape", None),
        ',"a,x,y': ("shape", None),
        " ": ("shape", None),
        ",a,two,three": ("number", "n"),
        "1,a,2147483648,1": ("number", "n"),
        "1,a,inf,1": ("number", "n"),
        "1,a,2, 3": ("number", "x"),
        "1,a,2,Infinity": ("number", "x"),
        '"NULL",a,2,3': ("key", "id"),
    }
    valid_records = {
        '7.0," a,""b"" ",2e1,-inf': (7, ' a,"b" ', 20, -inf),
        '"8",N/A,nan,""': (8, None, None, None),
    }
    lines = ["", "id,t,n,x", *errors, *valid_records]
    lines_df = spark.createDataFrame([(line,) for line in lines], "line_text string")
    schema = StructType.fromDDL("id long, t string, n int, x double")
    result = validate_lines(lines_df, schema, keys=["id"])
    assert {
        line: tuple(error) for line, *error in collect_sorted_rows(result.rejected)
    } == errors
    assert collect_sorted_rows(result.accepted) == list(valid_records.values())
    assert result.count() == (12, 2)


def test_loads_externally_written_feature_sets(spark, tmp_path):
    csv_by_split = {
        "train": "sk_id_curr,target,x,test\n7.0,1.0,inf,0\n,0.0,1.5,0\n9007199254740993,0,,0",
        "test": "x,sk_id_curr,target,test\n-inf,8.0,,1",
    }
    for split, content in csv_by_split.items():
        (tmp_path / f"2.0-features-{split}").mkdir()
        (tmp_path / f"2.0-features-{split}/all.csv.gz").write_bytes(
            gzip.compress(content.encode())
        )
    feature_set = load_feature_set(spark, str(tmp_path), "2.0")
    assert feature_set.features == ["x"]
    assert collect_sorted_rows(feature_set.train) == [
        (7, 1, inf, 0),
        (2**53 + 1, 0, None, 0),
    ]
    assert collect_sorted_rows(feature_set.test) == [(-inf, 8, None, 1)]


def test_overwriting_feature_set_preserves_other_versions(spark, tmp_path):
    def write_version(version, n_rows, test_feature="x"):
        train_df = spark.range(n_rows).selectExpr("id AS sk_id_curr", "1D AS x")
        test_df = train_df.withColumnRenamed("x", test_feature)
        write_feature_set(FeatureSet(train_df, test_df), str(tmp_path), version)

    write_version("1.0", 3)
    write_version("1.1", 5)
    write_version("1.0", 0)
    assert load_feature_set(spark, str(tmp_path), "1.0").test.count() == 0
    assert load_feature_set(spark, str(tmp_path), "1.1").test.count() == 5
    assert (
        spark.read.csv(f"{tmp_path}/_archive/1.0-features-test-*", header=True).count()
        == 3
    )
    write_version("1.2", 1, test_feature="y")
    with pytest.raises(ValueError, match="only one split"):
        load_feature_set(spark, str(tmp_path), "1.2")


def test_prediction_files_match_export_format(spark, tmp_path):
    rows = [(2**40, 1, 0.1 + 0.2), (2, 0, nan)]
    scores_df = spark.createDataFrame(
        rows, "sk_id_curr long, target int, score double"
    ).coalesce(1)
    files = PredictionFiles(str(tmp_path), "1.3", "base-a")
    files.write_out_of_fold(scores_df)
    files.write_test(scores_df)
    (train_csv,), (test_csv,) = (
        tmp_path.glob(f"{f}/1.3-base-a/*.csv") for f in ("pred*", "subm*")
    )
    assert train_csv.read_text().split() == [
        "sk_id_curr,target,base-a",
        "1099511627776,1,0.30000000000000004",
        "2,0,0.0",
    ]
    assert test_csv.read_text().split() == [
        "sk_id_curr,target",
        "1099511627776,0.30000000000000004",
        "2,",
    ]


def test_prediction_files_do_not_collide_for_edge_case_model_names(spark, tmp_path):
    model_keys = [
        ("1", "a-b"),
        ("1-a", "b"),
        ("1", "A-b "),
        ("_", "../*,{x}"),
        ("", "Target"),
    ]
    prediction_files = [PredictionFiles(str(tmp_path), *key) for key in model_keys]
    for index, files in enumerate(prediction_files):
        scores_df = spark.sql(f"SELECT {index} AS sk_id_curr, 1 AS target, 1D AS score")
        files.write_out_of_fold(scores_df)
    for index, files in enumerate(prediction_files):
        assert collect_sorted_rows(files.read_out_of_fold(spark)) == [(index, 1, 1.0)]


def test_upsert_handles_replays_partial_writes_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", compact_after=3, n_buckets=1)

    def upsert(batch_name, *rows):
        table.upsert(spark.createDataFrame(list(rows), "id int, x string"), batch_name)

    upsert("first", (1, "a"), (2, "b"))
    failing_df = spark.range(1).selectExpr(
        "int(id)", "string(raise_error('stopped')) AS x"
    )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(failing_df, "second")
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    upsert("second", (2, None), (3, "c"))
    upsert("third", (3, "d"))
    upsert("second", (2, "replayed"), (3, "replayed"))
    upsert("fourth", (4, "e"))
    superseded = [path.rpartition("-")[2] for path in table.superseded_paths()]
    assert superseded == ["first", "second", "third"]
    assert collect_sorted_rows(table.read()) == [
        (1, "a"),
        (2, None),
        (3, "d"),
        (4, "e"),
    ]
    assert collect_sorted_rows(table.read(only=spark.range(3, 9))) == [
        (3, "d"),
        (4, "e"),
    ]


def test_single_key_compaction_and_lookup_touch_only_one_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", compact_after=2, n_buckets=8)
    table.upsert(spark.range(0).selectExpr("id", "'none' AS x"))
    assert collect_sorted_rows(table.read()) == []
    table.upsert(spark.range(400).selectExpr("id", "'old' AS x"))
    files_before = set(table.read().inputFiles())
    table.upsert(spark.range(7, 8).selectExpr("id", "'new' AS x"))
    assert (len(files_before), len(files_before - set(table.read().inputFiles()))) == (
        8,
        1,
    )
    result_df = table.read(only=spark.sql("SELECT 7 AS id"))
    assert (collect_sorted_rows(result_df), len(result_df.inputFiles())) == (
        [(7, "new")],
        1,
    )
    assert table.read().count() == 400


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as store:
        files = [
            Path(uri.removeprefix("file:"))
            for uri in store(spark.range(3)).inputFiles()
        ]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)


def test_new_shared_paths_are_unique_and_under_shared_folder(spark):
    assert new_shared_path(spark, "job").startswith(get_shared_folder(spark))
    assert new_shared_path(spark, "job") != new_shared_path(spark, "job")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_truncated_json_file_is_treated_as_missing(spark, tmp_path):
    path = tmp_path / "note.json"
    assert read_json(spark, str(path)) is None
    write_json(spark, str(path), {"é": [1, None]})
    assert read_json(spark, str(path)) == {"é": [1, None]}
    (tmp_path / "cut.json").write_text(path.read_text()[:5])
    assert read_json(spark, str(tmp_path / "cut.json")) is None


def test_encoded_file_names_do_not_collide():
    names = ["a b", "a~20b", "a/b", "_a", ".a", "é", "e"]
    assert len({encode_file_name(name) for name in names}) == len(names)
