import shutil

import pytest

from foldwright.__main__ import main
from foldwright.catalog import get_jobs
from foldwright.plans.policies.ingest import export_policy_files, load_policy_files
from foldwright.sources.csv_files import read_csv, read_csv_with_sentinel
from foldwright.sources.outputs import Outputs
from foldwright.sources.tables import (
    SchemaError,
    check_same_features,
    read_train_test,
    read_table,
)
from tests.made_up import HEADER
from tests.support import assert_same_rows, to_pandas, read_stored_table


def test_read_table_supports_csv_with_header(spark, tmp_path):
    # Synthetic passenger record.
    (tmp_path / "passengers_train.csv").write_text(
        f'{HEADER}\n1,0,3,"Ash, Mr. ""Al"" ",male,NaN,1,0,A/5 1,7.25,,S\n'
    )
    passenger = read_table(spark, str(tmp_path), "passengers_train").first()
    assert (passenger.name, passenger.age, passenger.fare, passenger.cabin) == (
        'Ash, Mr. "Al" ',
        None,
        7.25,
        None,
    )
    assert (
        dict(read_csv(spark, str(tmp_path / "passengers_train.csv")).dtypes)["Fare"]
        == "double"
    )


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    (tmp_path / "codebook.csv").write_text("variable_description,variable_name\na,b\n")
    with pytest.raises(Exception, match="header"):
        read_table(spark, str(tmp_path), "codebook").collect()


def test_errors_identify_missing_tables_and_columns(spark, odd_source, tmp_path):
    with pytest.raises(FileNotFoundError, match="passengers_train"):
        read_table(spark, str(tmp_path), "passengers_train")
    shutil.copy(
        f"{odd_source}/passengers_test.parquet", tmp_path / "passengers_train.parquet"
    )
    with pytest.raises(SchemaError, match="survived is missing"):
        read_table(spark, str(tmp_path), "passengers_train")
    train_df, test_df = read_train_test(spark, odd_source, "passengers")
    with pytest.raises(SchemaError, match="fare"):
        check_same_features(train_df, test_df.drop("fare"), "survived")


def test_integer_and_decimal_sentinels_are_read_as_null(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,a,b\n-1,-1,-1\n2,-1.0,-1.0\n3,-2,-1.5\n")
    df = read_csv_with_sentinel(
        spark,
        str(tmp_path / "t.csv"),
        {"id": "bigint", "a": "int", "b": "double"},
        "ab",
        -1,
    )
    assert [tuple(row) for row in df.collect()] == [
        (-1, None, None),
        (2, None, None),
        (3, -2, -1.5),
    ]


def test_csv_round_trip_preserves_policies(spark, odd_source, tmp_path):
    train_df, test_df = read_train_test(spark, odd_source, "policies")
    export_policy_files(train_df, test_df, Outputs(spark, str(tmp_path)))
    loaded_df = (
        load_policy_files(spark, str(tmp_path)).where("split = 'train'").drop("split")
    )
    assert not (to_pandas(loaded_df).drop(columns="id") == -1).any(axis=None)
    assert_same_rows(loaded_df.fillna(-1).toArrow(), train_df.toArrow())


def test_rerun_overwrites_only_job_outputs(spark, tmp_path):
    (tmp_path / "notes").write_text("not an output")
    for row_count in (5, 2):
        Outputs(spark, str(tmp_path)).table(
            "t", spark.range(row_count).selectExpr("id", "id AS part"), ["part"]
        )
    with pytest.raises(FileExistsError):
        Outputs(spark, str(tmp_path)).table("notes", spark.range(1))
    assert (
        len(read_stored_table(tmp_path, "t")) == 2
        and (tmp_path / "notes").read_text() == "not an output"
    )


def test_cli_lists_jobs_and_requires_path_arguments(capsys):
    main([])
    assert len(capsys.readouterr().out.splitlines()) == len(get_jobs())
    with pytest.raises(SystemExit):
        main(["score_saved_model", "--source", "somewhere"])
    assert "needs --output and --model" in capsys.readouterr().err
