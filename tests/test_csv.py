"""Tests for CSV read and write compatibility with single-machine tools such as pandas."""

from datetime import date

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, spark_partition_id

from tests.builders import make_df, collect_tuples
from tickloom.errors import DataError
from tickloom.sources.csv_files import read_panel_csv, write_table_csv


def read_with_pandas(csv_dir):
    return pd.concat(
        pd.read_csv(file, index_col=0) for file in sorted(csv_dir.glob("part-*.csv"))
    )


def test_rows_are_globally_sorted_across_part_files(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    unsorted_df = spark.range(500).select((col("id") * 7 % 500).alias("key"))
    write_table_csv(unsorted_df, str(tmp_path / "out"), ["key"], index=True)
    assert len(list((tmp_path / "out").glob("part-*.csv"))) > 1
    written = read_with_pandas(tmp_path / "out")
    assert written.index.name is None
    assert list(written.index) == list(written.key) == list(range(500))


def test_strings_and_doubles_round_trip(spark, tmp_path):
    strings = [
        "",
        None,
        " a ",
        "a,b",
        'say "x"',
        "a\nb",
        "a\r\nb",
        "\\",
        '\\"',
        "#a",
        "é\t",
        '""',
    ]
    doubles = [None, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, float("inf")] * 2
    rows = list(zip(range(12), strings, doubles))
    schema = "id bigint, tic string, close double"
    path = str(tmp_path / "out")
    write_table_csv(make_df(spark, schema, rows), path, ["id"])
    assert (
        collect_tuples(read_panel_csv(spark, path, schema), "id", "tic", "close")
        == rows
    )


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "plain file.csv").write_text("tic,close,day\nA,1.5,1\n")
    (tmp_path / "indexed.csv").write_bytes(b",day,close,extra,tic\r\n7,2.0,2.5,x,B\r\n")
    schema = "tic string, close double, day int, row_index bigint, basket_id bigint"
    panel = read_panel_csv(spark, str(tmp_path), schema)
    assert collect_tuples(panel, *panel.columns) == [
        ("A", 1.5, 1, None, 0),
        ("B", 2.5, 2, 7, 0),
    ]


def test_skips_file_inspection_until_external_file_is_added(
    spark, tmp_path, monkeypatch
):
    schema = "tic string, close double"
    path = str(tmp_path / "out")
    write_table_csv(make_df(spark, schema, [("A", 1.0)]), path, ["tic"])
    with monkeypatch.context() as patch:
        patch.delattr("tickloom.sources.csv_files._inspect_files")
        assert collect_tuples(read_panel_csv(spark, path, schema), "tic", "close") == [
            ("A", 1)
        ]
    (tmp_path / "out" / "more.csv").write_text("close,tic\n2,B\n")
    assert collect_tuples(read_panel_csv(spark, path, schema), "tic", "close") == [
        ("A", 1),
        ("B", 2),
    ]


def test_large_file_is_split_across_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "1k")
    (tmp_path / "panel.csv").write_text("tic,close\n" + '"A,B",1\n' * 1000)
    panel = read_panel_csv(spark, str(tmp_path), "tic string, close double")
    assert panel.select(spark_partition_id()).distinct().count() > 1
    assert collect_tuples(panel, "tic", "close") == [("A,B", 1)] * 1000


def test_missing_column_raises_data_error(spark, tmp_path):
    (tmp_path / "good.csv").write_text("tic,close\nA,1\n")
    (tmp_path / "bad.csv").write_text("tic,close_30_sma\nA,1\n")
    with pytest.raises(DataError, match="lack one of the columns"):
        read_panel_csv(spark, str(tmp_path), "tic string, close double")


def test_empty_table_round_trips(spark, tmp_path):
    write_table_csv(
        make_df(spark, "tic string", []), str(tmp_path / "out"), ["tic"], index=True
    )
    assert read_panel_csv(spark, str(tmp_path / "out"), "tic string").isEmpty()


def test_existing_files_are_never_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table_csv(spark.range(1), str(tmp_path), ["id"])
    assert (tmp_path / "notes.txt").read_text() == "keep"
