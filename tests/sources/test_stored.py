import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.sources.changes import MergeOnReadTable
from tallyhouse.sources.files import Folder
from tallyhouse.sources.stored import StoredTable, publish
from tests.awkward import NAMES
from tests.comparison import assert_rows


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "table"))
    stored_table.overwrite(
        spark.createDataFrame([(1, "x"), (None, "y")], "id long, old string"),
        note={"n": 1},
    )
    return stored_table


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_data_round_trips_in_each_format(spark, tmp_path, file_format):
    data = list(enumerate(name for name in NAMES if name != ""))
    df = spark.createDataFrame(data, "id int, name string")
    StoredTable(spark, str(tmp_path), file_format).overwrite(df)
    assert_rows(StoredTable(spark, str(tmp_path)).read(), data)


def test_reading_missing_table_raises(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "nothing"))
    assert (table.exists(), table.note(), table.unused_folders()) == (False, {}, [])
    with pytest.raises(FileNotFoundError):
        table.read()


def test_overwrite_with_merge_schema_keeps_columns_and_replaces_rows(spark, table):
    for _ in range(2):
        table.overwrite(
            spark.createDataFrame([("z", 2)], "new string, id long"), merge_schema=True
        )
        assert table.read().columns == ["id", "old", "new"]
        assert_rows(table.read(), [(2, None, "z")])


def test_merge_schema_rejects_column_type_change(spark, table):
    with pytest.raises(TypeError, match="'id' is stored as bigint, not as string"):
        table.overwrite(spark.createDataFrame([("2",)], "id string"), merge_schema=True)
    assert_rows(table.read(), [(1, "x"), (None, "y")])


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="disk on fire"):
        table.overwrite(
            spark.range(8).filter("if(id = 7, raise_error('disk on fire'), true)")
        )
    assert table.note() == {"n": 1}
    assert_rows(spark.read.parquet(table.path), [(1, "x"), (None, "y")])

    table.overwrite(table.read().filter("id = 1"))
    assert_rows(table.read(), [(1, "x")])
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True, True]


def test_partitioning_preserves_column_order_and_types(table):
    table.overwrite(table.read(), partition_by=["id"])
    assert (Path(table.path) / "id=1").is_dir()
    assert table.row_count() == 2
    assert table.read().dtypes == [("id", "bigint"), ("old", "string")]
    assert_rows(table.read(), [(1, "x"), (None, "y")])


@pytest.mark.parametrize("partition_by", [[], ["id"]])
def test_overwrite_with_empty_dataframe_truncates_table(table, partition_by):
    table.overwrite(
        table.read().filter("id > 99").distinct(), partition_by=partition_by
    )
    assert (table.row_count(), table.read().columns) == (0, ["id", "old"])
    assert_rows(table.read(), [])


@pytest.mark.parametrize("rows", [2, 0])
def test_external_readers_see_only_latest_published_data(spark, tmp_path, rows):
    table_path = str(tmp_path / "table")
    export_path = str(tmp_path / "export")
    publish(spark.range(10, 15), table_path, export_path)
    publish(spark.range(rows), table_path, export_path)
    assert sorted(pq.read_table(table_path)["id"].to_pylist()) == list(range(rows))
    assert_rows(spark.read.csv(export_path, "id long", header=True), zip(range(rows)))
    assert (
        spark.read.csv(export_path, header=True, recursiveFileLookup=True).count()
        == rows
    )


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        StoredTable(spark, str(tmp_path)).overwrite(spark.range(1))
    assert [entry.name for entry in tmp_path.iterdir()] == ["notes.txt"]


@pytest.mark.parametrize(
    ("whole", "moves"), [(True, 1), (True, 2), (False, 4), (False, 6)]
)
def test_recovers_from_interrupted_commit(spark, table, monkeypatch, whole, moves):
    table.overwrite(table.read(), partition_by=["old"])
    df = spark.createDataFrame([(7, "x")], table.read().schema)
    move_to = Folder.move_to
    moved = []

    def failing_move_to(folder, target):
        move_to(folder, target)
        moved.append(target)
        if len(moved) == moves:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "move_to", failing_move_to)
        if whole:
            table.overwrite(df, note={"n": 2})
        else:
            table.overwrite_partitions(df, "old", note={"n": 2})
    assert table.note() == {"n": 2}
    assert_rows(table.read(), [(7, "x")] if whole else [(7, "x"), (None, "y")])


def test_merge_on_read_writes_changes_once_and_keeps_highest_version(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), ["id"], ["version"])
    table.base.overwrite(spark.range(200).selectExpr("id", "int(NULL) AS version"))
    for batch_id in range(30):
        batch_df = spark.range(5 * batch_id, 5 * batch_id + 10, numPartitions=1)
        table.changes.append(batch_df.withColumn("version", F.lit(batch_id)))
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert rows_written == 200 + 30 * 10
    expected = [(key, min(key // 5, 29) if key < 155 else None) for key in range(200)]
    assert_rows(table.read(), expected)

    table.fold()
    assert_rows(spark.read.parquet(table.base.path), expected)
    assert not any("/changes/" in file for file in table.read().inputFiles())
    table.changes.append(spark.range(150).withColumn("version", F.lit(-1)))
    assert_rows(table.read(), expected)


def test_csv_export_preserves_sort_order_across_files(spark, tmp_path, tight_limits):
    StoredTable(spark, str(tmp_path), "csv").overwrite(
        spark.range(50).orderBy(F.desc("id"))
    )
    files = sorted(tmp_path.glob("*.csv"))
    exported_ids = [
        row["id"]
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1
    assert exported_ids == [str(number) for number in reversed(range(50))]
