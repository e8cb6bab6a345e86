"""Tests for CSV I/O, file manifests, keyed tables and the shared work directory."""

import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from tests.awkward import EDGE_CASE_TEXTS
from tests.compare import assert_same_rows
from wardmill.sources import csv, workspace
from wardmill.sources.files import list_files
from wardmill.sources.keyed_table import LOADS_PER_MERGE, KeyedTable
from wardmill.sources.storage import MissingSourceError


@pytest.mark.parametrize("dialect", [csv.COMMA_DIALECT, csv.SEMICOLON_DIALECT])
def test_csv_round_trip_is_lossless(spark, tmp_path, dialect):
    texts = [None, "\0", "\r", '""', "#", "\ufeff", "x" * 100_000, *EDGE_CASE_TEXTS]
    rows = [
        (text, 0.1 + 0.2, datetime(2021, 3, 28, 2, 30, 0, 1), text) for text in texts
    ]
    df = spark.createDataFrame(
        rows, "first string, number double, time timestamp_ntz, last string"
    )
    assert_same_rows(csv.write_csv(df, str(tmp_path), dialect), rows)


def test_csv_columns_are_mapped_by_position(spark, tmp_path):
    (tmp_path / "file.csv").write_bytes(
        'b;a\r\n"Côte; d""Or";007\r\n;x\r\n'.encode("latin-1")
    )
    source = str(tmp_path)
    dialect = csv.Dialect(";", "ISO-8859-1")
    assert_same_rows(
        csv.read_csv_named(spark, source, ["a", "b"], dialect),
        [('Côte; d"Or', "007"), (None, "x")],
    )
    assert_same_rows(
        csv.read_csv_typed(spark, source, "a string, b int", dialect),
        [('Côte; d"Or', 7), (None, None)],
    )
    assert csv.read_csv_named(spark, source, dialect=dialect).columns == ["b", "a"]


def test_schema_is_inferred_from_all_rows(spark, tmp_path):
    (tmp_path / "file.csv").write_text(
        "n,x,text\n" + "1,1,1\n" * 5000 + '2,0.5,"a\nb"\n'
    )
    assert csv.read_csv_inferred(spark, str(tmp_path)).dtypes == [
        ("n", "int"),
        ("x", "double"),
        ("text", "string"),
    ]


def test_large_csv_without_multiline_fields_is_split_into_partitions(
    spark, settings, tmp_path
):
    (tmp_path / "file.csv").write_text("n\n" + "1\n" * 5000)
    settings("spark.sql.files.maxPartitionBytes", "1000")
    for schema, dialect in (
        ("n int", csv.COMMA_DIALECT),
        ("n string", csv.Dialect(line_breaks=False)),
    ):
        df = csv.read_csv_typed(spark, str(tmp_path), schema, dialect)
        assert df.rdd.getNumPartitions() > 5 and df.count() == 5000


def test_copy_tables_validates_all_paths_before_writing(spark, tmp_path):
    (tmp_path / "A.csv").write_text("x\n1\n")
    with pytest.raises(MissingSourceError, match="B.csv"):
        csv.copy_tables(
            spark, f"{tmp_path}/{{name}}.csv", f"{tmp_path}/copy/{{name}}", ["A", "B"]
        )
    with pytest.raises(ValueError):
        csv.copy_tables(
            spark, f"{tmp_path}/{{name}}.csv", f"{tmp_path}/{{name}}.csv", ["A"]
        )
    assert [path.name for path in tmp_path.iterdir()] == ["A.csv"]


def test_write_csv_overwrites_only_previous_output(spark, tmp_path):
    (tmp_path / "source.csv").write_text("x\n1\n")
    for n_rows in (5, 2):
        assert (
            csv.write_csv(spark.range(n_rows), str(tmp_path / "output")).count()
            == n_rows
        )
    for target in (tmp_path, tmp_path / "source.csv"):
        with pytest.raises(FileExistsError):
            csv.write_csv(spark.range(1), str(target))
    assert (tmp_path / "source.csv").read_text() == "x\n1\n"


def test_manifest_lists_matching_files_recursively(spark, tmp_path):
    (tmp_path / "a" / "b").mkdir(parents=True)
    for name, content in {
        "top.csv": "1",
        "a/b/deep.csv": "123",
        "a/note.txt": "1",
        "a/_SUCCESS": "1",
    }.items():
        (tmp_path / name).write_text(content)
    expected = [(f"file:{tmp_path}/top.csv", 1), (f"file:{tmp_path}/a/b/deep.csv", 3)]
    assert_same_rows(list_files(spark, str(tmp_path), "*.csv"), expected)


def load(spark, *rows):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), ["key", "version", "text"])
    )


def test_upsert_replaces_row_only_with_higher_version(spark, tmp_path):
    table = KeyedTable(
        str(tmp_path), "key bigint, version bigint, text string", ["key"], "version"
    )
    assert table.read(spark).count() == 0
    table.upsert(
        load(spark, (1, 5, "kept"), (2, 1, "old"), (3, 1, "first"), (3, 0, "older"))
    )
    table.upsert(
        load(spark, (1, 4, "late"), (2, 2, None), (3, 1, "tie"), (4, 1, "new"))
    )
    assert_same_rows(
        table.read(spark),
        [(1, 5, "kept"), (2, 2, None), (3, 1, "first"), (4, 1, "new")],
    )


def test_uncommitted_load_is_ignored_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(
        str(tmp_path), "key bigint, version bigint, text string", ["key"]
    )
    table.upsert(load(spark, (1, 1, "before")))
    table.upsert(load(spark, (1, 1, "after")))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert_same_rows(table.read(spark), [(1, 1, "before")])
    table.upsert(load(spark, (1, 1, "after")))
    assert_same_rows(table.read(spark), [(1, 1, "after")])


def test_loads_are_compacted_at_threshold(spark, tmp_path):
    table = KeyedTable(
        str(tmp_path), "key bigint, version bigint, text string", ["key"]
    )
    load_ids = range(1, LOADS_PER_MERGE + 2)
    for load_id in load_ids:
        table.upsert(load(spark, (0, load_id, "shared"), (load_id, load_id, "own")))
    for load_dir in table.superseded(spark):
        shutil.rmtree(load_dir)
    assert len(list(tmp_path.iterdir())) == 2
    assert len({Path(file).parent for file in table.read(spark).inputFiles()}) == 2
    assert_same_rows(
        table.read(spark),
        [
            (0, load_ids[-1], "shared"),
            *((load_id, load_id, "own") for load_id in load_ids),
        ],
    )


def test_writer_deletes_only_its_own_superseded_loads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wardmill.sources.keyed_table.LOADS_PER_MERGE", 2)
    other_writer, writer = (
        KeyedTable(str(tmp_path), "key bigint, version bigint, text string", ["key"])
        for _ in range(2)
    )
    other_writer.upsert(load(spark, (0, 0, "earlier")))
    for version in range(1, 10):
        writer.upsert(load(spark, (version % 3 + 1, version, "own")))
    load_ranges = sorted(
        tuple(map(int, path.name.split("-")[1:])) for path in tmp_path.iterdir()
    )
    assert load_ranges == [(1, 1), (1, 8), (9, 9), (9, 10), (10, 10)]
    assert_same_rows(
        writer.read(spark),
        [(0, 0, "earlier"), (1, 9, "own"), (2, 7, "own"), (3, 8, "own")],
    )


def test_work_scope_removes_only_its_own_files(spark):
    def materialize_file() -> Path:
        return Path(
            urlparse(workspace.materialize(spark.range(3)).inputFiles()[0]).path
        )

    unscoped_file = materialize_file()
    with workspace.work_scope(spark):
        scoped_file = materialize_file()
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_work_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.new_work_path(SimpleNamespace(conf={}, sparkContext=context), "table")
