"""Tests for how and where directory trees of small files are listed and read. The corrupt files are synthetic."""

import bz2
import gzip
import zlib
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from fareloom.sources import file_trees
from fareloom.sources.files import StoragePath
from fareloom.sources.route_folders import RouteFolders
from tests.support import collect_sorted_rows, stop


def write_file_tree(root: Path, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


@pytest.fixture
def scratch(spark, tmp_path):
    return StoragePath(spark, str(tmp_path / "scratch"))


def test_route_folders_load_without_driver_side_listing(
    spark, tmp_path, scratch, monkeypatch
):
    paths = [
        f"{year}/route={route}/month=7/a.json"
        for year in (2021, 2024)
        for route in ("A-B", "C-D")
    ]
    write_file_tree(tmp_path / "raw", dict.fromkeys([*paths, "notes.txt"], b"{}"))
    monkeypatch.setattr(DataFrameReader, "text", stop)
    monkeypatch.setattr(DataFrameReader, "load", stop)
    files_df, lines_df = RouteFolders(str(tmp_path / "raw")).read(
        spark, ["A-B"], [2024], scratch
    )
    expected_statuses = [
        (paths[0], "other_year"),
        (paths[2], "loaded"),
        ("notes.txt", "misfiled"),
    ]
    assert collect_sorted_rows(files_df, "file", "status") == expected_statuses
    assert collect_sorted_rows(
        lines_df, "route_label", "folder_year", "folder_month", "payload"
    ) == [("A-B", 2024, 7, "{}")]


@pytest.mark.parametrize("in_tasks", [True, False])
def test_arrow_and_hadoop_readers_return_same_rows(
    spark, tmp_path, scratch, monkeypatch, in_tasks
):
    text = "é\r\nb"
    compressed = gzip.compress(text.encode())
    files = {
        "top.json": (text.encode(), text),
        "a:b/c d+%41/_e=1/deep.json": (text.encode(), text),
        "a/empty.json": (b"", ""),
        "a/empty.gz": (b"", ""),
        "a/twice.gz": (compressed * 2, text * 2),
        "a/whole.bz2": (bz2.compress(text.encode()), text),
        "a/whole.deflate": (zlib.compress(text.encode()), text),
        "a/cut.gz": (compressed[:-10], None),
        "a/plain.gz": (b"no gzip file", None),
        "a/unwanted.json": (b"{}", None),
    }
    hidden_files = dict.fromkeys(
        ["_logs/a.json", "a/.draft", "a/_SUCCESS", "a/b.json._COPYING_"], b"{}"
    )
    write_file_tree(
        tmp_path / "raw files",
        {name: content for name, (content, _) in files.items()} | hidden_files,
    )
    if in_tasks:
        monkeypatch.setattr(file_trees, "_read_with_hadoop", stop)
    else:
        monkeypatch.setattr(file_trees, "_arrow_can_open", lambda uri: False)
    root = StoragePath(spark, str(tmp_path / "raw files"))
    file_filter = ~F.col("file").contains("unwanted")
    expected = sorted((name, text) for name, (_, text) in files.items())
    assert (
        collect_sorted_rows(file_trees.read_files(root, file_filter, scratch))
        == expected
    )


def test_reads_hadoop_block_compressed_files(spark, tmp_path, scratch):
    root = StoragePath(spark, str(tmp_path / "raw"))
    spark.range(1, numPartitions=1).select(F.lit("{}")).write.text(
        root.path, compression="lz4"
    )
    assert collect_sorted_rows(
        file_trees.read_files(root, F.lit(True), scratch), "text"
    ) == [("{}\n",)]


@pytest.mark.parametrize("name", ["absent", "empty"])
def test_missing_or_empty_root_returns_no_rows(spark, tmp_path, scratch, name):
    (tmp_path / "empty").mkdir()
    files_df, lines_df = RouteFolders(str(tmp_path / name)).read(
        spark, None, [2024], scratch
    )
    assert files_df.isEmpty() and lines_df.isEmpty()
