"""Distributed listing and reading of directory trees with many small text files.

Spark's readers collect the status of every file on the driver before reading any. Here, tasks list
directories one level at a time and read the files, so the listing stays in a distributed DataFrame.
"""

import logging
import math
import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.operators.joins import union_batches
from fareloom.sources.files import StoragePath
from fareloom.sources.literals import create_literal_table
from fareloom.sources.scratch import materialize

log = logging.getLogger(__name__)

# File and directory names that Spark's readers ignore.
HIDDEN_NAME = re.compile(r"\A\.|\A_[^=]*\Z|\._COPYING_\Z")
CODECS = {
    "gz": "gzip",
    "gzip": "gzip",
    "deflate": "gzip",
    "bz2": "bz2",
    "zst": "zstd",
    "zstd": "zstd",
}
# Hadoop wraps these codecs in its own block format.
HADOOP_FRAMED = r"(?i)\.(lz4|snappy)\z"

TASK_BYTES = 128 * 1024**2
OPEN_COST_BYTES = 16 * 1024
BATCH_BYTES = 8 * 1024**2


def read_files(
    root: StoragePath, file_filter: Column, scratch: StoragePath
) -> DataFrame:
    """Return each ``file`` path relative to ``root`` with its full ``text``, which is null if skipped or unreadable.

    ``file_filter`` is a predicate on ``file`` that selects the files to read. Each is read once and materialized
    in ``scratch``. Falls back to Spark's readers if only Hadoop supports the file system or compression codec.
    """
    if not root.exists():
        return create_literal_table(root.spark, "file string, text string")
    if _arrow_can_open(root.uri()):
        files = _list_files_distributed(root, scratch).withColumn("wanted", file_filter)
        read_cost = F.sum(F.when(F.col("wanted"), F.col("length") + OPEN_COST_BYTES))
        cost_bytes, framed_count = files.agg(
            read_cost, F.count_if(F.col("wanted") & F.col("file").rlike(HADOOP_FRAMED))
        ).first()
        if not framed_count:
            num_partitions = max(
                root.spark.sparkContext.defaultParallelism,
                math.ceil((cost_bytes or 0) / TASK_BYTES),
            )
            contents = files.repartition(num_partitions, "file").mapInArrow(
                partial(_read_file_contents, root.uri()), "file string, text binary"
            )
            return materialize(
                contents.withColumn("text", F.col("text").cast("string")), scratch
            )
    log.warning(
        "only Hadoop can read the files under %s, so the driver has to hold their listing",
        root.path,
    )
    return _read_with_hadoop(root, file_filter, scratch)


def _arrow_can_open(uri: str) -> bool:
    try:
        fs, base_path = FileSystem.from_uri(uri)
        return fs.get_file_info(base_path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _list_files_distributed(root: StoragePath, scratch: StoragePath) -> DataFrame:
    """List files breadth-first on the executors, returning each ``file`` and its ``length`` in bytes."""
    folders = create_literal_table(root.spark, "file string", [{"file": ""}])
    files_by_level = []
    while not folders.isEmpty():
        repartitioned = folders.repartition(
            root.spark.sparkContext.defaultParallelism, "file"
        )
        entries = materialize(
            repartitioned.mapInArrow(
                partial(_list_folder_entries, root.uri()), "file string, length bigint"
            ),
            scratch,
        )
        files_by_level.append(entries.filter(F.isnotnull("length")))
        folders = entries.filter(F.isnull("length")).select(
            F.concat("file", F.lit("/")).alias("file")
        )
    return union_batches(files_by_level)


def _list_folder_entries(
    uri: str, folders: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the immediate children of each directory. Subdirectories have a null ``length``."""
    fs, base_path = FileSystem.from_uri(uri)
    entries = (
        (folder + entry.base_name, entry.size)
        for batch in folders
        for folder in batch["file"].to_pylist()
        for entry in fs.get_file_info(FileSelector(f"{base_path.rstrip('/')}/{folder}"))
        if entry.type in (FileType.File, FileType.Directory)
        and not HIDDEN_NAME.search(entry.base_name)
    )
    return _to_record_batches(entries, pa.field("length", pa.int64()))


def _read_file_contents(
    uri: str, files: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = FileSystem.from_uri(uri)

    def read_file(file: str, length: int, wanted: bool | None) -> bytes | None:
        if not (wanted and length):
            return b"" if wanted else None
        codec = CODECS.get(file.rpartition(".")[2].lower())
        try:
            with fs.open_input_stream(
                f"{base_path.rstrip('/')}/{file}", compression=codec
            ) as stream:
                return stream.read()
        except (OSError, pa.ArrowInvalid):
            return None

    contents = (
        (row["file"], read_file(**row)) for batch in files for row in batch.to_pylist()
    )
    return _to_record_batches(contents, pa.field("text", pa.binary()))


def _to_record_batches(
    values: Iterable[tuple[str, bytes | int | None]], field: pa.Field
) -> Iterator[pa.RecordBatch]:
    """Group ``(file, value)`` pairs into Arrow record batches, flushing once a batch reaches ``BATCH_BYTES``."""
    schema = pa.schema([("file", pa.string()), field])
    rows = []
    buffered_bytes = 0
    for file, value in values:
        rows.append({"file": file, field.name: value})
        buffered_bytes += len(file) + (len(value) if isinstance(value, bytes) else 0)
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _read_with_hadoop(
    root: StoragePath, file_filter: Column, scratch: StoragePath
) -> DataFrame:
    paths = [root.path] if root.holds_data() else []

    def to_relative_path(uri: str) -> Column:
        decoded = F.url_decode(F.replace(F.col(uri), F.lit("+"), F.lit("%2B")))
        return F.regexp_replace(
            decoded, rf"\A[^/]*(//[^/]*)?{re.escape(root.absolute().rstrip('/'))}/", ""
        )

    reader = root.spark.read.options(recursiveFileLookup=True, ignoreCorruptFiles=True)
    text_df = reader.text(paths, wholetext=True)
    file_col = to_relative_path("_metadata.file_path").alias("file")
    contents = materialize(
        text_df.select(file_col, F.col("value").alias("text")).filter(file_filter),
        scratch,
    )

    # The scan omits empty and unreadable files. Recover both from the listing and distinguish them by size.
    listed_files = create_literal_table(
        root.spark, "uri string", ({"uri": uri} for uri in text_df.inputFiles())
    )
    non_empty_files = (
        reader.format("binaryFile")
        .load(paths)
        .filter("length > 0")
        .select(file_col, "length")
    )
    unread_files = listed_files.select(to_relative_path("uri").alias("file")).join(
        contents, "file", "left_anti"
    )
    return contents.union(
        unread_files.join(non_empty_files, "file", "left").select(
            "file", F.when(file_filter & F.isnull("length"), "")
        )
    )
