"""List, read and write individual files, such as images, on the executors.

Unlike Spark's built-in data sources, these functions include empty files and let the caller name output files. They
work on any file system that pyarrow supports and all executors can access, and they never delete files.
"""

from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import get_shuffle_partitions, create_small_df
from tallyhouse.sources.files import qualify_path

# Percent-encodings for characters that would allow path traversal or are invalid in file names.
ESCAPES = {"%": "%25", "/": "%2F", "\\": "%5C", "\0": "%00"}
SPECIAL_NAMES = {"": "%", ".": "%2E", "..": "%2E%2E"}


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the `folder` and `file_name` of each file in the immediate subdirectories of `root`, using the executors."""
    filesystem, base = _resolve_filesystem(spark, root)
    entries = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
    folders = [
        {"folder": entry.base_name}
        for entry in entries
        if entry.type == fs.FileType.Directory
    ]
    decode = _make_name_decoder()

    def list_folder_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for folder in (
            folder for batch in batches for folder in batch["folder"].to_pylist()
        ):
            folder_entries = filesystem.get_file_info(
                fs.FileSelector(f"{base}/{folder}")
            )
            names = pa.array(
                [decode(entry.base_name) for entry in folder_entries if entry.is_file],
                pa.string(),
            )
            yield pa.record_batch(
                {"folder": pa.repeat(decode(folder), len(names)), "file_name": names}
            )

    folders_df = create_small_df(spark, folders, "folder string").repartition(
        get_shuffle_partitions(spark), "folder"
    )
    return folders_df.mapInArrow(list_folder_files, "folder string, file_name string")


def read_files(files: DataFrame, root: str) -> DataFrame:
    """Read each file identified by `folder` and `file_name` under `root` into a binary `content` column."""
    (filesystem, base), encode = (
        _resolve_filesystem(files.sparkSession, root),
        _make_name_encoder(),
    )

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[start : start + 100]
            for batch in batches
            for start in range(0, len(batch), 100)
        ):
            contents = []
            for row in chunk.to_pylist():
                with filesystem.open_input_file(
                    f"{base}/{encode(row['folder'])}/{encode(row['file_name'])}"
                ) as stream:
                    contents.append(stream.read())
            yield chunk.append_column("content", pa.array(contents, pa.binary()))

    return files.select("folder", "file_name").mapInArrow(
        read_batches, "folder string, file_name string, content binary"
    )


def write_files(files: DataFrame, root: str) -> int:
    """Write each row's binary `content` to its `folder` and `file_name` under `root`, and return the file count.

    Task retries are idempotent: they write the same bytes to the same files.
    """
    (filesystem, base), encode = (
        _resolve_filesystem(files.sparkSession, root),
        _make_name_encoder(),
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch["folder"].unique().to_pylist():
                filesystem.create_dir(f"{base}/{encode(folder)}")
            for row in batch.to_pylist():
                path = f"{base}/{encode(row['folder'])}/{encode(row['file_name'])}"
                with filesystem.open_output_stream(path, compression=None) as stream:
                    stream.write(row["content"])
            yield pa.record_batch({"files": [len(batch)]})

    counts = files.select("folder", "file_name", "content").mapInArrow(
        write_batches, "files long"
    )
    return counts.groupBy().sum().first()[0] or 0


def _resolve_filesystem(spark: SparkSession, root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(qualify_path(spark, root).replace("s3a:", "s3:", 1), safe="/:@")
    )


# These return closures, which are pickled by value, so executors don't need this package installed.
def _make_name_encoder():
    return lambda name: SPECIAL_NAMES.get(name) or name.translate(
        str.maketrans(ESCAPES)
    )


def _make_name_decoder():
    return lambda name: "" if name == SPECIAL_NAMES[""] else unquote(name)
