"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that does not create a `_SUCCESS` marker."""
    return rows.write.format("parquet").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's files and subdirectories, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or overwrite a small text file."""
    fs, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    # Unlike local file systems, distributed ones require the FileContext API to rename over an existing file.
    if not fs.rename(temp_path, hadoop_path):
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
        file_context.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, hadoop_path, options
        )
