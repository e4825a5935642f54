"""File operations that the DataFrame API lacks, using Hadoop FileSystem to support any URI."""

from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, uri: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return ``uri`` in absolute form, with its scheme."""
    fs, path = _get_fs_and_path(spark, uri)
    return fs.makeQualified(path).toUri().toString()


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _get_fs_and_path(spark, uri)
    return fs.exists(path)


def find_existing_children(
    spark: SparkSession, uri: str, names: Iterable[str]
) -> set[str]:
    """Return the ``names`` that exist in a directory, without listing the whole directory."""
    fs, path = _get_fs_and_path(spark, uri)
    return {name for name in names if fs.exists(path.suffix(f"/{name}"))}


def list_child_names(spark: SparkSession, uri: str) -> set[str]:
    """Return the names of a directory's direct children, or an empty set if it does not exist."""
    fs, path = _get_fs_and_path(spark, uri)
    if not fs.exists(path):
        return set()
    return {status.getPath().getName() for status in fs.listStatus(path)}


def iter_file_sizes(spark: SparkSession, uri: str) -> Iterator[tuple[str, int]]:
    """Yield the name and byte size of each data file in a flat directory, from one JVM listing."""
    fs, path = _get_fs_and_path(spark, uri)
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isDirectory():
            raise ValueError(f"{uri} should hold only files, but has the folder {name}")
        yield name, status.getLen()


def size(spark: SparkSession, uri: str) -> tuple[int, int]:
    """Return the number of files under a directory and their total size in bytes."""
    fs, path = _get_fs_and_path(spark, uri)
    summary = fs.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def reads_from(df: DataFrame, uri: str) -> bool:
    """Return whether ``df`` reads ``uri`` or any file under it. The file list stays in the JVM."""
    spark = df.sparkSession
    java, scala = spark._jvm.java, spark._jvm.scala
    input_files = scala.Predef.genericWrapArray(df._jdf.inputFiles())
    files = java.util.TreeSet(
        scala.jdk.javaapi.CollectionConverters.asJavaCollection(input_files)
    )
    scheme, host, path, *_ = urlsplit(qualify_uri(spark, uri).rstrip("/"))
    uri_variants = [f"{scheme}://{host}{path}"] + [f"{scheme}:{path}"] * (not host)
    return any(
        files.contains(target)
        or (files.ceiling(f"{target}/") or "").startswith(f"{target}/")
        for target in uri_variants
    )


def make_folder(spark: SparkSession, uri: str) -> None:
    fs, path = _get_fs_and_path(spark, uri)
    fs.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, path = _get_fs_and_path(spark, source)
    if not fs.rename(path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def remove_scratch_folder(spark: SparkSession, uri: str) -> None:
    """Recursively delete a scratch directory. Use only on directories created by this run."""
    fs, path = _get_fs_and_path(spark, uri)
    fs.delete(path, True)


def write_text_line(spark: SparkSession, uri: str, text: str) -> None:
    """Write one short line of text, overwriting any existing file."""
    fs, path = _get_fs_and_path(spark, uri)
    stream = fs.create(path, True)
    try:
        stream.write(f"{text}\n".encode())
    finally:
        stream.close()


def read_text_line(spark: SparkSession, uri: str) -> str | None:
    """Return the line written by :func:`write_text_line`, or ``None`` if missing or truncated."""
    fs, path = _get_fs_and_path(spark, uri)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return content[:-1].decode() if content.endswith(b"\n") else None
