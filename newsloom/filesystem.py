"""Hadoop FileSystem helpers for directory listings and marker files."""

from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file listed by ``DataFrame.inputFiles``."""
    file_system, hadoop_path = resolve(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def touch(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so it cannot be partially written."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.createNewFile(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def get_subdirectory_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size in bytes of each immediate subdirectory."""
    file_system, hadoop_path = resolve(spark, path)
    subdirs = (
        status.getPath()
        for status in file_system.listStatus(hadoop_path)
        if status.isDirectory()
    )
    return {
        subdir.getName(): file_system.getContentSummary(subdir).getLength()
        for subdir in subdirs
    }


def write_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically by renaming a temporary file."""
    file_system, hadoop_path = resolve(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    with closing(file_system.create(temp_path, True)) as stream:
        stream.write(bytearray(text.encode()))
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"Cannot create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def require_disjoint_paths(spark: SparkSession, **paths: str) -> None:
    """Raise ``ValueError`` if any path equals or is nested inside another.

    Overwriting a parent directory would delete the nested one, and reading the
    parent would pick up the nested directory's files.
    """
    qualified_paths = {
        name: qualify_path(spark, path).rstrip("/") + "/"
        for name, path in paths.items()
    }
    for inner, inner_path in qualified_paths.items():
        for outer, outer_path in qualified_paths.items():
            if inner != outer and inner_path.startswith(outer_path):
                raise ValueError(
                    f"The {inner} folder {inner_path} overlaps the {outer} folder"
                )
