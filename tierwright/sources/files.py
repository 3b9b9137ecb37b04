"""Hadoop file system helpers for operations the DataFrame API lacks, on any supported storage."""

import uuid

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _get_jvm_class(spark, "hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which readers and the catalog resolve identically."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether anything matches `path`, which may be a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file, without expanding globs."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_hidden_paths(spark: SparkSession, path: str) -> list[str]:
    """List entries at or below `path` that Spark ignores: names starting with `_` or `.`.

    Empty files, such as a source system's completion marker, are excluded.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    hidden_filter = _get_jvm_class(spark, "hadoop.fs.GlobFilter")("[_.]*")
    entries = []
    while fs.globStatus(hadoop_path):
        entries += fs.globStatus(hadoop_path, hidden_filter) or []
        hadoop_path = hadoop_path.suffix("/*")
    return [
        entry.getPath().toString()
        for entry in entries
        if entry.isDirectory() or entry.getLen()
    ]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    if not entries:
        return []
    # Fetch all paths as one string, "{folder/a,folder/b}", to avoid a slow Py4J call per path.
    paths = _get_jvm_class(spark, "hadoop.fs.FileUtil").stat2Paths(entries)
    listing = _get_jvm_class(spark, "commons.lang3.ArrayUtils").toString(paths)
    return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:])


def create_marker(spark: SparkSession, path: str, content: str = "") -> None:
    """Create a marker file atomically, writing any content to a temporary file and renaming it."""
    write_path = f"{path}.{uuid.uuid4().hex}" if content else path
    fs, hadoop_path = resolve_hadoop_path(spark, write_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    if content:
        move(spark, write_path, path)


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the content of a small marker file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.{name}")
