"""Intermediate results, written to the shared folder that `spark.checkpoint.dir` names.

A staged DataFrame is computed once, outlives any executor, and has a known size, which lets Spark
decide safely whether to broadcast it. The only folders that this library ever removes are the
uniquely named ones made here, by the application that made them.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tierwright.sources.files import resolve_hadoop_path

# Parquet codec for data that is stored long term or rewritten at each step of a load.
COMPRESSION_CODEC = "zstd"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the system temp folder in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    folder = f"{get_checkpoint_folder(spark).rstrip('/')}/tierwright-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create an empty scratch folder that is deleted when the `with` block exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def stage(
    rows: DataFrame,
    folder: str | None = None,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Materialise `rows` to Parquet and read them back, truncating their lineage.

    Data is written to a unique path inside `folder`, which defaults to a new scratch folder.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=partition_by, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)
