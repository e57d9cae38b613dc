"""File system and checkpoint helpers for storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session that names none gets a temporary folder; on a cluster that folder would
    differ from machine to machine, so the missing setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def generate_unique_path(
    spark: SparkSession, label: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, which defaults to the checkpoint root."""
    return f"{parent or get_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(
    spark: SparkSession,
    label: str,
    parent: str | None = None,
    spared_by: str | None = None,
) -> Iterator[str]:
    """Create a temporary directory and delete only that directory on exit.

    The directory is kept if it contains a marker file named ``spared_by`` on exit.
    """
    folder = generate_unique_path(spark, label, parent)
    file_system, path = _locate(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        if not (spared_by and path_exists(spark, f"{folder}/{spared_by}")):
            file_system.delete(path, True)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to truncate lineage, preserving partitioning and order."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, parent: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates lineage in a way that survives executor loss. Unlike a checkpoint, it also
    gives the optimizer the actual size, which keeps estimates accurate in iterative jobs.
    """
    spark = rows.sparkSession
    path = generate_unique_path(spark, "rows", parent)
    create_writer_without_success_file(rows).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def create_writer_without_success_file(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that skips the ``_SUCCESS`` file, saving a third of a small write's cost."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)


def path_exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _locate(spark, location)
    return file_system.exists(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    file_system, path = _locate(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def find_matching_child(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> str | None:
    """Return the name of a child of ``folder`` that is or contains a glob match, if any."""
    file_system, path = _locate(spark, f"{folder}/{pattern}")
    matches = file_system.globStatus(path)
    return (
        matches[0].getPath().toString().split("/")[-1 - pattern.count("/")]
        if matches
        else None
    )


def get_file_count_and_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of ``folder``."""
    file_system, path = _locate(spark, folder)
    summary = file_system.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target`` in a single rename. ``target`` must not exist."""
    file_system, path = _locate(spark, source)
    if not file_system.rename(path, _hadoop_path(spark, target)):
        raise OSError(f"Could not move {source} to {target}.")


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    file_system, path = _locate(spark, location)
    file_system.createNewFile(path)


def _locate(spark: SparkSession, location: str):
    path = _hadoop_path(spark, location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _hadoop_path(spark: SparkSession, location: str):
    # Use the fully qualified name: chained access would search the classpath for each segment.
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
