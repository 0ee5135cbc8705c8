"""The cluster's shared folder, and file operations that the DataFrame API does not provide.

Everything goes through the Hadoop FileSystem API, so paths may be local, HDFS or object storage.
"""

import re
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`, which a cluster must set.

    A local session without that setting gets a temporary folder, which is removed when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_uri = Path(tempfile.mkdtemp(prefix="shelfrank-")).as_uri()
    sc.setCheckpointDir(temp_uri)
    fs, path = _resolve_hadoop_path(spark, temp_uri)
    fs.deleteOnExit(path)
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared folder as the checkpoint directory, unless one is already set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


class ScratchFolder:
    """A uniquely named folder for this run under the shared folder. Only scratch folders are ever deleted."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self.path = f"{shared_folder(spark)}/shelfrank/{prefix}-{uuid.uuid4().hex}"

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits. The folder must already exist."""
        fs, path = _resolve_hadoop_path(self._spark, self.path)
        fs.deleteOnExit(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def exists(spark: SparkSession, file_or_folder: str) -> bool:
    """Return whether the path exists."""
    fs, path = _resolve_hadoop_path(spark, file_or_folder)
    return fs.exists(path)


def is_file(spark: SparkSession, file: str) -> bool:
    """Return whether the path is an existing file."""
    fs, path = _resolve_hadoop_path(spark, file)
    return fs.isFile(path)


def create_file(spark: SparkSession, file: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, file)
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_file(spark: SparkSession, file: str) -> str:
    """Read a small file as text."""
    fs, path = _resolve_hadoop_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename_file(spark: SparkSession, file: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    (fs, path), (_, target_path) = _resolve_hadoop_path(
        spark, file
    ), _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(path, target_path):
        raise OSError(f"cannot rename {file} to {target}")
