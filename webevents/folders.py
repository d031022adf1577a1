"""Directory operations built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from webevents.session import configured

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class FileSystemClient:
    """Client for the file system that contains ``root``. Methods take full paths on that file system."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_local(self) -> bool:
        """Return whether this is the local file system, which includes mounted network shares."""
        return self._system.getUri().getScheme() == "file"

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of ``path`` in bytes, or zero if it does not exist."""
        return (
            self._system.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def make(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def names(self, path: str, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists(path):
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(path))
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def publish(self, source: str, target: str) -> bool:
        """Commit a file or directory to ``target`` with a single rename. If it exists, keep it and return False."""
        if self.exists(target):
            return False
        self.make(posixpath.dirname(target))
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")
        # If a concurrent job created the target first, the rename nested the source inside it, so roll it back.
        nested_path = f"{target}/{posixpath.basename(source)}"
        if self.is_file(target) or not self.exists(nested_path):
            return True
        self._system.rename(self._path(nested_path), self._path(source))
        return False

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a new staging directory under ``parent`` that readers ignore. Unpublished files are deleted on exit."""
        path = f"{parent}/_staging-{generate_unique_name()}"
        self.make(path)
        try:
            yield path
        finally:
            self._system.delete(self._path(path), True)

    def temporary(self, parent: str) -> str:
        """Create a temporary directory under ``parent`` that is deleted when the application exits."""
        path = f"{parent}/temporary-{generate_unique_name()}"
        self.make(path)
        self._system.deleteOnExit(self._path(path))
        return path

    def remember(self, parent: str, key: str, value: str) -> str:
        """Get the value of ``key``, or set it if absent. It is stored as an empty marker directory under ``parent``."""
        existing_markers = self.names(parent, f"{key}=")
        if existing_markers:
            return existing_markers[0].removeprefix(f"{key}=")
        self.make(f"{parent}/{key}={value}")
        return value


def generate_unique_name() -> str:
    """Generate a name that is unique across runs."""
    return uuid.uuid4().hex


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="webevents-"))
    return spark.sparkContext.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs whose caller does not specify a location."""
    return f"{get_checkpoint_dir(spark)}/{name}-{generate_unique_name()}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary Parquet files in the checkpoint directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    root = get_checkpoint_dir(spark)
    path = f"{FileSystemClient(spark, root).temporary(root)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_by(df: DataFrame, key: str) -> DataFrame:
    """Like ``materialize``, but partition and sort by ``key`` so joins on that key shuffle only the other side."""
    spark = df.sparkSession
    root = get_checkpoint_dir(df.sparkSession)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    # Disable AQE because checkpointing an adaptive plan loses its output partitioning.
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        return df.repartition(key).sortWithinPartitions(key).checkpoint()
