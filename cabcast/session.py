"""Session helpers: the shared folder for stored tables and size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SHARED_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, as named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage (HDFS, S3, ...).
    Only a local-mode session without the setting gets a fresh folder under
    the system temporary directory, which is then recorded in the session.
    """
    path = spark.conf.get(_SHARED_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
            )
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cabcast-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/cabcast/{purpose}/{uuid.uuid4().hex}"


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The count is one small job over the (small) side; beyond the bound the
    plain DataFrame is returned and Spark shuffles both sides instead.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


# Files that a task may have open at once while it writes a partitioned table.
MAX_OPEN_FILES = 200


@contextmanager
def written_in_place(spark: SparkSession) -> Iterator[None]:
    """Within this context, partitioned writes keep a file open for each partition they meet.

    A task then need not sort its rows by partition first. One that meets more
    partitions than :data:`MAX_OPEN_FILES` sorts the rest of its rows.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(MAX_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created itself, through Hadoop's FileSystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker) through Hadoop's FileSystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    file = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
    finally:
        file.close()


def finished_builds(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` that Spark has finished writing, in order."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getParent().getName() for status in fs.globStatus(hpath) or [])


# Value in the folder name of the partition that holds the rows without one.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` for which the partitioned table under ``path`` has a folder; no file is read."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{column}=*")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName().partition("=")[2] for status in fs.globStatus(hpath) or []]
