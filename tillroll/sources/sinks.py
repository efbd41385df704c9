"""Writing results as tables, and the folders they go to.

Output tables are Parquet folders under an output root.  The root comes from
the session: ``spark.tillroll.outputDir`` if set, else a ``tillroll`` folder
inside the shared folder named by ``spark.checkpoint.dir``.  Only a local
session with neither setting gets a fresh private temporary folder.

Each write goes to its own version folder ``<root>/<table>/v=<version>``.
Spark's committer writes the ``_SUCCESS`` marker last, so a version without
the marker is unfinished and readers never see it: a reader sees the old
version or the new one, never a mix.  Writing the same version twice is a
no-op once the first write committed, which makes re-running a stopped job
redo only the tables it had not finished.
"""

from __future__ import annotations

import hashlib
import tempfile
import time

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  Only when it is unset and the session
    runs in local mode is a private temporary folder created (and registered
    as the checkpoint folder); on a cluster an unset value is an error, since
    a machine-local folder would not survive the loss of an executor.
    """
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="tillroll-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_LOCAL_DIRS[key] + "/rdd")
    return _LOCAL_DIRS[key]


def output_root(spark: SparkSession) -> str:
    """Folder holding the tables that queries write."""
    configured = _conf(spark, "spark.tillroll.outputDir")
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/tillroll"


def scratch_root(spark: SparkSession) -> str:
    """Folder for streaming checkpoints and intermediate tables."""
    return checkpoint_root(spark) + "/tillroll-state"


def source_key(*parts: str) -> str:
    """Short stable name for a set of inputs, used to key state folders."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def input_version(spark: SparkSession, root: str) -> str:
    """Short name for the present content of a folder: it changes when a file is added, removed or rewritten.

    A job restarted on the same input finds the versions it already wrote; on changed input it writes new ones.
    """
    fs, jpath = _fs(spark, root)
    files, found = fs.listFiles(jpath, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return source_key(root, *sorted(found))


def new_version() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{int(time.time() * 1000) % 1000:03d}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    fs, jpath = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(name[2:])
    return sorted(found)


def write_table(df: DataFrame, root: str, name: str, version: str | None = None,
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as version ``version`` of table ``name`` and return its path.

    A version that already committed keeps its files and becomes the newest one.
    """
    spark = df.sparkSession
    version = version or new_version()
    path = f"{root.rstrip('/')}/{name}/v={version}"
    if path_exists(spark, path + "/_SUCCESS"):
        fs, marker = _fs(spark, path + "/_SUCCESS")
        fs.setTimes(marker, int(time.time() * 1000), -1)  # the newest commit again
        return path
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_path(spark: SparkSession, root: str, name: str) -> str | None:
    """The version committed last, whatever its name."""
    table_dir = f"{root.rstrip('/')}/{name}"
    paths = [f"{table_dir}/v={version}" for version in committed_versions(spark, table_dir)]

    def committed_at(path: str) -> int:
        fs, marker = _fs(spark, path + "/_SUCCESS")
        return fs.getFileStatus(marker).getModificationTime()

    return max(paths, key=lambda path: (committed_at(path), path)) if paths else None


def read_written(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the newest committed version of a written table."""
    path = latest_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return spark.read.parquet(path)


def write_and_read(df: DataFrame, root: str, name: str, version: str | None = None,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table and return a DataFrame over the written files.

    The returned DataFrame's lineage starts at the written table, so later
    actions do not recompute ``df``.
    """
    path = write_table(df, root, name, version, partition_by)
    return df.sparkSession.read.parquet(path)
