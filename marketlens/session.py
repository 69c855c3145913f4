"""Session helpers: a sensible local session, and shared work folders.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``. It is read from the session; only a local
session with no setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "marketlens") -> SparkSession:
    """A local session configured like a small cluster: AQE on, UTC, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses the SparkContext's checkpoint folder, else ``spark.checkpoint.dir``.
    A local session with neither gets a fresh temporary folder; a cluster
    session with neither is an error, since a machine-local folder would not
    be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        conf = tempfile.mkdtemp(prefix="marketlens-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder, for one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/marketlens/{name}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes intact."""
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def _file_status(spark: SparkSession, path: str):
    """A path's status, or None if it doesn't exist.

    Spark's own file system resolves the path, so a path without a scheme means the
    same here as in every read and write.
    """
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(sc._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath) if fs.exists(jpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    return _file_status(spark, path) is not None


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder, on any file system that Spark reads."""
    status = _file_status(spark, path)
    return status is not None and bool(status.isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what a folder holds; none if it doesn't exist."""
    if not is_folder(spark, path):
        return []
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return [f.getPath().getName() for f in jpath.getFileSystem(sc._jsc.hadoopConfiguration()).listStatus(jpath)]


def read_parquet(spark: SparkSession, path: str, schema):
    """Read a Parquet folder with a declared schema; a missing folder or one
    with no data files reads as an empty table."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
