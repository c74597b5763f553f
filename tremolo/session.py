"""Session helpers: a configured SparkSession and the shared folder for durable scratch data."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC wall clock, AQE re-planning with skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "tremolo", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for durable intermediate data.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder). Only when
    neither is set, a private folder on Hadoop's default file system is created and registered.
    That may be a folder of this machine in local mode only; executors elsewhere would not see it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        default = spark._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
        shared = not default.startswith("file:")
        if not shared and spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = f"{default.rstrip('/')}/tmp/tremolo-{uuid.uuid4().hex}" if shared else tempfile.mkdtemp(prefix="tremolo-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tremolo/{name}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop so any cluster file system works."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Operators that run Python on executors (``mapInPandas``, ``applyInPandasWithState``)
    call this first. The package is zipped into the shared checkpoint folder and added
    with ``addPyFile``, which distributes it to every executor, including ones that join
    or restart later.
    """
    import zipfile

    if getattr(spark.sparkContext, "_tremolo_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    shared = scratch_path(spark, "pyfiles")
    if "://" in shared and not shared.startswith("file:"):
        # A cluster file system: build the archive on the driver; addPyFile serves it to executors.
        target_dir = tempfile.mkdtemp(prefix="tremolo-pyfiles-")
    else:
        target_dir = local_path(shared)
    os.makedirs(target_dir, exist_ok=True)
    archive = os.path.join(target_dir, "tremolo.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.sparkContext._tremolo_shipped = True
