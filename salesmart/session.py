"""Spark session settings and the shared work folder."""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "salesmart", conf: dict | None = None) -> SparkSession:
    """Session with adaptive execution, UTC and dynamic partition overwrite."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.

    Every executor must reach it, so on a cluster a machine-local temporary folder
    is never used and an unset setting is an error.  Only a local-mode session,
    whose executors all run on this machine, gets a fresh local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints and work tables")
        import tempfile
        path = tempfile.mkdtemp(prefix="salesmart-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's tables."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was stored at a path; other faults of a read are errors."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def store(df: DataFrame, label: str) -> DataFrame:
    """Write a frame under the shared work folder and read it back.

    Cuts the lineage, survives a lost executor, and gives Spark the real size, so a
    later join broadcasts the table only when it is small enough.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a package importable by Python workers (once per application).

    Jobs that run Python on executors need the package there; it is zipped into the
    shared folder, through the cluster's own file access, and added with
    ``addPyFile``.  A cluster that installs the package on every node needs none of
    this, and shipping it again is harmless.
    """
    package_dir = package_dir or os.path.dirname(os.path.abspath(__file__))
    key = (spark.sparkContext.applicationId, package_dir)
    if key in _SHIPPED:
        return
    parent = os.path.dirname(package_dir)
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    z.write(path, os.path.relpath(path, parent))
    target = f"{new_work_dir(spark, 'python')}.zip"
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    out = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hadoop_path)
    try:
        out.write(packed.getvalue())
    finally:
        out.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
