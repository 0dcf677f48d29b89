"""Session-level helpers: the shared checkpoint and staging folder, and shipping this package to executors."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder used for checkpoints and staged tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode session without that
    setting (a laptop or a unit test) gets a private temporary folder; on a cluster a missing
    setting is an error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tallyspark-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def staging_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one staged output."""
    return f"{checkpoint_dir(spark)}/staged/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on the file system that Spark uses for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark application).

    Jobs that run Python inside tasks (HTML parsing, nearest neighbours) pickle references to
    functions of this package; executors need the package on their path.  The package folder is
    zipped on the driver and handed to ``SparkContext.addPyFile``, which distributes it.
    """
    import shutil

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    work = tempfile.mkdtemp(prefix="tallyspark-pkg-")
    archive = shutil.make_archive(os.path.join(work, "tallyspark"), "zip", os.path.dirname(pkg_dir), "tallyspark")
    sc.addPyFile(archive)
    _SHIPPED.add(app)
