"""Session settings the jobs rely on.

Spark refuses legacy charsets such as EUC-KR in ``encode``/``decode`` unless
``spark.sql.legacy.javaCharsets`` is on, and it raises on the first
unmappable byte unless ``spark.sql.legacy.codingErrorAction`` is on.  The jobs
never rely on the replacement characters that the second setting produces:
every decode and encode is checked by an exact byte round trip (see
``orderweave.functions.charset``).  Both settings are session-wide, so they are
set here, in one place, by every job that needs them.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

CHARSET_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the charset settings to a live session and return it.

    In a local session, also makes this package importable by the Python
    workers that run the Arrow-batched steps, by shipping it once per Spark
    context.
    """
    for key, value in CHARSET_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to a local context's Python path (once per context).

    On a cluster the package reaches the executors the usual way
    (``spark-submit --py-files orderweave.zip`` or an installed package), so
    nothing is built in a machine-local folder there.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="orderweave-py-"), "orderweave")
    shutil.make_archive(archive, "zip", root_dir=os.path.dirname(package_dir), base_dir="orderweave")
    sc.addPyFile(archive + ".zip")
    _SHIPPED.add(key)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    (tests, a laptop) without that setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="orderweave-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for an intermediate table."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{os.getpid()}-{next(_COUNTER)}")


def _counter():
    n = 0
    while True:
        n += 1
        yield n


_COUNTER = _counter()
