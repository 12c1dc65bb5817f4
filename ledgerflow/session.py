"""Session set-up and the shared work folder.

Durable intermediate results (checkpoints, landing and ledger tables written by
a job) live under the folder the cluster names in ``spark.checkpoint.dir``.
A cluster must set it to shared storage; a local session without it gets a
fresh folder so that tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ledgerflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume (AQE on, UTC, ANSI), plus any ``conf`` given."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set a fresh one only for a local session that lacks it."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="ledgerflow-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run's tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/ledgerflow/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Make a Python package importable by executors' Python workers (as ``--py-files`` does).

    Zips the package once per application and adds it with ``addPyFile``; an
    installed package needs no shipping, but a checkout used in place does.
    """
    import os
    import zipfile

    key = (spark.sparkContext.applicationId, os.path.abspath(package_dir))
    if key in _SHIPPED:
        return
    parent, name = os.path.split(os.path.abspath(package_dir))
    target = os.path.join(tempfile.mkdtemp(prefix="ledgerflow-code-"), f"{name}.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)


def ship_library(spark: SparkSession) -> None:
    """Ship this library to executors' Python workers unless already done."""
    import os

    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))
