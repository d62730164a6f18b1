"""Session settings the directory jobs are tuned for.

``configure`` only fills settings the cluster has not set: adaptive query
execution (runtime join re-planning, partition coalescing and skew-join
splitting) and UTC for the zone-less timestamps.  The checkpoint directory is always the one the
cluster names in ``spark.checkpoint.dir``; ``checkpoint_root`` fails clearly
on a cluster when neither that setting nor an explicit directory exists, and
only a local session gets a scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, taken from the cluster settings."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # scratch folder serves as the checkpoint directory.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterlens-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint directory: set spark.checkpoint.dir to a shared folder"
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``rosterlens`` importable in Python workers (once per application).

    Only the batch request job runs Python in tasks (helpers that
    read and test search terms).  Where the package is not installed on the executors, it is
    zipped on the driver and distributed with ``addPyFile``, as
    ``--py-files`` would.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    staging = tempfile.mkdtemp(prefix="rosterlens-package-")
    archive = os.path.join(staging, "rosterlens.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for path in sorted(package.rglob("*.py")):
            zf.write(path, Path("rosterlens") / path.relative_to(package))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
