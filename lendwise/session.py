"""Where jobs keep the files they write.

Jobs that publish tables, keep history or checkpoint streams write under
the shared folder the cluster names in ``spark.checkpoint.dir``. Only a
local session without that setting gets a private scratch folder; on a
cluster the setting is required, because executors and the driver must
all see the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        folder = tempfile.mkdtemp(prefix="lendwise-")
        sc.setCheckpointDir(folder)
        _LOCAL_ROOTS[key] = sc.getCheckpointDir() or folder
    return _LOCAL_ROOTS[key].rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder path under the shared root that no earlier run used."""
    return f"{shared_root(spark)}/lendwise/{purpose}-{uuid.uuid4().hex[:12]}"
