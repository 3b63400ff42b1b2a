"""Session settings and the shared working folder.

Jobs that write (feature stores, ingested events, streaming checkpoints) put
their output under the folder the cluster names in ``spark.checkpoint.dir``:
a shared, fault-tolerant location every executor can reach. It is read from
the session; only a local session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)
Result = TypeVar("Result")

# Settings every shoplens job relies on: UTC wall-clock times and adaptive
# execution (partition coalescing and skew-join splitting at run time).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def get_session(master: str | None = None, app_name: str = "shoplens", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings shoplens expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; event times are UTC wall-clock."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    Taken from the SparkContext (``spark.checkpoint.dir``). A local session
    without one gets a fresh folder, registered as its checkpoint folder; a
    cluster session without one is an error, since a machine-local folder is
    not reachable from the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="shoplens-checkpoints-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/shoplens/{job}/{uuid.uuid4().hex}"


def side_by_side(tasks: dict[str, Callable[[], Result]], threads: int = 8) -> dict[str, Result | None]:
    """Run independent small jobs at once, so that they share the cluster.

    A task that fails is logged and gives None; the others go on.
    """
    def attempt(name: str) -> Result | None:
        try:
            return tasks[name]()
        except Exception:
            log.exception("%s failed; the others go on", name)
            return None

    with ThreadPoolExecutor(threads) as pool:
        return dict(zip(tasks, pool.map(attempt, tasks), strict=True))
