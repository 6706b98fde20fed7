"""Session settings and the shared working folder.

Jobs that land tables or keep streaming state write below the folder the
cluster names in ``spark.checkpoint.dir``: on a cluster that is a shared file
system every executor can reach, so a lost executor never takes written data
with it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every job here is planned for: adaptive execution re-plans joins
# from runtime sizes (broadcast only what measures small, split skewed
# partitions) and coalesces small shuffle partitions.  Pages compress to a small
# part of the HTML that a task has to cut, so small partitions stay apart while
# there are cores for them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "marquee",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder of this application.

    Read from the session.  Only a local session without one gets a fresh
    temporary folder; a cluster must name a shared folder itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder on a shared file system")
        configured = tempfile.mkdtemp(prefix="marquee-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def run_together(spark: SparkSession, job: Callable[[str], None], names: Iterable[str]) -> None:
    """Run ``job`` for each name at once.  For jobs that do not need each other and
    have steps of a single task, which would leave the other cores idle."""
    names = list(names)
    if names:
        with ThreadPool(len(names)) as pool:
            pool.map(inheritable_thread_target(spark)(job), names, chunksize=1)
