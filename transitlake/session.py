"""Session settings and shared working folders.

Jobs that write tables or cut lineage need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; this module
reads it from the session and only invents a local one when Spark runs in
local mode and nothing is set (tests, a laptop).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import SparkSession

# Settings a job session should carry. Adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "transitlake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Uses ``transitlake.work.root`` when set, else the session's checkpoint
    folder. In local mode with neither set, a fresh folder is made under the
    system temporary directory and registered as the checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get("transitlake.work.root", None)
    if root:
        return root.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir() or conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    made = tempfile.mkdtemp(prefix="transitlake-")
    spark.sparkContext.setCheckpointDir(os.path.join(made, "checkpoints"))
    spark.conf.set("transitlake.work.root", made)
    return made


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def lists_many_folders(job: Callable) -> Callable:
    """Let a job, whose first argument is the session, list folders with a few tasks per core.

    Spark lists up to 10,000 folders with a task each, and every task reports to
    the driver. The session's own setting is restored afterwards.
    """
    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        before = spark.conf.get(LISTING_TASKS)
        spark.conf.set(LISTING_TASKS, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
        try:
            return job(spark, *args, **kwargs)
        finally:
            spark.conf.set(LISTING_TASKS, before)

    return run


class LoopState:
    """Materialises the state of an iterative job round by round.

    Each round's state is written as a table under the shared root and read
    back. That cuts the lineage every round, so plans stay small, a lost
    executor recomputes at most one round, and nothing depends on cached
    blocks (releasing a cached plan makes Spark rebuild every cached plan
    derived from it, which in a loop means recomputing the whole chain).
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.root = new_run_dir(spark, purpose)
        self.rounds = 0

    def keep(self, df, metric=None, columns=None):
        """Write one round's state and read it back.

        ``metric`` is an aggregate expression (for example the number of rows
        that changed) evaluated by an observation on the write itself, so the
        round costs one job; ``columns`` limits what is stored. Returns the
        stored state, and the metric's value when one was given.
        """
        from pyspark.sql import Observation

        self.rounds += 1
        path = f"{self.root}/round-{self.rounds}"
        obs = None
        if metric is not None:
            obs = Observation(f"round-{self.rounds}")
            df = df.observe(obs, metric.alias("m"))
        if columns is not None:
            df = df.select(*columns)
        df.write.mode("overwrite").parquet(path)
        out = df.sparkSession.read.parquet(path)
        return out if obs is None else (out, obs.get["m"])
