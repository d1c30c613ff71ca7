"""Session helpers: a local session for development and a shared work folder.

Iterative operators (PageRank, breadth-first search, community moves, layout)
cut their lineage by writing each round to a Parquet table in the shared work
folder. That folder is the one the cluster names in ``spark.checkpoint.dir``;
only a local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "mailgraph") -> SparkSession:
    """A local session with the settings the operators expect (AQE on, UTC, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a new private folder; a cluster session
    without one is an error, because executors could not share a local path.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder all executors share")
        root = tempfile.mkdtemp(prefix="mailgraph-work-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_scratch(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the work root for one operator run."""
    root = work_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and read it back.

    This cuts the lineage of iterative plans, survives executor loss (the data
    lives in the shared folder, not on one executor) and gives the optimizer
    real table sizes instead of compounded estimates. Shuffle files go as soon
    as the table is written, so long loops don't fill the executors' disks.
    """
    with session_conf(df.sparkSession, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run."""
    found, system = _hadoop_path(spark, path)
    system.delete(found, True)


def _hadoop_path(spark: SparkSession, path: str):
    """The path and its file system as Spark's own readers resolve them."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, system = _hadoop_path(spark, path)
    return bool(system.exists(found))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, none if it isn't there."""
    found, system = _hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in system.listStatus(found)) if system.exists(found) else []


def spread_rows(df: DataFrame) -> DataFrame:
    """Round-robin a frame read straight from storage over the cluster's cores when it has fewer splits than cores.

    CPU-heavy per-row work (MIME parsing) runs in the tasks of the stage that
    reads the rows. A small table stored as one Parquet row group is one
    task, so that work would run on one core. Large inputs already come in
    many splits and are returned unchanged, without the extra shuffle. For a
    plain scan, asking for the split count runs no job; do not call this on
    a frame that already contains a shuffle (adaptive execution would run
    that shuffle just to count its partitions).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


_conf_lock = threading.Lock()
# key -> [blocks currently holding it, the caller's value before the first]
_conf_holders: dict[str, list] = {}


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the duration of a block, then restore the caller's values.

    Blocks may run at once on several driver threads (independent jobs are
    submitted concurrently); the first block to take a key saves the
    caller's value and the last one to leave restores it.
    """
    with _conf_lock:
        for k, v in settings.items():
            held = _conf_holders.get(k)
            if held is None:
                _conf_holders[k] = [1, spark.conf.get(k, None)]
            else:
                held[0] += 1
            spark.conf.set(k, v)
    try:
        yield
    finally:
        with _conf_lock:
            for k in settings:
                held = _conf_holders[k]
                held[0] -= 1
                if held[0] == 0:
                    del _conf_holders[k]
                    if held[1] is None:
                        spark.conf.unset(k)
                    else:
                        spark.conf.set(k, held[1])


def run_concurrently(*jobs):
    """Run independent driver-side job functions on threads and return their results in order.

    Each function submits its own Spark jobs; Spark schedules the stages of
    all of them side by side, which fills the cluster while iterative jobs
    wait on their many small stages.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]


# Fixed-shape iterative loops (one co-partitioned join and one sum per
# round) gain nothing from adaptive re-planning, which adds latency to every
# one of their many small stages.
ITERATIVE_LOOP_CONF = {"spark.sql.adaptive.enabled": "false"}
