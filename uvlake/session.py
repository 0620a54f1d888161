"""Session settings and the shared working folder.

Jobs that cut lineage, keep streaming checkpoints or write intermediate tables
need a folder every executor can reach. On a cluster that folder is the one
named by ``spark.checkpoint.dir``. Only a local session without that setting
gets a fresh temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for dates, windows and hours;
# adaptive execution for partition coalescing and skew splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "uvlake", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults.

    Without ``shuffle_partitions`` Spark's own setting holds.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def share_library(spark: SparkSession) -> None:
    """Let the Python workers of a local session import this package from its folder.

    On a cluster the package is sent along with ``--py-files`` instead.
    """
    if spark.sparkContext.master.startswith("local") and "-cluster" not in spark.sparkContext.master:
        folder = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        spark.sparkContext.environment["PYTHONPATH"] = folder


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Set the runtime settings the jobs depend on, on an existing session."""
    share_library(spark)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    # A busy key's session windows are merged in each task before they are shuffled.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without one gets a fresh temporary folder; a cluster session without
    one is an error, because a machine-local folder is not shared.
    """
    root = _configured_root(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="uvlake-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_ROOTS[app], "rdd"))
    return _LOCAL_ROOTS[app]


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root, for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
