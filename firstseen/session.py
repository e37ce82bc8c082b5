"""Session settings and the shared work folder.

Intermediate results and job outputs that the library creates on its own go
under the folder the cluster names in `spark.checkpoint.dir`, which is shared
storage on a cluster. Only a local session (tests, a laptop) without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
_LOCAL_DIRS: dict[str, str] = {}

# Settings the jobs are designed for: adaptive execution (partition
# coalescing, skew-join splitting, runtime broadcast), UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Python call-site capture per DataFrame call; off for batch jobs, where
    # it only adds driver overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def shared_work_dir(spark: SparkSession) -> str:
    """The shared work folder: `spark.checkpoint.dir` of the session.

    When it is unset, a local session gets one new temporary folder for the
    application (also used for checkpoints); a cluster session must name
    shared storage and gets an error instead."""
    conf = spark.conf.get(CHECKPOINT_DIR, None)
    if conf:
        return conf.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder on shared storage for this cluster session")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_DIRS:
        path = tempfile.mkdtemp(prefix="firstseen-")
        spark.sparkContext.setCheckpointDir(path)
        _LOCAL_DIRS[app] = path
    return _LOCAL_DIRS[app]


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "firstseen") -> SparkSession:
    """A local session with the recommended settings (tests and trials)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
