"""Session helpers: building a local session and finding shared storage.

Jobs that write zone tables or cut lineage need a folder every executor can
reach. That folder is the cluster's ``spark.checkpoint.dir``; it is read from
the session and only set here when it is unset in local mode, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "zonelake") -> SparkSession:
    """Return a session configured for local runs (tests, benchmarks, examples)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    When it is unset and the master is local, a fresh local folder is created
    and registered as the checkpoint directory. On a cluster an unset value is
    an error, because a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name shared storage on a cluster")
    local = tempfile.mkdtemp(prefix="zonelake-")
    spark.conf.set(CHECKPOINT_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a directory and return it."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, name: str) -> str:
    """Return a new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/zonelake/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str, source: DataFrame) -> str:
    """Return the folder in the shared folder that runs of a job over one stored table have in common.

    ``source`` is read from files; another table, or new files in its place, has another folder.
    """
    file = F.struct(*(f"_metadata.{c}" for c in ("file_path", "file_size", "file_modification_time")))
    mark = source.select(F.xxhash64(file).alias("mark")).distinct().agg(F.sum(F.col("mark").cast("decimal(38,0)"))).first()[0]
    return f"{shared_dir(spark)}/zonelake/{name}-{int(mark or 0) % 2**64:016x}"


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ended, as Spark's own marker tells."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(marker)
