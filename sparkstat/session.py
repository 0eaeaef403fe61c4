"""Session helpers: table access and a shared scratch location for checkpoints and writes."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet folder, or return None if nothing has been written there yet.

    Any other failure is raised: a table that can't be read must not pass for an empty one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that folder is used as is.
    Only a local-mode session without the setting gets a fresh private folder, because a
    machine-local folder is not reachable from executors on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="sparkstat-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for intermediate or demo output."""
    return f"{checkpoint_root(spark)}/sparkstat-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used by iterative operators so that each pass starts from stored data and lineage
    does not grow with the number of passes; a lost executor recomputes nothing older.
    One write job, and the re-read frame carries file statistics for the planner.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/sparkstat-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def to_pandas(df: DataFrame):
    """Collect a model-sized result to the driver through Arrow.

    Used for per-node statistics and node tables, which are bounded by the model, not the
    data; Arrow transfer is many times faster than row-by-row collection.
    """
    return df.toArrow().to_pandas()
