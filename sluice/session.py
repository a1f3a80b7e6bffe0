"""Session helpers: a tuned session builder and the shared work folder.

Jobs that write (sinks, streaming checkpoints, table versions) put their files
under the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster
that folder is shared storage; nothing here falls back to a machine-local
folder there.  Only a ``local[...]`` session without the setting gets a fresh
temporary folder, so that tests and laptop runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale: runtime re-planning, skew splitting for joins,
# and partition coalescing so small inputs do not run hundreds of empty tasks.
SCALE_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "sluice",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SCALE_CONFIG.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints, from the session.

    Reads ``spark.checkpoint.dir`` (or the directory set with
    ``setCheckpointDir``).  A local-mode session without one gets a fresh
    temporary folder; any other session without one is an error.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def new_path(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared work folder and cut its lineage.

    For intermediate results that several branches of a plan read: without
    it each branch recomputes them from the sources.  Uses reliable
    checkpoints, so a lost executor does not lose the result.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
