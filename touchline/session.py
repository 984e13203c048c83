"""Session set-up and the shared folders a job writes to.

Jobs never pick a machine-local folder: everything they persist (stream
checkpoints, published tables, lineage cuts) goes below the shared folder the
cluster names in ``spark.checkpoint.dir``, unless the caller passes a path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "touchline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution on, UTC time and the UI off.

    ``checkpoint_dir`` is applied only when the cluster names none.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared checkpoint folder named by the session's configuration."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir or pass an explicit path"
        )
    return root or None


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Point DataFrame.checkpoint() at the shared folder when it is not set yet."""
    root = checkpoint_root(spark, required=False)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/touchline-rdd")
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/touchline/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise a DataFrame in the shared checkpoint folder (reliable checkpoint).

    Used where a plan would otherwise be recomputed with different results
    or grow too long; survives the loss of executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_reload(df, name: str, metrics: list | None = None, drop: list[str] | None = None):
    """Write ``df`` as a table below the shared folder and return (the table read back, metrics).

    The lineage ends at the written files, so later plans start from a scan
    and a lost executor never forces the work that produced them to rerun.
    ``metrics`` are aggregate columns computed during the same write (through
    an :class:`~pyspark.sql.Observation`), so no second pass is needed to
    read them; they come back as a dict.  Columns in ``drop`` feed the
    metrics but are not written.
    """
    from pyspark.sql import Observation

    spark = df.sparkSession
    path = work_dir(spark, name)
    values: dict = {}
    if metrics:
        obs = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
        df.observe(obs, *metrics).drop(*(drop or [])).write.parquet(path)
        values = dict(obs.get)
    else:
        df.drop(*(drop or [])).write.parquet(path)
    return spark.read.parquet(path), values
