"""Session-level helpers: where jobs write their outputs and lineage checkpoints.

Jobs never invent machine-local temporary folders. Checkpoints go to the folder the
cluster names in ``spark.checkpoint.dir``; written outputs go to ``tessera.output.dir``
when set, else next to the checkpoints, else under the SQL warehouse folder. Each job
run writes into its own fresh sub-folder, so reruns never collide and nothing is deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "tessera.output.dir"


def _warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """Reliable checkpoint folder of the session.

    Uses the folder that ``spark.checkpoint.dir`` names. Only a local session without one
    gets a folder under the warehouse; on a cluster, where each executor would write to its
    own disk, a missing setting is an error.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or _local_folder(spark) + "/_checkpoints")
    return sc.getCheckpointDir()


def _local_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return _warehouse_root(spark)


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    cp = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if cp:
        # The checkpoint folder has a per-application uuid leaf; keep outputs beside it.
        return cp.rstrip("/").rsplit("/", 1)[0] + "/tessera_output"
    return _local_folder(spark) + "/tessera_output"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
