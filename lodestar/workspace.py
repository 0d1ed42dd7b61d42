"""Locations of tables and of the shared work folder.

Jobs that write intermediate or output data (reports, checkpoints, fitted models)
put it under the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach. Only a local-mode session with no such folder falls back to a
fresh local temporary folder, which is then registered as its checkpoint folder.
"""

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, as set by ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    master = spark.conf.get("spark.master", "")
    if sc is None or not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors "
            "(for example on HDFS or object storage)"
        )
    base = tempfile.mkdtemp(prefix="lodestar-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared folder, for one run."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Write ``df`` as a Parquet table under the shared folder and continue from it.

    Used where a result feeds several passes (a model fit, a statistics pass and the
    main pass): it is computed once, and its lineage is cut, so a lost executor costs
    a re-read of the table rather than a recomputation from the raw input. (A
    reliable RDD checkpoint would compute the plan twice unless it were also cached.)
    """
    spark = df.sparkSession
    target = new_work_folder(spark, purpose)
    df.write.parquet(target)
    return spark.read.parquet(target)


def local_file_parts(path: str) -> tuple[str, str] | None:
    """(folder, file name) when ``path`` names a single local file, else None."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in local or not os.path.isfile(local):
        return None
    return os.path.dirname(local), os.path.basename(local)
