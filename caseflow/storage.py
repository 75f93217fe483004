"""Where jobs keep checkpoints and tables, and how tables are replaced.

Everything a job writes on its own goes under the cluster's shared checkpoint
folder, named by the ``spark.checkpoint.dir`` setting of the session, or in the
shared folder that ``spark.caseflow.workDir`` names.  Only a
local session without that setting gets a private temporary folder, which is
then set as the session's checkpoint folder so later jobs share it.

Published tables are append-only: each run writes a complete new run folder
``run_id=<id>`` next to the earlier ones and never removes anything.  Readers
take the newest run that finished, so a rerun replaces the table as a whole,
and they never see one that stopped half-way.  Old runs stay until an operator's retention
policy removes them.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RUN_COLUMN = "run_id"
WORK_DIR_SETTING = "spark.caseflow.workDir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="caseflow-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def fresh_work_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``.

    It lies in the folder that the session setting ``spark.caseflow.workDir``
    names, or else under the checkpoint folder.
    """
    root = spark.conf.get(WORK_DIR_SETTING, None) or os.path.join(checkpoint_root(spark), "caseflow")
    return os.path.join(root, job, uuid.uuid4().hex)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Spark is configured for."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def new_run_id() -> str:
    """A run id that sorts by start time (UTC), unique across concurrent runs."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def write_run(df: DataFrame, table_dir: str, run_id: str | None = None) -> str:
    """Add ``df`` to ``table_dir`` as a new complete run; returns the run id.

    Written straight into the new folder ``run_id=<id>`` (read back as a
    partition column), so no sort by partition is needed and existing runs are
    never touched.
    """
    run_id = run_id or new_run_id()
    df.write.mode("errorifexists").parquet(os.path.join(table_dir, f"{RUN_COLUMN}={run_id}"))
    return run_id


def folders(spark: SparkSession, path: str, *, complete: bool = False) -> list[str]:
    """Folders right below ``path``, in order of name; none where there is no such path.

    With ``complete``, only those whose write succeeded as a whole: Spark moves
    a write's files into place one by one and adds ``_SUCCESS`` last.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = hadoop_path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = [status.getPath() for status in fs.listStatus(root) if status.isDirectory()]
    return sorted(
        f.toString() for f in found if not complete or fs.exists(hadoop_path(f, "_SUCCESS"))
    )


def read_latest_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest complete run of a table written with ``write_run``."""
    return spark.read.parquet(folders(spark, table_dir, complete=True)[-1])
