"""Where jobs keep their outputs and state.

Outputs go under the cluster's shared folder, the one named by the session's
``spark.checkpoint.dir`` (also used by ``DataFrame.checkpoint``), never a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


class NoSharedFolderError(RuntimeError):
    pass


def shared_dir(spark: SparkSession) -> str:
    """The shared folder configured for this session.

    Only a local-mode session (one machine, whose disk every task sees) may
    run without one: it then gets a fresh temporary folder, recorded in the
    session so later calls reuse it. A cluster session must name one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise NoSharedFolderError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point DataFrame.checkpoint at the shared folder if it is not set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable output folder for a job over given inputs.

    The same job over the same inputs always uses the same folder, so a
    rerun overwrites its earlier output instead of piling up copies.
    """
    digest = hashlib.sha1("\0".join(os.path.abspath(i) if "://" not in i else i for i in inputs).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/ledgerlens/{job}/{digest}"
