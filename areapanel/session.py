"""Session helpers: where a job may write its intermediate files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage or stage intermediate tables write below this
    folder, never to a machine-local temporary folder. The setting is read
    from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). Only a local-mode session without one uses its warehouse
    folder; on a cluster a job refuses to run without the setting.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir()
    if not folder and sc.master.startswith("local"):
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (a folder every "
            "executor can reach) before running this job"
        )
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_by_value(module_name: str) -> None:
    """Serialise a module's functions by value when Spark sends them to Python workers.

    Functions that run inside ``mapInPandas`` are otherwise pickled by
    reference, which needs this package importable on every executor; by
    value, only NumPy and pandas need to be there.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
