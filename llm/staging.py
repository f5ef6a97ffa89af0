"""Intermediate tables in the folder that the cluster shares.

A staged table cuts lineage: it is computed once, later steps read its files,
and an executor that is lost takes nothing with it. The files stay below the
session's checkpoint folder, as Spark's own checkpoints do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from areapanel.session import scratch_folder


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and return the written table."""
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
