"""Scratch space in the cluster's shared checkpoint folder, where data survives executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stagedoor.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = files.create_unique_folder(
            spark, tempfile.gettempdir(), "stagedoor", temporary=True
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return files.create_unique_folder(
        spark, shared_folder(spark), f"stagedoor-{purpose}", temporary=True
    )


def write_and_reload(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write ``rows`` as Parquet to a new or empty folder and read them back. ``options`` are passed to the writer."""
    rows.write.mode("append").options(**options).partitionBy(*partition_by).parquet(
        folder
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a scratch table so they are computed only once.

    This truncates the lineage and gives Spark accurate size statistics for choosing a join strategy.
    """
    return write_and_reload(rows, create_scratch_folder(rows.sparkSession, "table"))
