"""Scans with one partition per file, so that per-file processing needs no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stagedoor.session import rebind_to_session, create_isolated_session

_NO_SPLIT_SETTINGS = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], str(2**40)
)
_ROW_WISE_PLAN_NODES = {"Project", "Filter", "SubqueryAlias", "View"}


def read_whole_files(
    spark: SparkSession, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the result of ``scan`` with one partition per file. ``scan`` must read with the session it is given."""
    return rebind_to_session(
        spark, scan(create_isolated_session(spark, _NO_SPLIT_SETTINGS))
    )


def preserves_file_partitioning(df: DataFrame) -> bool:
    """Return whether ``df`` derives from ``read_whole_files`` by filters and projections only. Runs no Spark job."""
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in _ROW_WISE_PLAN_NODES and node.subqueries().isEmpty():
        node = node.child()
    if node.nodeName() != "LogicalRelation":
        return False
    conf = node.relation().sqlContext().sparkSession().conf()
    return all(conf.get(name) == value for name, value in _NO_SPLIT_SETTINGS.items())
