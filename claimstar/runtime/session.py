"""Spark session defaults."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

from claimstar.operators.incremental import POINT_LOOKUPS

DEFAULT_SETTINGS = {
    "spark.app.name": "claimstar",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to broadcast small inputs and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every build-side partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # IN filters with more values than this are pushed down to Parquet only as a min/max range.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(POINT_LOOKUPS),
    # A load runs hundreds of small stages. Without these two settings, most of its fixed overhead is
    # recompiling the same generated classes, with every class lookup going over the network.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes building a plan far slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``settings``."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
