"""SparkSession setup shared by the CLI and the tests."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Observed row counts are listener events, which a full queue would drop in a very wide stage.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Iterative jobs run more small plans than fit in Spark's default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every Column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `DEFAULTS`, which only `config` can override.

    If `master` is omitted, the one passed to spark-submit is used.
    """
    conf = SparkConf().setAll(list({**DEFAULTS, **(config or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("tabwright").config(conf=conf).getOrCreate()
