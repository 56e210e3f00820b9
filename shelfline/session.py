"""Build a Spark session with the recommended settings. All jobs also run on an externally created session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle before the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    _ALLOW_DUPLICATE_KEYS_SETTING: "true",
    # One job has more stages than the default codegen cache holds, so every micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column operator makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "shelfline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session; `settings` override the recommended ones. `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, which are valid and occur in shop responses. Jobs that parse JSON call this first."""
    spark.conf.set(_ALLOW_DUPLICATE_KEYS_SETTING, "true")
