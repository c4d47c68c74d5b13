"""Spark session setup and shared job configuration."""

from pyspark.sql import DataFrame, SparkSession

# Keys with at most this many rows are never worth splitting across tasks.
TASK_ROWS_KEY = "spark.backshop.taskRows"
DEFAULT_TASK_ROWS = 100_000

# Keys with more rows than this are always split, regardless of shuffle partition size.
MAX_TASK_ROWS_KEY = "spark.backshop.maxTaskRows"
DEFAULT_MAX_TASK_ROWS = 2_000_000

# Maximum row count for broadcasting a narrow table, such as a list of keys, in a join.
BROADCAST_ROWS_KEY = "spark.backshop.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

# Applied to any session that runs a job, unless already set on that session.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Logs and metrics compress so well that the default 1 MB can take one core seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

# Applied only to sessions created by this package.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The default, INT96, has no statistics for data skipping, and other tools read it without a time zone.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of each expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch compiles more classes than the default cache size of 100, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for these jobs. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("backshop").config(
        map=STARTUP_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_defaults(
    spark: SparkSession, defaults: dict[str, str] = RUNTIME_DEFAULTS
) -> None:
    """Apply defaults for config keys that are not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_task_rows(spark: SparkSession) -> int:
    """Return the row count that a single task can always handle safely."""
    return int(spark.conf.get(TASK_ROWS_KEY, str(DEFAULT_TASK_ROWS)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key allowed in a single task."""
    return int(spark.conf.get(MAX_TASK_ROWS_KEY, str(DEFAULT_MAX_TASK_ROWS)))


def get_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, str(DEFAULT_BROADCAST_ROWS)))


def count_required_tasks(rows: DataFrame) -> int:
    """Return the minimum number of tasks needed to process the rows. Triggers a count."""
    return max(1, -(-rows.count() // get_task_rows(rows.sparkSession)))


def broadcast_if_small(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if it is small. Triggers a count unless `count` gives an upper bound."""
    is_small = (rows.count() if count is None else count) <= get_broadcast_rows(
        rows.sparkSession
    )
    return rows.hint("broadcast") if is_small else rows


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that both sides are partitioned by join key into evenly sized tasks.

    When AQE converts a shuffle join to a broadcast join, it assigns the other side's shuffle partitions to
    tasks by count rather than size. If a few adjacent partitions hold most rows, one task gets them all.
    """
    return rows.hint("merge")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
