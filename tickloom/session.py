"""SparkSession setup. Every job also works with a caller-provided session in any time zone."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, conf: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a UTC session with the web UI disabled. If `master` is omitted, defer to spark-submit."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={
            "spark.ui.enabled": False,
            "spark.ui.showConsoleProgress": False,
            "spark.sql.session.timeZone": "UTC",
            # Capturing the Python call site of every expression slows down each micro-batch.
            "spark.python.sql.dataFrameDebugging.enabled": False,
            # A few concurrent streams exceed Spark's default codegen cache size of 100 classes.
            "spark.sql.codegen.cache.maxEntries": 1_000,
            # With artifact isolation, each stream gets its own class loader and recompiles all generated code.
            "spark.sql.artifact.isolation.enabled": False,
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs entirely on the local machine."""
    return spark.sparkContext.master.startswith("local")


def count_task_slots(spark: SparkSession) -> int:
    """Return the number of task slots on the current executors (minimum 1), ignoring `spark.default.parallelism`."""
    jvm_context = spark.sparkContext._jsc.sc()
    return max(
        1,
        jvm_context.maxNumConcurrentTasks(
            jvm_context.resourceProfileManager().defaultResourceProfile()
        ),
    )


@contextmanager
def scoped_conf(
    spark: SparkSession, conf: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override the session config. A stream started inside the block keeps its own copy."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
