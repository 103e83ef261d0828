"""Spark session factories and configuration helpers for this library's jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A common word or a long serial can heavily skew a join. Splitting the skewed partition
    # pays off even when it introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Word counts have far more keys than the small first-level hash map holds.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each Arrow batch has several off-heap copies across the JVM and Python.
    BATCH_BYTES_SETTING: BATCH_BYTES,
}

# Maps (session, setting name) to the override's reference count and the original value.
_active_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_overrides_lock = Lock()


def create_session(
    app_name: str = "wordloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session, leaving master, memory and partition counts to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def create_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    return create_session(settings={**local_settings, **(settings or {})})


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. With concurrent threads, the last to exit restores it."""
    with _overrides_lock:
        ref_count, original = _active_overrides.get(
            (spark, name), (0, spark.conf.get(name, None))
        )
        spark.conf.set(name, value)
        _active_overrides[spark, name] = ref_count + 1, original
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, _ = _active_overrides.pop((spark, name))
            if ref_count > 1:
                _active_overrides[spark, name] = ref_count - 1, original
            elif original is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply each of ``settings`` that is not already set on the session."""
    with ExitStack() as stack:
        for name, value in settings.items():
            with _overrides_lock:
                _, original = _active_overrides.get((spark, name)) or (
                    0,
                    spark.conf.get(name, None),
                )
            if original is None:
                stack.enter_context(temporary_setting(spark, name, value))
        yield
