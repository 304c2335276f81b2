"""SparkSession setup with recommended defaults. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, so code for wide projections must be split.
    _HUGE_METHOD_LIMIT_KEY: "8000",
    # Recording a Python call site for every expression dominates planning time on 37-feature models.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "holdfast",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def compiled_projections(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the codegen method size limit, if unset, so that code for wide projections is split."""
    is_unset = spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is None
    if is_unset:
        spark.conf.set(_HUGE_METHOD_LIMIT_KEY, DEFAULT_SETTINGS[_HUGE_METHOD_LIMIT_KEY])
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_HUGE_METHOD_LIMIT_KEY)
