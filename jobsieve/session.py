"""SparkSession setup for the CLI and a helper for running Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Jobs run many short queries; these settings avoid repeated codegen and call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's config; sizing is left to ``spark-submit``."""
    conf = {**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    return SparkSession.builder.appName("jobsieve").config(map=conf).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so small ones do not leave the cluster idle.

    Results are returned in input order. Any exception is raised after all actions have finished.
    """
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, with_session(action)) for action in actions
        ]
    return [future.result() for future in futures]
