"""Sync warehouse tables to a relational database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tallystar.jobs.database_sync import sync_database
from tallystar.plans.star import StarSchema
from tallystar.sources.jdbc import Database

JDBC_URL_CONFIG_KEY = "spark.tallystar.jdbc.url"

# Derby signals a successful database drop by raising an exception with this SQLSTATE.
_DATABASE_DROPPED_SQLSTATE = "08006"


def sync_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the star schema and marts, returning source, sent and target row counts per table.

    The target database is set by the session config `spark.tallystar.jdbc.url`. If it is unset,
    the sync uses a temporary embedded Derby database, which is visible only to the driver JVM
    and therefore requires local mode.
    """
    star = StarSchema.open(spark, data_dir)
    if url := spark.conf.get(JDBC_URL_CONFIG_KEY, None):
        return sync_database(star, Database(spark, url))
    with trial_database(spark) as database:
        return sync_database(star, database)


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new in-memory Derby database and drop it on exit. Requires Spark local mode."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {JDBC_URL_CONFIG_KEY} to a database that all executors can reach"
        )
    java = spark._jvm.java
    # Derby would otherwise write a log file into the working directory.
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as exc:
            if exc.java_exception.getSQLState() != _DATABASE_DROPPED_SQLSTATE:
                raise
