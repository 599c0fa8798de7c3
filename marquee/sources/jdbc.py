"""JDBC sinks for the reporting database.

Writes go through Spark's JDBC data source, one connection per partition, so
the number of partitions is the number of parallel writers. Any database with
a JDBC driver works: Spark's dialect for it chooses column types and quotes names. Local
runs use embedded Derby, which ships with Spark and runs inside the JVM without a server.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


@dataclass(frozen=True)
class JdbcTarget:
    """A database: its URL, and properties such as ``user``, ``password`` and ``driver``."""

    url: str
    properties: dict = field(default_factory=dict)

    def props(self, **extra) -> dict:
        return {**self.properties, **{k: str(v) for k, v in extra.items()}}


def embedded_derby(path: str) -> JdbcTarget:
    """An embedded Derby database in a folder (created on first use)."""
    # Derby compares strings as CLOBs, so predicates are not pushed to it.
    return JdbcTarget(f"jdbc:derby:{path.removeprefix('file:')};create=true",
                      {"driver": DERBY_DRIVER, "pushDownPredicate": "false"})


def _route_derby_log(spark: SparkSession, target: JdbcTarget) -> None:
    """Send embedded Derby's log next to its database, not the working folder.

    Derby reads the setting once, when it first starts in the JVM.
    """
    if not target.url.startswith("jdbc:derby:"):
        return
    system = spark.sparkContext._jvm.java.lang.System
    if system.getProperty("derby.stream.error.file") is None:
        folder = target.url.removeprefix("jdbc:derby:").split(";")[0]
        system.setProperty("derby.stream.error.file", f"{folder}-derby.log")


def jdbc_overwrite(df: DataFrame, target: JdbcTarget, table: str) -> None:
    """Drop, recreate and fill a table."""
    _route_derby_log(df.sparkSession, target)
    df.write.jdbc(target.url, table, "overwrite", target.props())


def jdbc_bulk_reload(df: DataFrame, target: JdbcTarget, table: str, partitions: int = 10,
                     batch_size: int = 10000) -> None:
    """Empty a table keeping its definition, then load it in parallel batches.

    ``truncate`` keeps the table (types, indexes, grants) instead of dropping
    it; ``partitions`` writers each insert ``batch_size`` rows per round trip.
    """
    _route_derby_log(df.sparkSession, target)
    (df.repartition(partitions).write.option("truncate", "true")
     .option("batchsize", batch_size).option("numPartitions", partitions)
     .jdbc(target.url, table, "overwrite", target.props()))


def jdbc_append(df: DataFrame, target: JdbcTarget, table: str) -> None:
    """Append rows, creating the table if needed."""
    _route_derby_log(df.sparkSession, target)
    df.write.jdbc(target.url, table, "append", target.props())


def jdbc_read(spark: SparkSession, target: JdbcTarget, table: str, split_by: str | None = None,
              partitions: int = 10) -> DataFrame:
    """Read a table, over several connections if a numeric column to split it by is given."""
    if split_by is not None:
        name = quoted(spark, target, split_by)
        ends = spark.read.jdbc(target.url, f"(SELECT MIN({name}) AS a, MAX({name}) AS b FROM {table}) ends",
                               properties=target.props()).first()
        if ends[0] is not None:
            return spark.read.jdbc(target.url, table, column=split_by, lowerBound=int(ends[0]),
                                   upperBound=int(ends[1]) + 1, numPartitions=partitions,
                                   properties=target.props())
    return spark.read.jdbc(target.url, table, properties=target.props())


def _dialect(spark: SparkSession, target: JdbcTarget):
    return spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(target.url)


def quoted(spark: SparkSession, target: JdbcTarget, column: str) -> str:
    """A column name as Spark writes it in this database's tables."""
    return _dialect(spark, target).quoteIdentifier(column)


@contextmanager
def _statement(spark: SparkSession, target: JdbcTarget) -> Iterator:
    _route_derby_log(spark, target)
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in target.properties.items():
        if k in ("user", "password"):
            props.setProperty(k, v)
    driver = target.properties.get("driver")
    if driver:
        jvm.java.lang.Class.forName(driver)
    conn = jvm.java.sql.DriverManager.getConnection(target.url, props)
    try:
        yield conn.createStatement()
    finally:
        conn.close()


def jdbc_execute(spark: SparkSession, target: JdbcTarget, statement: str) -> None:
    """Run one DDL/DML statement on the database (e.g. a batch delete).

    Goes through the JVM's ``DriverManager``; used for small maintenance
    statements, never for moving rows.
    """
    with _statement(spark, target) as run:
        run.execute(statement)


def jdbc_table_exists(spark: SparkSession, target: JdbcTarget, table: str) -> bool:
    with _statement(spark, target) as run:
        try:
            run.executeQuery(_dialect(spark, target).getTableExistsQuery(table))
        except Py4JJavaError:
            return False
        return True
