"""Appending to and reading from a relational database over JDBC.

Spark's JDBC writer commits each partition on its own, so a failed job can
leave part of a frame in the target. ``append_all_or_nothing`` therefore
writes the frame in parallel into a fresh staging table and then moves it into
the target with one INSERT ... SELECT in a single database transaction,
dropping the staging table in the same transaction: the target receives every
row or none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def append_all_or_nothing(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                          batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table`` by column name, all rows or none."""
    properties = dict(properties or {})
    staging = f"{table}_stage_{uuid.uuid4().hex[:12]}"
    (df.write.format("jdbc").option("url", url).option("dbtable", staging).option("batchsize", batch_size)
     .options(**properties).mode("errorifexists").save())
    cols = ", ".join(df.columns)
    conn = _connection(df.sparkSession, url, properties)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def read_query(spark: SparkSession, url: str, query: str, column_names: list[str],
               properties: dict[str, str] | None = None) -> DataFrame:
    """Run a SELECT in the database and name the result columns by position."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query).options(**(properties or {}))
    return reader.load().toDF(*column_names)


def export_ledger(ledger: DataFrame, url: str, table: str = "std_txns",
                  properties: dict[str, str] | None = None) -> None:
    """Append ledger (or landing) rows to a database table, all or nothing."""
    append_all_or_nothing(ledger, url, table, properties)
