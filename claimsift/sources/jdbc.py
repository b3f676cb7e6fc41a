"""Alert staging in a relational database over JDBC.

The staging table keeps the staged-alert columns; text columns are declared
``VARCHAR`` so the database can group them.  Appends skip (claimid,
flag_type) pairs the table already holds, read back through a key-only
subquery, so reruns add nothing.  The per-rule read-back is computed by the
database and only its few rows travel back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift import schemas
from claimsift.sources.layers import conform

# Column types the staging table is created with, so that text columns can be grouped.
STAGE_COLUMN_TYPES = ", ".join(
    f"{f.name} VARCHAR(200)" for f in schemas.STAGED_ALERTS.fields if f.dataType.simpleString() == "string")

STAGE_SUMMARY_QUERY = ("SELECT flag_type, COUNT(*) AS stage_count, AVG(fraud_score) AS avg_score "
                       "FROM {table} GROUP BY flag_type")


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict) -> DataFrame:
    """The result of ``query``, evaluated by the database."""
    return spark.read.jdbc(url, f"({query}) q", properties=properties)


def staged_keys(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame | None:
    """The (claimid, flag_type) pairs already staged, or None if the table does not exist yet."""
    try:
        keys = read_jdbc_query(spark, url, f"SELECT claimid, flag_type FROM {table}", properties)
        keys.schema  # resolving the schema asks the database whether the table exists
        return keys
    except Exception as err:  # the JDBC driver reports a missing table as a generic SQL error
        if "exist" in str(err).lower() or "not found" in str(err).lower():
            return None
        raise


def append_jdbc(spark: SparkSession, alerts: DataFrame, url: str, table: str, properties: dict,
                skip_existing: bool = True) -> None:
    """Append alerts with ``loaded_at`` = load time to the database staging table."""
    rows = conform(alerts, schemas.SELECTED_ALERTS)
    if skip_existing:
        keys = staged_keys(spark, url, table, properties)
        if keys is not None:
            rows = rows.join(keys, ["claimid", "flag_type"], "left_anti")
    staged = conform(rows.withColumn("loaded_at", F.current_timestamp()), schemas.STAGED_ALERTS)
    (staged.write.mode("append")
     .option("createTableColumnTypes", STAGE_COLUMN_TYPES)
     .jdbc(url, table, properties=properties))


def stage_summary_from_database(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame:
    """Per-rule staged count and mean fraud score computed by the database, rounded here to 3 places."""
    summary = read_jdbc_query(spark, url, STAGE_SUMMARY_QUERY.format(table=table), properties)
    return (summary.select("flag_type", F.col("stage_count").cast("long"),
                           F.round(F.col("avg_score").cast("double"), 3).alias("avg_score"))
            .orderBy(F.desc("stage_count"), "flag_type"))
