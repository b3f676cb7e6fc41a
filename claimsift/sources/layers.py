"""Screening layers on shared storage: curated, flagged, scored, staging and alerts.

Layers are Parquet, partitioned so that downstream jobs can prune by service
month and rule.  Before a partitioned write the rows are rebalanced on the
partition columns, unless they were read from a layer partitioned alike: each partition folder then receives a few well-sized files
instead of one small file per task, and adaptive execution splits any
oversized partition (one busy month, one dominant rule).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimsift import schemas

CURATED_PARTITIONS = ("claim_year", "claim_month", "claim_type")
FLAG_PARTITIONS = ("claim_year", "claim_month", "flag_type")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan a written layer; partition columns come from the folder names."""
    return conform(spark.read.schema(schema).parquet(path), schema)


def write_partitioned(df: DataFrame, path: str, partition_cols: tuple[str, ...], mode: str = "overwrite",
                      rebalance: bool = True) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_cols``, replacing the layer by default."""
    ((df.hint("rebalance", *partition_cols) if rebalance else df)
       .write.mode(mode)
       .partitionBy(*partition_cols)
       .option("compression", "zstd")
       .parquet(path))


def write_curated(df: DataFrame, path: str) -> None:
    """Replace the whole curated layer, partitioned by service year, month and claim type."""
    write_partitioned(conform(df, schemas.CURATED_CLAIMS), path, CURATED_PARTITIONS)


def write_flagged(df: DataFrame, path: str) -> None:
    """Replace the flagged layer, partitioned by service year, month and rule."""
    write_partitioned(conform(df, schemas.FLAGGED_CLAIMS), path, FLAG_PARTITIONS)


def write_scored(df: DataFrame, path: str) -> None:
    """Replace the scored layer, partitioned by service year, month and rule.

    Scored rows come from the flagged layer, whose files are laid out alike, so they are written without a shuffle.
    """
    write_partitioned(conform(df, schemas.SCORED_CLAIMS), path, FLAG_PARTITIONS, rebalance=False)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, schemas.CURATED_CLAIMS)


def read_flagged(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, schemas.FLAGGED_CLAIMS)


def read_scored(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, schemas.SCORED_CLAIMS)
