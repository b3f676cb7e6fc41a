"""Scans of the raw inputs with declared schemas.

A feed delivers columns in mixed case (``ClaimID``, ``InpatientClaimAmrtReimbursed``);
jobs match them to the declared names ignoring case and surrounding spaces and
cast them to the declared types.  Only the declared columns are selected, so
Parquet column pruning keeps unused wide columns (such as diagnosis code lists)
out of the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimsift import schemas
from claimsift.sources.storage import is_directory


#: Beyond the age of any delivery; Spark would skip files a week older than the newest one.
MAX_FILE_AGE = "36500d"


def _normalise(name: str) -> str:
    return name.strip().lower()


def align_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s fields from ``df`` by case-insensitive name, cast to the declared types.

    A declared field that the input lacks raises an error that names it; a value
    that does not convert (text in a numeric column of a CSV feed) becomes NULL.
    """
    by_name = {_normalise(c): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name not in by_name]
    if missing:
        raise ValueError(f"the input has no column {', '.join(missing)}")
    cols: list[Column] = []
    for field in schema.fields:
        cols.append(F.col(f"`{by_name[field.name]}`").try_cast(field.dataType).alias(field.name))
    return df.select(cols)


def read_raw(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Scan one raw table (Parquet, or CSV with a header line) and return it under its declared schema.

    The columns of all Parquet files count, so one that only later files have keeps its values.
    """
    if fmt == "csv":
        return align_columns(spark.read.option("header", True).option("inferSchema", False).csv(path), schema)
    return align_columns(spark.read.option("mergeSchema", True).format(fmt).load(path), schema)


def read_raw_stream(spark: SparkSession, folder: str, schema: StructType, file_pattern: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw feed folder as a stream of arriving files, under its declared schema.

    The file-level schema is merged from all files already present (a footer
    read), the stream is opened with it, and names are then aligned as for
    :func:`read_raw`.  ``file_pattern`` restricts the stream to matching file
    names inside ``folder``.  Files are taken however old they are: late
    deliveries often carry the time at which they were made.
    """
    batch_reader = spark.read.option("mergeSchema", True)
    stream_reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if file_pattern:
        batch_reader = batch_reader.option("pathGlobFilter", file_pattern)
        stream_reader = stream_reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        stream_reader = stream_reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    file_schema = batch_reader.parquet(folder).schema
    return align_columns(stream_reader.schema(file_schema).parquet(folder), schema)


@dataclass(frozen=True)
class ClaimTables:
    """Locations of the raw inputs and the model table.

    ``folder`` holds one Parquet table per input, named as below.  Each path
    may be a single file or a folder of files.
    """

    folder: str
    outpatient: str = "outpatient_claims"
    inpatient: str = "inpatient_claims"
    beneficiaries: str = "beneficiaries"
    provider_labels: str = "provider_labels"
    model_nodes: str = "fraud_model_nodes"
    label_decisions: str = "label_decisions"
    providers: str = "providers"
    claim_procedures: str = "claim_procedures"
    procedures: str = "procedures"

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def outpatient_df(self, spark: SparkSession) -> DataFrame:
        return read_raw(spark, self.path(self.outpatient), schemas.OUTPATIENT_FEED)

    def inpatient_df(self, spark: SparkSession) -> DataFrame:
        return read_raw(spark, self.path(self.inpatient), schemas.INPATIENT_FEED)

    def beneficiaries_df(self, spark: SparkSession) -> DataFrame:
        return read_raw(spark, self.path(self.beneficiaries), schemas.BENEFICIARIES)

    def labels_df(self, spark: SparkSession) -> DataFrame:
        return read_raw(spark, self.path(self.provider_labels), schemas.PROVIDER_LABELS)

    def model_nodes_df(self, spark: SparkSession) -> DataFrame:
        return read_raw(spark, self.path(self.model_nodes), schemas.MODEL_NODES)

    def label_decisions_df(self, spark: SparkSession) -> DataFrame:
        return read_raw(spark, self.path(self.label_decisions), schemas.LABEL_DECISIONS)

    def providers_df(self, spark: SparkSession) -> DataFrame:
        return read_raw(spark, self.path(self.providers), schemas.PROVIDERS)

    def claim_procedures_df(self, spark: SparkSession) -> DataFrame:
        return read_raw(spark, self.path(self.claim_procedures), schemas.CLAIM_PROCEDURES)

    def procedures_df(self, spark: SparkSession) -> DataFrame:
        return read_raw(spark, self.path(self.procedures), schemas.PROCEDURES)

    def stream(self, spark: SparkSession, table: str, schema: StructType, **options) -> DataFrame:
        """A feed as a stream of arriving files: the table's folder, or its single file in ``folder``."""
        path = self.path(table)
        if is_directory(spark, path):
            return read_raw_stream(spark, path, schema, None, **options)
        return read_raw_stream(spark, self.folder, schema, f"{table}.parquet", **options)

    def outpatient_stream(self, spark: SparkSession, **options) -> DataFrame:
        return self.stream(spark, self.outpatient, schemas.OUTPATIENT_FEED, **options)

    def inpatient_stream(self, spark: SparkSession, **options) -> DataFrame:
        return self.stream(spark, self.inpatient, schemas.INPATIENT_FEED, **options)
