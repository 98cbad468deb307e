"""Batch and streaming readers for a source directory with one ``<table>.parquet`` per input.

Each input may be a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from studyloom.session import configure_session
from studyloom.sources.files import Folder
from studyloom.sources.schemas import INPUT_SCHEMAS
from studyloom.sources.warehouse import MissingTableError, Warehouse


def scan_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return configure_session(spark).read.schema(schema).parquet(location)


def read_input(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table from a source directory, or from a warehouse it was ingested into."""
    entry = f"{name}.parquet"
    if entry in Folder(spark, source):
        return scan_table(spark, f"{source}/{entry}", INPUT_SCHEMAS[name])
    return Warehouse(spark, source).current().read(name)


def stream_input(
    spark: SparkSession, source: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read an input table from a source directory as a file stream. The table must exist."""
    if f"{name}.parquet" not in Folder(spark, source):
        raise MissingTableError(
            f"there is no {name}.parquet in {source} to stream from"
        )
    reader = configure_session(spark).readStream.schema(INPUT_SCHEMAS[name])
    # The file source rejects a plain path to a single file, but accepts a glob that matches it.
    pattern = f"{source}/{{{name}}}.parquet"
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(pattern)
