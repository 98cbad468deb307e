"""Lossless reading and writing of CSV extracts for tables with only string columns.

The dialect is RFC 4180 with a header, and each file uses either LF or CRLF line endings. An
unquoted empty field is null, and a quoted one is an empty string.
"""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyloom.session import configure_session

FILE_PATH_COLUMN = "_metadata.file_path"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(df: DataFrame, location: str) -> None:
    """Write ``df`` to a new directory of CSV files, one per partition."""
    df.write.options(**_CSV_OPTIONS).csv(location)


def read_extract(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a directory of CSV files, failing the job on a header or field count mismatch.

    Spark's line ending detection would alter line breaks inside values, so LF and CRLF files are
    read separately.
    """

    def read_csv(line_sep: str) -> DataFrame:
        reader = build_csv_reader(spark, schema)
        return reader.csv(
            location, lineSep=line_sep, enforceSchema=False, mode="FAILFAST"
        )

    crlf_files = _find_crlf_files(spark, location)
    if not crlf_files:
        return read_csv("\n")
    has_crlf = F.col(FILE_PATH_COLUMN).isin(crlf_files)
    return read_csv("\n").filter(~has_crlf).union(read_csv("\r\n").filter(has_crlf))


def build_csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Build a reader for the extract CSV dialect.

    Values may span lines, so each file is read by one task. Split large tables into many files.
    """
    # Spark reads any field equal to ``nullValue`` (an empty string by default) as null, quoted or
    # not. A sentinel that appears in no file ensures that only unquoted empty fields become null.
    null_sentinel = uuid.uuid4().hex
    reader = configure_session(spark).read.schema(schema)
    return reader.options(**_CSV_OPTIONS, multiLine=True, nullValue=null_sentinel)


def _find_crlf_files(spark: SparkSession, location: str) -> list[str]:
    lines = spark.read.text(location, lineSep="\n").filter(
        "_metadata.file_block_start = 0"
    )
    line_endings = lines.select(
        F.col(FILE_PATH_COLUMN).alias("file"),
        F.col("value").endswith("\r").alias("crlf"),
        F.monotonically_increasing_id().alias("position"),
    )
    headers = line_endings.groupBy("file").agg(
        F.min_by("crlf", "position").alias("crlf")
    )
    return [header.file for header in headers.filter("crlf").collect()]
