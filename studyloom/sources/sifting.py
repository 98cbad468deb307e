"""Write retained and excluded rows in one pass, to partitions that can be read independently."""

from pyspark.sql import DataFrame

from studyloom.session import get_compression_codec, apply_default_settings
from studyloom.sources.files import Folder

EXCLUDED_FLAG = "_aside"

# Allow more concurrent writers than partition values so Spark does not sort each task's rows.
_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def write_partitioned_by_flag(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` partitioned by ``EXCLUDED_FLAG`` and read it back.

    Filters on the flag then benefit from partition pruning.
    """
    spark = df.sparkSession
    apply_default_settings(spark, _WRITER_SETTINGS)
    df.write.parquet(
        location, partitionBy=EXCLUDED_FLAG, compression=get_compression_codec(spark)
    )
    Folder(spark, retained_partition_path(location)).create()
    return spark.read.schema(df.schema).parquet(location)


def append_to_retained(df: DataFrame, location: str) -> DataFrame:
    """Append ``df`` to the retained partition and return all rows in that partition."""
    spark = df.sparkSession
    partition_path = retained_partition_path(location)
    df.write.parquet(
        partition_path, mode="append", compression=get_compression_codec(spark)
    )
    return spark.read.schema(df.schema).parquet(partition_path)


def retained_partition_path(location: str) -> str:
    """Return the partition path where ``write_partitioned_by_flag`` writes retained rows."""
    return f"{location}/{EXCLUDED_FLAG}=false"
