"""Full-table scans and writes. Writes go to a scratch warehouse and are read back."""

from pyspark.sql import DataFrame, SparkSession

from studyloom.plans.source import Source
from studyloom.sources.scratch import scratch_folder
from studyloom.sources.tables import read_input
from studyloom.sources.warehouse import Warehouse


def scan_table(spark: SparkSession, source: str) -> DataFrame:
    """Read all raw applications with their declared schema."""
    return read_input(spark, source, "raw_applications")


def write_replace(spark: SparkSession, source: str) -> DataFrame:
    """Overwrite a table with the cleaned profiles twice and read back the single resulting copy."""
    warehouse = Warehouse(spark, scratch_folder(spark))
    profiles = Source(spark, source).profiles()
    for _ in range(2):
        with warehouse.publish() as draft:
            draft.replace("profiles", profiles)
    return warehouse.current().read("profiles")


def write_append(spark: SparkSession, source: str) -> DataFrame:
    """Append the cleaned campaign rows twice and read back both copies."""
    warehouse = Warehouse(spark, scratch_folder(spark))
    campaigns = Source(spark, source).campaigns()
    for _ in range(2):
        with warehouse.publish() as draft:
            draft.append("campaigns", campaigns)
    return warehouse.current().read("campaigns")


def read_output(spark: SparkSession, source: str) -> DataFrame:
    """Publish the cleaned accounts and read them back using only the warehouse path."""
    warehouse_path = scratch_folder(spark)
    with Warehouse(spark, warehouse_path).publish() as draft:
        draft.replace("accounts", Source(spark, source).accounts())
    return Warehouse(spark, warehouse_path).current().read("accounts")
