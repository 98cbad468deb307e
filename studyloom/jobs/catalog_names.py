"""Expose published tables under stable catalog names for SQL clients and dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.jobs.campaigns import CAMPAIGN_TABLE
from studyloom.jobs.dashboard import PAGES, publish_dashboard
from studyloom.jobs.refresh import MASTER
from studyloom.operators.projection import union_labelled
from studyloom.operators.statistics import sum_or_zero
from studyloom.sources.files import Folder
from studyloom.sources.warehouse import Version

# Maps each view name to its underlying table and control total column.
CATALOG_NAMES = {
    "master_table": (MASTER, "size"),
    "marketing_campaigns_table": (CAMPAIGN_TABLE, "outbound_clicks"),
    **{page.extract: (page.extract, page.control_column) for page in PAGES},
}


def publish_to_catalog(
    spark: SparkSession,
    source: str,
    target: str,
    namespace: str,
    strict: bool = False,
    restated: bool = False,
) -> Version:
    """Publish the dashboard tables and create or update a view for each in ``namespace``.

    Each view points to a single immutable folder and is updated in one catalog call. If the job is
    interrupted, every view still serves a complete version, and a rerun brings them back in sync.
    """
    version = publish_dashboard(spark, source, target, strict, restated)
    warehouse_path = Folder(spark, target).absolute_location()
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(*namespace.split('.'))} LOCATION {{location}}",
        location=f"{warehouse_path}/_catalog",
    )
    for name, (table, _) in CATALOG_NAMES.items():
        [folder] = version.tables[table].parts
        view = _quote_identifier(*namespace.split("."), name)
        query = f"SELECT * FROM {_quote_identifier('parquet', f'{warehouse_path}/{folder}')}"
        # CREATE OR REPLACE would drop the view first, making it briefly unavailable.
        command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
        spark.sql(f"{command} VIEW {view} AS {query}")
    return version


def catalog_totals(spark: SparkSession, namespace: str) -> DataFrame:
    """Return each view's row count and control total, using only the catalog namespace."""
    totals = {
        name: spark.table(_quote_identifier(*namespace.split("."), name)).agg(
            F.count("*").alias("row_count"), sum_or_zero(column).alias("control_total")
        )
        for name, (_, column) in CATALOG_NAMES.items()
    }
    return union_labelled(totals, "table_name")


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
