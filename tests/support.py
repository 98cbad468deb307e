"""Test helpers for building source directories and comparing rows regardless of order."""

import datetime
import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studyloom.definitions import definition
from studyloom.sources.schemas import INPUT_SCHEMAS


def append_source_file(source, table, records):
    """Append a Parquet file to a table. Records are full-row tuples or possibly partial dicts."""
    schema = INPUT_SCHEMAS[table]
    row_dicts = [
        (
            record
            if isinstance(record, dict)
            else dict(zip(schema.names, record, strict=True))
        )
        for record in records
    ]
    table_dir = Path(source) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))
    pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")


def write_source(source, files=1, **tables):
    """Write the given records to a source directory; omitted tables are created empty."""
    for table in INPUT_SCHEMAS:
        for file_index in range(files):
            append_source_file(source, table, tables.get(table, [])[file_index::files])
    return str(source)


def create_df(spark, records, columns):
    """Create a DataFrame from tuples, using Arrow so that reading it needs no Python workers."""
    schema = StructType.fromDDL(columns)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def rows(df):
    """Collect a DataFrame as sorted tuples, with timestamps as naive UTC datetimes."""
    columns = [
        [_strip_timezone(value) for value in column.to_pylist()]
        for column in df.toArrow().columns
    ]
    return sort_records(zip(*columns, strict=True))


def sort_records(records):
    """Sort mixed-type tuples, nulls first. Floats are compared last as they may differ slightly."""

    def sort_key(record):
        values = sorted(record, key=lambda value: isinstance(value, float))
        return [(value is not None, type(value).__name__, value) for value in values]

    return sorted(map(tuple, records), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and small floating-point differences."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sort_records(actual), sort_records(expected), strict=True
    ):
        pairs = zip(actual_row, expected_row, strict=True)
        assert (
            tuple(
                right if _floats_are_close(left, right) else left
                for left, right in pairs
            )
            == expected_row
        )


def run_sql(source, sql):
    """Run a DuckDB query on the source tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(source) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def select_from(source, name, columns="*", clauses=""):
    """Query one of the library's SQL definitions and return the rows."""
    return run_sql(source, f"SELECT {columns} FROM ({definition(name)}) {clauses}")[1]


def assert_matches_sql(df, source, sql):
    """Assert that the DataFrame has the same columns and rows as the SQL query result."""
    columns, expected = run_sql(source, sql)
    assert df.columns == columns
    assert_same_rows(rows(df), expected)


def assert_matches_definition(df, source, name):
    """Assert that the DataFrame matches the result of the named SQL definition."""
    assert_matches_sql(df, source, definition(name))


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total shuffle records written. AQE must be disabled."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


@contextmanager
def capture_executed_plans(spark):
    """Yield a list that is populated on exit with the physical plan of each action in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    baseline_id = get_last_execution_id()
    yield plans
    executions = map(
        status_store.execution, range(baseline_id + 1, get_last_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime.datetime) else value


def _floats_are_close(left, right):
    both_floats = isinstance(left, float) and isinstance(right, float)
    return both_floats and math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
