"""Shuffle-free transformations: projection, schema enforcement, unpivot and union."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its name."""
    return [column.alias(name) for name, column in columns.items()]


def constant_row(spark: SparkSession, *columns: Column) -> DataFrame:
    """Evaluate expressions that need no input table against a single dummy row."""
    return spark.range(1, numPartitions=1).select(*columns)


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``mapping``, given as ``{new_name: old_name}``."""
    return df.select(
        *(F.col(old_name).alias(new_name) for new_name, old_name in mapping.items())
    )


def conform_schema(
    df: DataFrame, schema: StructType, max_lengths: Mapping[str, int] | None = None
) -> DataFrame:
    """Match columns to ``schema`` by name and cast them, like an insert into a typed table.

    Strings that exceed their ``max_lengths`` limit fail the job instead of being truncated.
    """
    columns = {field.name: F.col(field.name).cast(field.dataType) for field in schema}
    for name, limit in (max_lengths or {}).items():
        error = F.raise_error(f"{name} is longer than {limit} characters")
        columns[name] = F.when(F.length(columns[name]) > limit, error).otherwise(
            columns[name]
        )
    return df.select(*alias_columns(columns))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace columns, evaluating each once per row at this point in the query plan.

    During predicate pushdown, Catalyst inlines a regular column's expression into every filter,
    which repeats expensive parsing. A generator prevents this, even if it yields only one row.
    """
    if not columns:
        return df
    passthrough_columns = [column for column in df.columns if column not in columns]
    return df.select(
        *passthrough_columns, F.inline(F.array(F.struct(*alias_columns(columns))))
    )


def unpivot_columns(
    df: DataFrame,
    columns: Mapping[str, Column] | Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot columns of the same type into ``(column_name, raw_value)`` rows, dropping nulls.

    This allows aggregating all of the columns with one scan and one shuffle.
    """
    if isinstance(columns, Mapping):
        df = df.select(*keep, *alias_columns(columns))
    unpivoted = df.unpivot(list(keep), list(columns), "column_name", "raw_value")
    return unpivoted.filter(F.col("raw_value").isNotNull())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's name as a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
