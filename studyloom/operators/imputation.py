"""Imputation strategies for missing values, and computation of their fill values."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.operators.joins import collect_as_literals
from studyloom.operators.projection import alias_columns
from studyloom.operators.skew import salted_lookup_join
from studyloom.operators.statistics import lower_median, compute_modes, rounded_mean
from studyloom.session import run_in_parallel

Expression = Callable[[Column], Column]
FillValues = Mapping[str, Column]

# Prefix of the temporary columns that hold per-group statistics.
GROUP_FILL_PREFIX = "_fill_"


def identity(value: Column) -> Column:
    """Return the value unchanged."""
    return value


def null_when(predicate: Expression) -> Expression:
    """Build an expression that nulls values matching ``predicate``, so statistics ignore them."""
    return lambda value: F.when(~predicate(value), value)


@dataclass(frozen=True)
class Constant:
    """Impute with a fixed value."""

    value: str | int


@dataclass(frozen=True, kw_only=True)
class Statistic:
    """Impute with a column statistic, which is null if there are no non-null inputs.

    ``ballot`` maps a raw value to the statistic's input, or to null to exclude it.
    ``finish`` maps the computed statistic to the fill value.
    """

    ballot: Expression = identity
    finish: Expression = identity


class Mode(Statistic):
    """Impute with the most frequent value, breaking ties by the smallest value."""


class Median(Statistic):
    """Impute with the lower median, using the sort order of the type that ``ballot`` returns."""


class Latest(Statistic):
    """Impute with the maximum value."""


@dataclass(frozen=True, kw_only=True)
class Mean(Statistic):
    """Impute a numeric column with its mean, rounded half away from zero to ``scale`` places.

    If the rounded mean overflows the column's type, missing values are left null.
    """

    scale: int = 0


def compute_fill_values(
    df: DataFrame, statistics: Mapping[str, Statistic]
) -> FillValues:
    """Compute each column's fill value over the whole table, as a literal.

    Literals can be stored and reused across writes, merges and streams without rescanning
    the table.
    """

    def evaluate(build_df: Callable[[], DataFrame]) -> FillValues:
        return collect_as_literals(build_df())

    scans = _plan_statistic_scans(df, statistics, by=())
    results = run_in_parallel(
        df.sparkSession, [partial(evaluate, build_df) for build_df in scans]
    )
    values = {name: value for result in results for name, value in result.items()}
    return {
        name: statistic.finish(values[name]) for name, statistic in statistics.items()
    }


def with_group_fill_values(
    df: DataFrame, statistics: Mapping[str, Statistic], by: str
) -> tuple[DataFrame, FillValues]:
    """Compute each column's fill value per group; rows with a null in ``by`` belong to no group.

    Returns ``df`` joined to its group statistics, and the fill values as expressions over it.
    """
    temp_names = {name: GROUP_FILL_PREFIX + name for name in statistics}
    stats_dfs = [build_df() for build_df in _plan_statistic_scans(df, statistics, [by])]
    group_stats = reduce(lambda left, right: left.join(right, by, "full"), stats_dfs)
    joined = salted_lookup_join(
        df, group_stats.withColumnsRenamed(temp_names), by, list(statistics), "left"
    )
    return joined, {
        name: statistics[name].finish(F.col(alias))
        for name, alias in temp_names.items()
    }


def _plan_statistic_scans(
    df: DataFrame, statistics: Mapping[str, Statistic], by: Sequence[str]
) -> list[Callable[[], DataFrame]]:
    """Batch statistics to reduce scans: modes of one data type share a scan, as do simple aggregates."""
    input_exprs = {
        name: statistic.ballot(F.col(name)) for name, statistic in statistics.items()
    }
    input_df = df.select(*by, *alias_columns(input_exprs))
    scans, mode_columns, aggregates = [], {}, []
    for name, statistic in statistics.items():
        data_type = input_df.schema[name].dataType
        match statistic:
            case Mode():
                mode_columns.setdefault(data_type, {})[name] = F.col(name)
            case Median():
                scans.append(partial(lower_median, input_df, name, by))
            case Latest():
                aggregates.append(F.max(name).alias(name))
            case Mean(scale=scale):
                aggregates.append(
                    rounded_mean(F.col(name), scale).try_cast(data_type).alias(name)
                )
            case _:
                raise TypeError(f"unknown statistic for {name}: {statistic!r}")
    scans += [
        partial(compute_modes, input_df, columns, by)
        for columns in mode_columns.values()
    ]
    if aggregates:
        scans.append(partial(input_df.groupBy(*by).agg, *aggregates))
    return scans
