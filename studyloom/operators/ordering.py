"""Order-dependent operators for tables and groups that are too large for one task.

A standard window sends a whole group to a single task. These operators range-partition on both the
grouping and sort keys, so a large group spans consecutive partitions. Each partition is processed
independently and then adjusted with a carry-over from the preceding partitions. The carry-over
has at most two rows per shuffle partition, so it can be broadcast.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from studyloom.session import get_compression_codec
from studyloom.sources.scratch import materialize, scratch_folder
from studyloom.sources.sifting import EXCLUDED_FLAG, write_partitioned_by_flag

Order = Sequence[Column | str]

_PARTITION_COLUMN = "_slice"
_POSITION_COLUMN = "_position"
_GROUP_COLUMN = "_group"


def global_row_number(df: DataFrame, order: Order, name: str = "row_no") -> DataFrame:
    """Number all rows from 1 in the given order, in a leading bigint column."""
    return _number_rows(_range_partition_and_sort(df, order), name, first=1)


def add_surrogate_key(
    df: DataFrame, name: str, first: int = 1, sifted: bool = False
) -> DataFrame:
    """Assign consecutive ids starting at ``first``, in no particular order and with no shuffle.

    If ``sifted`` is true, rows with ``EXCLUDED_FLAG`` set get a null id. ``df`` is still computed
    and written once, and a filter on the flag reads only the matching partition.
    """
    if sifted:
        retained_df, excluded_df = _materialize_positions_and_split(df)
        return _number_rows(retained_df, name, first).unionByName(
            excluded_df, allowMissingColumns=True
        )
    return _number_rows(
        _materialize_positions(df, get_compression_codec(df.sparkSession)), name, first
    )


def running_total(
    df: DataFrame, weight: str, order: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a running total of the non-null ``weight`` column within each group.

    Adds ``total_before``, the sum over the group's preceding rows, and ``group_total``.
    """
    partitioned = _range_partition_by_group(df, order, by)
    group_window = Window.partitionBy(_GROUP_COLUMN)
    carry_over = (
        partitioned.groupBy(_PARTITION_COLUMN, _GROUP_COLUMN)
        .agg(F.sum(weight).alias(weight))
        .select(
            _PARTITION_COLUMN,
            _GROUP_COLUMN,
            F.sum(weight)
            .over(_preceding_rows_window(group_window, _PARTITION_COLUMN))
            .alias("_handed_on"),
            F.sum(weight).over(group_window).alias("_overall"),
            F.count("*").over(group_window).alias("_slices"),
        )
        .filter(F.col("_slices") > 1)
    )
    local_window = Window.partitionBy(_PARTITION_COLUMN, _GROUP_COLUMN)
    local_total_before = F.coalesce(
        F.sum(weight).over(_preceding_rows_window(local_window, _POSITION_COLUMN)),
        F.lit(0),
    )
    return partitioned.join(
        F.broadcast(carry_over), [_PARTITION_COLUMN, _GROUP_COLUMN], "left"
    ).select(
        *df.columns,
        (F.coalesce("_handed_on", F.lit(0)) + local_total_before).alias("total_before"),
        F.coalesce("_overall", F.sum(weight).over(local_window)).alias("group_total"),
    )


def with_previous_value(
    df: DataFrame, value: Column, name: str, order: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add the last non-null ``value`` among all preceding rows of the group.

    With a struct, which is never null, this is ``lag``; with a sparse value it is an as-of lookup.
    """
    partitioned = _range_partition_by_group(df, order, by).withColumn(name, value)
    last_value = F.last(name, ignorenulls=True)
    non_null_position = F.when(F.isnotnull(name), F.col(_POSITION_COLUMN))
    # Only a partition's first group can receive a carry-over, and only its last non-null value
    # can carry forward.
    boundaries = partitioned.groupBy(_PARTITION_COLUMN).agg(
        F.array(F.min(_POSITION_COLUMN), F.max(non_null_position)).alias("at")
    )
    boundary_positions = F.broadcast(
        boundaries.select(F.explode("at").alias(_POSITION_COLUMN))
    )
    carry_over = (
        partitioned.join(boundary_positions, _POSITION_COLUMN, "left_semi")
        .groupBy(_PARTITION_COLUMN, _GROUP_COLUMN)
        .agg(F.max_by(name, non_null_position).alias(name))
        .select(
            _PARTITION_COLUMN,
            _GROUP_COLUMN,
            last_value.over(
                _preceding_rows_window(
                    Window.partitionBy(_GROUP_COLUMN), _PARTITION_COLUMN
                )
            ).alias("_handed_on"),
        )
        .filter(F.col("_handed_on").isNotNull())
    )
    local_previous = last_value.over(
        _preceding_rows_window(
            Window.partitionBy(_PARTITION_COLUMN, _GROUP_COLUMN), _POSITION_COLUMN
        )
    )
    return partitioned.join(
        F.broadcast(carry_over), [_PARTITION_COLUMN, _GROUP_COLUMN], "left"
    ).select(*df.columns, F.coalesce(local_previous, "_handed_on").alias(name))


def top_rows(
    df: DataFrame, order: Order, count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the top ``count`` rows of each group, or of the table, ranked in ``rank_no``.

    Spark applies the limit in every task before the shuffle, so a large group shuffles few rows.
    """
    if not by:
        df = df.orderBy(*order).limit(count)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= count)


def _preceding_rows_window(window: WindowSpec, order_column: str) -> WindowSpec:
    return window.orderBy(order_column).rowsBetween(Window.unboundedPreceding, -1)


def _range_partition_by_group(
    df: DataFrame, order: Order, by: Sequence[str]
) -> DataFrame:
    """Range-partition by group and order; the group key is a struct, so joins are null-safe."""
    group_key = F.struct(*by) if by else F.lit(0)
    return _range_partition_and_sort(df, [*by, *order]).withColumn(
        _GROUP_COLUMN, group_key
    )


def _range_partition_and_sort(df: DataFrame, order: Order) -> DataFrame:
    # Salt with the source partition id so that many equal sort keys do not skew one partition.
    # Unlike a random salt, it is deterministic across task retries.
    salted = df.withColumn("_origin", F.spark_partition_id())
    partitioned = salted.repartitionByRange(*order, "_origin").drop("_origin")
    return _materialize_positions(partitioned.sortWithinPartitions(*order))


def _materialize_positions(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Materialize each row's partition id and position, since recomputation could change them."""
    positions = {
        _PARTITION_COLUMN: F.spark_partition_id(),
        _POSITION_COLUMN: F.monotonically_increasing_id(),
    }
    return materialize(df.withColumns(positions), codec)


def _materialize_positions_and_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the retained rows with their positions, and the excluded rows, in one pass."""
    # The id increments only when it is evaluated, so excluded rows leave no gaps in the sequence.
    position = F.when(~F.col(EXCLUDED_FLAG), F.monotonically_increasing_id())
    positioned = df.withColumns(
        {_PARTITION_COLUMN: F.spark_partition_id(), _POSITION_COLUMN: position}
    )
    materialized = write_partitioned_by_flag(
        positioned, f"{scratch_folder(df.sparkSession)}/rows"
    )
    return materialized.filter(~F.col(EXCLUDED_FLAG)), materialized.filter(
        EXCLUDED_FLAG
    ).select(*df.columns)


def _number_rows(partitioned: DataFrame, name: str, first: int) -> DataFrame:
    """Assign gapless row numbers by adding an offset to each partition's consecutive positions."""
    partition_stats = partitioned.groupBy(_PARTITION_COLUMN).agg(
        F.min(_POSITION_COLUMN), F.count("*")
    )
    offsets, next_number = {}, first
    # Collects only one row per partition, regardless of table size.
    for partition_id, min_position, row_count in sorted(partition_stats.collect()):
        offsets[partition_id] = next_number - min_position
        next_number += row_count
    offset_array = [
        offsets.get(partition_id) for partition_id in range(max(offsets, default=0) + 1)
    ]
    offset = F.from_json(F.lit(json.dumps(offset_array)), "array<bigint>")[
        F.col(_PARTITION_COLUMN)
    ]
    columns = partitioned.drop(_PARTITION_COLUMN, _POSITION_COLUMN).columns
    return partitioned.select((F.col(_POSITION_COLUMN) + offset).alias(name), *columns)
