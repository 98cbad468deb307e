"""Rule-based cleaning: drop empty rows, normalize, cast, impute and quarantine invalid rows.

A table's rules are declarative. Its batch load, streams and audits share the same rules,
which keeps them consistent.
"""

from collections.abc import Callable, Collection, Sequence
from copy import copy
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.operators.imputation import (
    GROUP_FILL_PREFIX,
    Constant,
    Expression,
    FillValues,
    Statistic,
    compute_fill_values,
    identity,
)
from studyloom.operators.keys import (
    check_primary_key,
    summarize_keys,
    drop_key_conflicts,
)
from studyloom.operators.projection import (
    constant_row,
    alias_columns,
    with_columns_evaluated_once,
)
from studyloom.operators.skew import find_keys_to_salt, salted_lookup_join
from studyloom.sources.scratch import materialize
from studyloom.sources.sifting import (
    EXCLUDED_FLAG,
    append_to_retained,
    write_partitioned_by_flag,
)

DUPLICATE_KEY_REASON = "shared key"
DUPLICATE_ROW_REASON = "surplus copy"


@dataclass(frozen=True)
class ColumnRule:
    """Cleaning rule for one column. ``clean`` and ``missing`` both receive the raw value.

    Attributes:
        clean: Returns the cleaned form of a non-missing value.
        missing: Predicate that detects a missing value; must never evaluate to null.
        fill: The imputation strategy. If unset, missing values become null.
        converts: Whether a null from ``clean`` means a failed conversion, which rejects the row.
        max_length: The maximum length in characters. Rows with longer values are rejected.
        flag: The name of an extra boolean column that indicates which values were missing.
    """

    name: str
    clean: Expression = identity
    missing: Expression = F.isnull
    fill: Constant | Statistic | None = None
    converts: bool = False
    max_length: int | None = None
    flag: str | None = None

    @property
    def can_reject(self) -> bool:
        """Whether this rule can reject a row."""
        return self.converts or self.max_length is not None


@dataclass(frozen=True)
class TableRules:
    """Cleaning rules for a table. Columns without a rule pass through unchanged.

    Attributes:
        keep: Filters out empty raw rows. It runs first, and dropped rows are not errors.
        key: The primary key. Identical cleaned rows are deduplicated; rows with a null or
            conflicting key are rejected.
        distinct: For a table without a key, whether to deduplicate the cleaned rows.
        required: Additional columns that must be non-null after cleaning, or the row is rejected.
    """

    columns: Sequence[ColumnRule]
    keep: Callable[[DataFrame], DataFrame] = lambda df: df
    key: str | None = None
    distinct: bool = False
    required: Sequence[str] = ()

    def __getitem__(self, name: str) -> ColumnRule:
        """Return the rule for the named column."""
        return {rule.name: rule for rule in self.columns}[name]

    @property
    def statistics(self) -> dict[str, Statistic]:
        """The imputation statistics that must be computed from the data, keyed by column."""
        return {
            rule.name: rule.fill
            for rule in self.columns
            if isinstance(rule.fill, Statistic)
        }

    @property
    def never_null(self) -> list[str]:
        """The non-nullable columns of the cleaned table."""
        return [self.key, *self.required] if self.key else [*self.required]

    @property
    def deciding_fills(self) -> list[str]:
        """The columns whose computed fill value can affect whether a row is rejected.

        With a primary key they all can, since rows sharing a key are compared after imputation.
        """
        return [
            name
            for name in self.statistics
            if self.key or name in self.required or self[name].max_length is not None
        ]

    def fill_values(
        self, raw: DataFrame, subset: Collection[str] | None = None
    ) -> FillValues:
        """Compute fill values from all raw rows, including dropped and rejected ones."""
        statistics = (
            self.statistics
            if subset is None
            else {name: self[name].fill for name in subset}
        )
        return compute_fill_values(raw, statistics)

    def fill_row(
        self, raw: DataFrame, subset: Collection[str] | None = None
    ) -> DataFrame:
        """Return the fill values as a single-row DataFrame, for inspection."""
        return constant_row(
            raw.sparkSession, *alias_columns(self.fill_values(raw, subset))
        )


class CleaningResult(NamedTuple):
    """The loaded and rejected rows of a table. Dropped rows appear in neither.

    ``rejected`` holds raw rows with a ``reason`` and their number of occurrences in ``row_count``.
    Duplicates of a loaded row are reported as one representative row.
    """

    loaded: DataFrame
    rejected: DataFrame


class TableCleaner:
    """Apply a table's rules to raw rows, producing the rows to load and those to quarantine.

    If ``fills`` has no value for a column's statistic, its missing values are left null.
    """

    def __init__(self, raw: DataFrame, rules: TableRules, fills: FillValues) -> None:
        self._raw = raw
        self._rules = rules
        source_columns = [
            name for name in raw.columns if not name.startswith(GROUP_FILL_PREFIX)
        ]
        column_exprs = {name: F.col(name) for name in source_columns}
        conversions, error_exprs = {}, []
        self._key_of_raw_row = column_exprs.get(rules.key)
        for rule in rules.columns:
            raw_value = column_exprs[rule.name]
            fill_value = _fill_value(rule, fills)
            is_missing = rule.missing(raw_value)
            cleaned = rule.clean(raw_value)
            if rule.name == rules.key:
                self._key_of_raw_row = F.when(is_missing, fill_value).otherwise(cleaned)
            if rule.converts:
                # Evaluate the expensive conversion once, since validation and output both use it.
                conversions[f"_typed_{rule.name}"] = cleaned
                cleaned = F.col(f"_typed_{rule.name}")
                error_exprs.append(
                    F.when(cleaned.isNull() & ~is_missing, f"invalid {rule.name}")
                )
            if rule.max_length is not None:
                length = F.length(F.when(is_missing, fill_value).otherwise(raw_value))
                error_exprs.append(
                    F.when(length > rule.max_length, f"{rule.name} too long")
                )
            column_exprs[rule.name] = F.when(is_missing, fill_value).otherwise(cleaned)
            if rule.flag:
                column_exprs[rule.flag] = is_missing
        error_exprs += [
            F.when(column_exprs[name].isNull(), f"missing {name}")
            for name in rules.never_null
        ]
        self._conversions = conversions
        self._checked_columns = [
            *alias_columns(column_exprs),
            F.struct(*source_columns).alias("_raw"),
            F.coalesce(*error_exprs, F.lit(None).cast("string")).alias("_fault"),
        ]
        self._checked = self._check(rules.keep(raw))

    def convertible(self) -> DataFrame:
        """Return the cleaned rows that pass validation, before uniqueness checks and deduplication.

        This is stateless, so it also works on streaming DataFrames.
        """
        return self._checked.filter(F.col("_fault").isNull()).drop("_raw", "_fault")

    def loaded(self) -> DataFrame:
        """Return the cleaned table as a single-scan plan with no intermediate writes."""
        valid_df = self.convertible()
        if self._rules.key:
            return drop_key_conflicts(valid_df, self._rules.key)
        return valid_df.distinct() if self._rules.distinct else valid_df

    def split(self, output_path: str | None = None) -> CleaningResult:
        """Return the cleaned table and its quarantined rows, for a job that writes both.

        By default each output cleans all raw rows separately. Given an unused ``output_path``, a
        single pass writes the table to its ``retained_partition_path`` and stages the quarantine
        candidates.
        """
        if self._rules.key:
            return self._split_by_key(self._rules.key, output_path)
        if not output_path:
            return CleaningResult(
                self.loaded(), _quarantine(self._checked, F.lit(None))
            )
        if self._rules.distinct:
            raise ValueError(
                "rows that must be distinct cannot be written as they are cleaned"
            )
        valid_df, invalid_df = _split_flagged_rows(
            self._checked.withColumn(EXCLUDED_FLAG, F.isnotnull("_fault")), output_path
        )
        return CleaningResult(
            self._limited_to(valid_df).loaded(), _quarantine(invalid_df, F.lit(None))
        )

    def _split_by_key(self, key: str, output_path: str | None) -> CleaningResult:
        """Split a keyed table, rechecking only rows with a validation error or duplicate key hash.

        Those rows are compared on the actual key, so hash collisions cause no false duplicates.
        """
        valid_df, suspect_df = _split_flagged_rows(
            self._flag_doubtful(key), output_path
        )
        candidates = self._limited_to(suspect_df).convertible()
        key_summary = materialize(summarize_keys(candidates, key))

        deduplicated = (
            key_summary.filter("agree").select(key, "row.*").select(*candidates.columns)
        )
        if output_path:
            loaded = append_to_retained(deduplicated, output_path)
        else:
            loaded = self._limited_to(valid_df).convertible().union(deduplicated)
        reject_reason = F.when(~F.col("agree"), DUPLICATE_KEY_REASON).when(
            F.col("row_count") > 1, DUPLICATE_ROW_REASON
        )
        reasons_by_key = key_summary.select(key, reject_reason.alias("_verdict"))
        hot_keys = find_keys_to_salt(suspect_df, F.col(key), reasons_by_key)
        joined = salted_lookup_join(
            suspect_df, reasons_by_key, key, candidates.columns, "left", hot_keys
        )
        joined = joined.withColumn("_fault", F.coalesce("_fault", "_verdict"))
        return CleaningResult(loaded, _quarantine(joined, F.col(key)))

    def _flag_doubtful(self, key: str) -> DataFrame:
        """Flag rows with a validation error or a duplicate key hash.

        Only the hashes are shuffled to find duplicates. If there are few, Spark broadcasts them
        and the rows are not shuffled. Otherwise the rows are shuffled before validation, which
        doubles their width.
        """
        raw_keys = self._raw.select(self._key_of_raw_row.alias(key))
        key_hash = F.xxhash64(key)
        hashes = raw_keys.select(key_hash.alias("_hash"))
        duplicate_hashes = materialize(
            check_primary_key(hashes, ["_hash"]).select("_hash")
        )
        flags = duplicate_hashes.withColumn(EXCLUDED_FLAG, F.lit(True))
        hot_keys = find_keys_to_salt(raw_keys, key_hash, flags)
        retained_df = self._rules.keep(self._raw).withColumn(
            "_hash", F.xxhash64(self._key_of_raw_row)
        )
        flagged_df = salted_lookup_join(
            retained_df, flags, "_hash", self._raw.columns, "left", hot_keys
        )
        is_suspect = F.isnotnull(EXCLUDED_FLAG) | F.isnotnull("_fault")
        return self._check(flagged_df, EXCLUDED_FLAG).withColumn(
            EXCLUDED_FLAG, is_suspect
        )

    def _check(self, df: DataFrame, *passthrough_columns: str) -> DataFrame:
        return with_columns_evaluated_once(df, self._conversions).select(
            *self._checked_columns, *passthrough_columns
        )

    def _limited_to(self, checked_df: DataFrame) -> Self:
        cleaner = copy(self)
        cleaner._checked = checked_df
        return cleaner


def clean_table(raw: DataFrame, rules: TableRules) -> DataFrame:
    """Clean a table using fill values computed from the table itself."""
    return TableCleaner(raw, rules, rules.fill_values(raw)).loaded()


def impute(df: DataFrame, *rules: ColumnRule) -> DataFrame:
    """Clean and impute the columns covered by ``rules``, leaving the others unchanged."""
    return clean_table(df, TableRules(rules))


def rejected_value(rule: ColumnRule) -> Column:
    """Return the raw value if it is present and violates the rule, otherwise null."""
    raw_value = F.col(rule.name)
    is_invalid = rule.clean(raw_value).isNull() if rule.converts else F.lit(False)
    if rule.max_length is not None:
        is_invalid |= F.length(raw_value) > rule.max_length
    return F.when(is_invalid & ~rule.missing(raw_value), raw_value)


def _split_flagged_rows(
    flagged_df: DataFrame, output_path: str | None
) -> tuple[DataFrame, DataFrame]:
    """Split checked rows into retained and excluded; the excluded rows are always materialized."""
    df = flagged_df.withColumn("_raw", F.when(F.col(EXCLUDED_FLAG), F.col("_raw")))
    if output_path:
        df = write_partitioned_by_flag(df, output_path)
    retained_df = df.filter(~F.col(EXCLUDED_FLAG)).drop(EXCLUDED_FLAG)
    excluded_df = df.filter(EXCLUDED_FLAG).drop(EXCLUDED_FLAG)
    return retained_df, excluded_df if output_path else materialize(excluded_df)


def _quarantine(checked_df: DataFrame, key: Column) -> DataFrame:
    is_duplicate = F.col("reason") == DUPLICATE_ROW_REASON
    rejected_df = checked_df.filter(F.isnotnull("_fault")).withColumnRenamed(
        "_fault", "reason"
    )
    # Evaluate these up front, or the aggregate's sort would hold each raw row as both key and value.
    raw_columns = {
        "_own": F.when(~is_duplicate, F.col("_raw")),
        "_copy": F.when(is_duplicate, F.col("_raw")),
    }
    return (
        with_columns_evaluated_once(rejected_df, raw_columns)
        .groupBy("reason", key, "_own")
        .agg(
            F.coalesce("_own", F.min("_copy")).alias("_raw"),
            F.count("*").alias("_copies"),
        )
        .select(
            "_raw.*",
            "reason",
            (F.col("_copies") - is_duplicate.cast("int")).alias("row_count"),
        )
    )


def _fill_value(rule: ColumnRule, fills: FillValues) -> Column | None:
    return (
        F.lit(rule.fill.value)
        if isinstance(rule.fill, Constant)
        else fills.get(rule.name)
    )
