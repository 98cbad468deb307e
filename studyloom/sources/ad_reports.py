"""Parse ad reports into typed records, from CSV files or from one CSV string per row.

By default Spark repairs malformed quoting and reads ``12,400`` as a number. Reports with such lines
must be quarantined instead, so fields are read as strings and cast strictly.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from studyloom.functions.parsing import (
    parse_decimal,
    parse_integer,
    parse_iso_date,
    parse_timestamp_ntz,
)
from studyloom.operators.joins import lookup_join
from studyloom.operators.projection import alias_columns, with_columns_evaluated_once
from studyloom.sources.extracts import FILE_PATH_COLUMN, build_csv_reader
from studyloom.sources.schemas import COUNT, MONEY, RAW_CAMPAIGNS, TEXT
from studyloom.sources.scratch import materialize

# Column headers exported by the ad platform, in ``RAW_CAMPAIGNS`` order.
REPORT_HEADER = (
    "Ad Account Name",
    "Campaign name",
    "Delivery status",
    "Delivery level",
    "Reach",
    "Outbound clicks",
    "Landing page views",
    "Result type",
    "Results",
    "Cost per result",
    "Amount spent (AED)",
    "CPC (cost per link click)",
    "Reporting starts",
)

# Matches a quoted or unquoted field and its trailing comma, anchored to the end of the previous
# match. Possessive quantifiers prevent a stack overflow on long fields.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'


def parse_exports(exports: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Parse exports into one row per data line, deduplicating redelivered files.

    Lines with malformed quoting, the wrong field count, an invalid value or a null in a
    ``required`` column get a rejection ``reason`` and keep their raw text in ``line``.
    """
    line, fields = F.col("line"), F.col("_fields")
    extracted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    raw_fields = {
        name: F.get(fields, index) for index, name in enumerate(RAW_CAMPAIGNS.names)
    }
    typed_values = _cast_fields(
        {name: _unquote(field) for name, field in raw_fields.items()}
    )
    non_string_cols = [
        column.name for column in RAW_CAMPAIGNS if column.dataType != TEXT
    ]
    reason = F.coalesce(
        F.when(F.array_join(fields, ",") != line, "broken quoting"),
        F.when(F.size(fields) != len(RAW_CAMPAIGNS), "wrong field count"),
        *(
            F.when(F.isnull(name) & (raw_fields[name] != ""), f"invalid {name}")
            for name in non_string_cols
        ),
        *(F.when(F.isnull(name), f"missing {name}") for name in required),
    )
    records = with_columns_evaluated_once(
        _extract_record_lines(exports), {"_fields": extracted_fields}
    ).withColumns(typed_values)
    records = with_columns_evaluated_once(records, {"reason": reason})
    return records.withColumn("line", F.when(F.isnotnull("reason"), line)).drop(
        "_fields"
    )


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records from ``parse_exports``, with their source export and line number."""
    lineage_cols = ("export_id", "exported_at", "line_no")
    return parsed_df.filter(F.isnull("reason")).select(
        *lineage_cols, *RAW_CAMPAIGNS.names
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines from ``parse_exports`` that should be quarantined."""
    return parsed_df.filter(F.isnotnull("reason")).select(
        "export_id", "line_no", "line", "reason"
    )


def read_report_files(spark: SparkSession, location: str) -> DataFrame:
    """Read a directory of CSV reports into one row per record, with its source path in ``file``.

    Supports LF and CRLF line endings and an optional byte order mark. Records with the wrong field
    count or an invalid value get a rejection ``reason`` and keep their text in ``record``, as do
    all lines of a file with an invalid header. Malformed quoting makes record boundaries
    ambiguous, so it fails the job with an error that names the file.
    """
    *leading_cols, last_col = RAW_CAMPAIGNS.names
    schema = StructType(
        [
            StructField(name, TEXT)
            for name in (*leading_cols, last_col, "_corrupt_record")
        ]
    )
    reader = build_csv_reader(spark, schema).option(
        "columnNameOfCorruptRecord", "_corrupt_record"
    )
    lines = reader.csv(location, header=False, unescapedQuoteHandling="RAISE_ERROR")

    # Splitting on LF can leave a CR in the last field. It is a timestamp, so stripping is safe.
    fields = {name: F.col(name) for name in leading_cols}
    fields[last_col] = F.when(
        F.col(last_col) != "\r", F.regexp_replace(last_col, r"\r\z", "")
    )
    typed_values = _cast_fields(fields) | {
        last_col: parse_timestamp_ntz(fields[last_col])
    }
    corrupt_record = F.btrim(F.col("_corrupt_record"), F.lit("\r\n"))
    reason = F.coalesce(
        F.when(corrupt_record.isNotNull(), "wrong field count"),
        *(
            F.when(typed_values[name].isNull() & field.isNotNull(), f"invalid {name}")
            for name, field in fields.items()
        ),
    )
    header_fields = F.array(
        F.btrim(F.col(leading_cols[0]), F.lit('\ufeff"')),
        *leading_cols[1:],
        fields[last_col],
    )
    parsed_df = materialize(
        lines.filter(
            ~corrupt_record.eqNullSafe("") | F.isnotnull(leading_cols[1])
        ).select(
            F.col(FILE_PATH_COLUMN).alias("file"),
            F.monotonically_increasing_id().alias("position"),
            (
                corrupt_record.isNull() & (header_fields == F.lit(list(REPORT_HEADER)))
            ).alias("is_header"),
            *alias_columns(typed_values),
            reason.alias("reason"),
            F.when(
                reason.isNotNull(), F.coalesce(corrupt_record, _fields_to_json(fields))
            ).alias("record"),
        )
    )
    header_positions = parsed_df.groupBy("file").agg(
        F.when(F.min_by("is_header", "position"), F.min("position")).alias("header_at")
    )
    has_invalid_header = F.isnull("header_at")
    fallback_record = F.when(
        has_invalid_header, _fields_to_json({name: F.col(name) for name in fields})
    )
    return (
        lookup_join(parsed_df, materialize(header_positions), ["file"])
        .filter(has_invalid_header | (F.col("position") > F.col("header_at")))
        .withColumn(
            "reason",
            F.when(has_invalid_header, "wrong header").otherwise(F.col("reason")),
        )
        .select(
            "file",
            *fields,
            "reason",
            F.coalesce("record", fallback_record).alias("record"),
        )
    )


def _fields_to_json(fields: Mapping[str, Column]) -> Column:
    return F.to_json(F.array(*(field.cast("string") for field in fields.values())))


def _extract_record_lines(exports: DataFrame) -> DataFrame:
    """Return the non-empty lines after each export's header.

    Deduplicating redeliveries at line level also distributes a very large file across all tasks.
    """
    indexed_lines = F.posexplode(F.split("csv_text", r"\r?\n")).alias("index", "line")
    return (
        exports.select("export_id", "exported_at", indexed_lines)
        .filter((F.col("index") > 0) & (F.col("line") != ""))
        .select(
            "export_id", "exported_at", (F.col("index") + 1).alias("line_no"), "line"
        )
        .distinct()
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def _cast_fields(raw_values: Mapping[str, Column]) -> dict[str, Column]:
    return {
        field.name: _cast_field(raw_values[field.name], field.dataType)
        for field in RAW_CAMPAIGNS
    }


def _cast_field(raw_value: Column, target: DataType) -> Column:
    if target == TEXT:
        return raw_value
    if target == COUNT:
        return parse_integer(raw_value, allow_padding=False)
    if target == MONEY:
        return parse_decimal(raw_value, MONEY)
    return parse_iso_date(raw_value).cast(target)
