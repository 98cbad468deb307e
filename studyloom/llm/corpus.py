"""Corpus table reader and the document and tokenization helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.operators.ordering import top_rows
from studyloom.session import configure_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Only ASCII whitespace delimits words: space, tab, LF, vertical tab, form feed and CR.
WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` from a source folder."""
    return configure_session(spark).read.parquet(f"{source}/{name}.parquet")


def deduplicate_by_id(docs_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``columns``, keeping one row per ``doc_id``.

    Operators that compare documents reference them by id, so rows with a null id are dropped. Among
    rows sharing an id, the one whose text sorts first (nulls last) is kept. If ids are already
    unique, only the id column is shuffled, for the uniqueness check.
    """
    output_columns = list(dict.fromkeys(["doc_id", "text", *columns]))
    df = docs_df.select(*output_columns).filter(F.isnotnull("doc_id"))
    df = df.withColumn("doc_id", F.col("doc_id").cast("long"))
    if df.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return df
    sort_order = [F.asc_nulls_last(name) for name in output_columns[1:]]
    return top_rows(df, sort_order, 1, by=["doc_id"]).select(*output_columns)


def count_words(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{NON_WHITESPACE}+")), F.lit(0)).cast(
        "long"
    )


def truncate_words(text: Column, count: Column) -> Column:
    """Truncate ``text`` to its first ``count`` words, preserving the original whitespace."""
    tokens = F.split(text, f"(?<={NON_WHITESPACE})(?={WHITESPACE})")
    return F.array_join(F.slice(tokens, 1, count.cast("int")), "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace runs to single spaces and trim. Null becomes an empty string."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), f"{WHITESPACE}+", " "))
