"""Turn raw access-log lines into typed request rows.

Parsing is a single projection: each field is an independent expression from
:mod:`logsift.functions.fields`, so Catalyst prunes the ones a report does not
read (a host report evaluates one regular expression, a row count none).
Parsing never drops a row; unreadable fields become '' (host, path) or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import fields

REQUEST_COLUMNS = ["host", "timestamp", "path", "status", "content_size"]


def _line(df: DataFrame, column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def request_columns(line: Column) -> list[Column]:
    """The five typed request columns of a line column, in table order."""
    return [
        fields.host_of(line).alias("host"),
        fields.timestamp_of(line).alias("timestamp"),
        fields.path_of(line).alias("path"),
        fields.status_of(line).alias("status"),
        fields.content_size_of(line).alias("content_size"),
    ]


def non_blank(df: DataFrame, column: str = "line") -> DataFrame:
    """Rows whose line holds at least one non-whitespace character."""
    return df.where(~fields.is_blank(F.col(column)))


def computed_once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a column that is computed once a row, however often it is used.

    The optimizer copies a plain column's expression to each place that uses it, filters included,
    so patterns would be searched many times; it doesn't do so with a generated column.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def parse_access_log(df: DataFrame, column: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One typed request row per input row, blank and malformed lines included.

    ``keep`` names input columns copied in front of the request columns
    (for example ``log_file`` and ``line_no``).
    """
    line = _line(df, column)
    return df.select(*[F.col(c) for c in (keep or [])], *request_columns(line))


def parse_lines(df: DataFrame, column: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Skip blank lines, then parse every other line (the report jobs' input)."""
    return parse_access_log(non_blank(df, column), column, keep)


def extract_field(df: DataFrame, field: str, column: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Project one parsed field next to the ``keep`` columns."""
    return parse_access_log(df, column, keep).select(*(keep or []), field)


def bad_fields() -> Column:
    """Comma-joined names of the unreadable fields among host, timestamp, path
    and status, in that order; '' for a well-formed line. A missing size alone
    is not malformed."""
    return F.concat_ws(
        ",",
        F.when(F.col("host") == "", F.lit("host")),
        F.when(F.col("timestamp").isNull(), F.lit("timestamp")),
        F.when(F.col("path") == "", F.lit("path")),
        F.when(F.col("status").isNull(), F.lit("status")),
    )


def annotated_lines(df: DataFrame, column: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Parsed non-blank lines with ``bad_fields`` and, for malformed lines only,
    the raw ``line`` (NULL otherwise), ready to be stored and quarantined."""
    keep = keep or []
    parsed = non_blank(df, column).select(
        *[F.col(c) for c in keep], F.col(column).alias("_raw"), *request_columns(_line(df, column))
    )
    flags = bad_fields()
    return parsed.select(
        *keep,
        *REQUEST_COLUMNS,
        flags.alias("bad_fields"),
        F.when(flags != "", F.col("_raw")).alias("line"),
    )


def malformed_lines(df: DataFrame, column: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Non-blank lines whose host, timestamp, path or status is unreadable,
    with the raw line and the names of the unreadable fields."""
    keep = keep or []
    return (
        annotated_lines(df, column, keep)
        .where(F.col("bad_fields") != "")
        .select(*keep, "line", "bad_fields")
    )


def parse_failure_counts(df: DataFrame, column: str = "line") -> DataFrame:
    """Per field, how many non-blank lines leave it unread, next to the line count.

    One aggregate over the parsed lines (a single scan), unpivoted to five rows.
    """
    parsed = parse_lines(df, column)
    counts = parsed.agg(
        F.count(F.when(F.col("host") == "", 1)).alias("host"),
        F.count(F.when(F.col("timestamp").isNull(), 1)).alias("timestamp"),
        F.count(F.when(F.col("path") == "", 1)).alias("path"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("status"),
        F.count(F.when(F.col("content_size").isNull(), 1)).alias("content_size"),
        F.count(F.lit(1)).alias("lines"),
    )
    return counts.unpivot(
        ids=["lines"],
        values=["host", "timestamp", "path", "status", "content_size"],
        variableColumnName="field",
        valueColumnName="unread",
    ).select("field", "unread", "lines")


def line_count(df: DataFrame, column: str = "line") -> DataFrame:
    """Number of non-blank lines as a one-row ``lines`` table."""
    return non_blank(df, column).agg(F.count(F.lit(1)).alias("lines"))


def parsed_count(df: DataFrame, column: str = "line") -> DataFrame:
    """Number of parsed request rows as a one-row ``parsed`` table."""
    return parse_lines(df, column).agg(F.count(F.lit(1)).alias("parsed"))
