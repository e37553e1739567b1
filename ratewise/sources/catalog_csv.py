"""Tolerant parsing of CSV text lines (catalog update files).

The lines of each file are rows of a table (file, line number, text), so the
parse runs as column expressions over any number of files in parallel: a
comma splits fields only when it is outside double quotes, a quoted field
loses its quotes and un-doubles inner quotes, a line with too many fields is
rejected and reported, and a short line is padded with nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.text import null_tokens_to_null, strip_ws

CATALOG_UPDATE_HEADER = ["appId", "title", "developer", "score", "ratings", "installs", "genre", "price"]

# One field with the comma after it: runs of text outside quotes and quoted stretches.  A quote that
# is never closed is plain text.  The repeats are possessive, so a long line takes neither stack nor
# a second look.
_FIELD = r'((?:[^",]++|"[^"]*+"|")*+),'


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_csv_lines(lines: DataFrame, header_line: int = 1) -> DataFrame:
    """Data lines with their fields: (file_name, line_no, line, fields, n_fields).

    Header and blank lines are left out.
    """
    data = lines.where((F.col("line_no") != header_line) & (strip_ws("line") != ""))
    fields = F.regexp_extract_all(F.concat("line", F.lit(",")), F.lit(_FIELD), 1)
    return data.select("file_name", "line_no", "line",
                       F.transform(fields, _unquote).alias("fields")
                       ).withColumn("n_fields", F.size("fields"))


def parse_csv_lines(lines: DataFrame, columns: list[str] | None = None,
                    header_line: int = 1) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected lines) of the CSV text lines.

    Accepted rows carry file_name, line_no and one string column per header
    name, null tokens as null; rejected lines are those with more fields than
    the header.
    """
    columns = columns or CATALOG_UPDATE_HEADER
    split = split_csv_lines(lines, header_line)
    width = len(columns)
    accepted = split.where(F.col("n_fields") <= width).select(
        "file_name", "line_no",
        *[null_tokens_to_null(F.get(F.col("fields"), i)).alias(name)
          for i, name in enumerate(columns)])
    rejected = split.where(F.col("n_fields") > width).select(
        "file_name", "line_no", "n_fields", "line")
    return accepted, rejected
