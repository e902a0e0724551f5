"""Strict RFC 4180 parsing of CSV records stored in a string column.

``from_csv`` silently repairs malformed quoting, making repaired lines indistinguishable from valid
ones. The regexes here never backtrack, so their cost is linear in the line length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column, quote_identifier
from tallyhouse.functions.parsing import is_full_match

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_BARE_TEXT = r'[^",]*+'
_FIELD = rf'(?>"{_QUOTED_TEXT}"|{_BARE_TEXT})'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_FIELD_CONTENT = rf'\G"?+((?<="){_QUOTED_TEXT}|{_BARE_TEXT})"?,'


def parse_lines_permissive(
    df: DataFrame, line_col: str, col_names: Sequence[str]
) -> DataFrame:
    """Parse ``line_col`` into string columns and add ``field_count``, keeping malformed rows.

    ``field_count`` is null for blank lines and malformed quoting. The parsed columns are null
    unless the line has exactly one field per name in ``col_names``. Empty fields are null.
    """
    field_exprs = [
        f"""if(field_count = {len(col_names)} AND get(_fields, {index}) != '',
               replace(get(_fields, {index}), '""', '"'), NULL) AS {quote_identifier(name)}"""
        for index, name in enumerate(col_names)
    ]
    # The explode blocks filter pushdown, which would repeat the split in each predicate.
    split_df = df.withColumn("_fields", F.explode(F.array(_split_fields(line_col))))
    counted_df = split_df.withColumn("field_count", F.array_size("_fields"))
    return counted_df.selectExpr("*", *field_exprs).drop("_fields")


def parse_lines(df: DataFrame, line_col: str, col_names: Sequence[str]) -> DataFrame:
    """Parse ``line_col`` into string columns, dropping malformed rows."""
    parsed_df = parse_lines_permissive(df, line_col, col_names)
    return parsed_df.filter(F.col("field_count") == len(col_names)).drop("field_count")


def _split_fields(line_col: str) -> Column:
    """Split a correctly quoted line into fields, leaving embedded quotes escaped.

    Nearly every line quotes all its fields and has no embedded quotes. These take a fast path
    using a plain split, which is several times faster than regex extraction.
    """
    line, delimiter = column(line_col), '","'
    padded = F.concat(F.lit('",'), line, F.lit(',"'))
    is_simple = ~F.replace(padded, F.lit(delimiter)).contains('"')
    simple_fields = F.split(line.substr(F.lit(2), F.length(line) - 2), delimiter)
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT), 1)
    return F.when(is_simple, simple_fields).when(
        (line != "") & is_full_match(line, _RECORD), fields
    )
