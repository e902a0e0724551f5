"""Column name helpers. Names are treated literally, even with spaces, dots or only digits."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def quote_identifier(name: str) -> str:
    """Quote an identifier so that Spark does not parse ``Goals.Home`` as a struct field."""
    return "`" + name.replace("`", "``") + "`"


def snake_case(heading: str) -> str:
    """Convert a column header such as ``Home Team`` or ``HomeTeam`` to ``home_team``."""
    return re.sub(r"\W+|(?<=[a-z])(?=[A-Z])", "_", heading.strip()).lower()


def column(value: ColumnLike) -> Column:
    """Convert a literal column name to a Column, or return an expression unchanged."""
    return F.col(quote_identifier(value)) if isinstance(value, str) else value


def columns(values: Iterable[ColumnLike]) -> list[ColumnLike]:
    """Quote column names for ``select``, ``groupBy``, etc., leaving expressions unchanged."""
    return [
        quote_identifier(value) if isinstance(value, str) else value for value in values
    ]
