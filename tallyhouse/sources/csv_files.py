"""Read and write RFC 4180 CSV files, preserving field values exactly."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tallyhouse.functions.names import column

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# By default Spark escapes quotes with a backslash and trims whitespace on write.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_headerless_csv(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str] | None = None,
    *,
    misfits_to: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read headerless CSV files as string columns named by position. Empty fields are null.

    ``column_names`` defaults to ``_c0``, ``_c1`` and so on, one per field in the first record.
    A record with a different field count fails the read, unless ``misfits_to`` names a corrupt
    record column for its raw text. Its fields are then truncated or padded to fit the schema.

    Set ``multiline`` if quoted fields may contain line breaks. Spark then cannot split a file
    across tasks, so the input should consist of many files.
    """
    column_names = (
        _csv_reader(spark, multiline).csv(path).columns
        if column_names is None
        else column_names
    )
    # Disable column pruning, which makes the parser skip the field count check.
    reader = _csv_reader(spark, multiline).option("columnPruning", False)
    schema = StructType([StructField(name, StringType()) for name in column_names])
    if misfits_to is None:
        return reader.csv(path, schema, mode="FAILFAST")
    return reader.csv(
        path, schema.add(misfits_to, "string"), columnNameOfCorruptRecord=misfits_to
    )


def read_csv_as_text(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read CSV files as string columns named by the header, which must match across files."""
    column_types = dict.fromkeys(_read_header(spark, path, multiline), StringType())
    return _read_with_header(spark, path, column_types, multiline)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    standard_name: Callable[[str], str] = str,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header, matching columns to the schema by name.

    Spark applies a schema by position, which silently puts values in the wrong column when the
    source reorders its columns. This resolves them from the header and drops any not in the schema.
    The read fails on a missing column, a header mismatch between files, or a value that cannot be
    parsed as its declared type. ``standard_name`` maps a header name to a schema field name.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    header = _read_header(spark, path, multiline)
    source_names = {standard_name(_strip_bom(heading)): heading for heading in header}
    missing = [name for name in target_schema.names if name not in source_names]
    if missing:
        raise ValueError(f"The header of {path} lacks the columns {missing}")

    column_types = dict.fromkeys(header, StringType())
    column_types.update(
        {source_names[field.name]: field.dataType for field in target_schema}
    )
    df = _read_with_header(spark, path, column_types, multiline)
    return df.select(
        [
            column(_strip_bom(source_names[name])).alias(name)
            for name in target_schema.names
        ]
    )


def _csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(**CSV_OPTIONS, multiLine=multiline)


def _read_header(spark: SparkSession, path: str, multiline: bool) -> list[str]:
    return _csv_reader(spark, multiline).csv(path, header=True).columns


def _read_with_header(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, DataType],
    multiline: bool,
) -> DataFrame:
    """Read CSV files with a header, dropping unnamed columns (e.g. from a trailing comma)."""
    unnamed = [
        heading
        for position, heading in enumerate(column_types)
        if heading == f"_c{position}"
    ]
    # In multiline mode Spark validates even unused header names, and only one field can be named ''.
    if multiline and len(unnamed) > 1:
        raise ValueError(
            f"Multi-line files may have one column without a heading, unlike {path}"
        )
    schema = StructType()
    for heading, data_type in column_types.items():
        schema.add("" if heading in unnamed[:1] else heading, data_type)
    reader = _csv_reader(spark, multiline).schema(schema)
    df = reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    return df.toDF(*map(_strip_bom, column_types)).drop(*unnamed)


def _strip_bom(heading: str) -> str:
    """Strip a leading byte-order mark and any enclosing quotes the parser missed because of it."""
    return heading[1:].strip('"') if heading.startswith(BYTE_ORDER_MARK) else heading
