"""CSV schema inference based on a full scan of the data.

Spark's built-in inference reads ``12:45`` as a timestamp on the current date and ``1d`` as a
number. Here a type is inferred only if every value in the column matches its standard format.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.functions.names import column, columns
from tallyhouse.functions.parsing import (
    NUMBER_PATTERN,
    HOUR_MINUTE_PATTERN,
    ISO_DATE_PATTERN,
    INTEGER_PATTERN,
    is_full_match,
)
from tallyhouse.sources.csv_files import read_csv, read_csv_as_text, read_headerless_csv

# Candidate types in order of preference, each with the regex its values must match.
_TYPE_PATTERNS = {
    LongType(): INTEGER_PATTERN,
    DoubleType(): NUMBER_PATTERN,
    DateType(): ISO_DATE_PATTERN,
    TimestampNTZType(): f"{ISO_DATE_PATTERN} {HOUR_MINUTE_PATTERN}:[0-9]{{2}}",
}
_TYPE_BITS = {
    data_type: 1 << position for position, data_type in enumerate(_TYPE_PATTERNS)
}


def infer_schema(df: DataFrame) -> StructType:
    """Infer the type of each string column in one pass. All-null columns remain strings."""
    cells = df.select(
        F.posexplode(F.array(columns(df.columns))).alias("position", "cell")
    )
    masks_df = (
        cells.filter(F.col("cell").isNotNull())
        .groupBy("position")
        .agg(F.bit_and(_compatible_types_mask(F.col("cell"))))
    )
    type_masks = dict(masks_df.collect())
    return StructType(
        [
            StructField(name, _preferred_type(type_masks.get(position, 0)))
            for position, name in enumerate(df.columns)
        ]
    )


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    header: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with the given schema, or infer one at the cost of an extra pass.

    Without a ``header``, an explicit schema applies by position and inferred columns are named by
    position. Inference yields no columns for empty headerless files.
    """
    if not header:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        raw_df = read_headerless_csv(
            spark, path, schema and schema.names, multiline=multiline
        )
    elif schema is None:
        raw_df = read_csv_as_text(spark, path, multiline=multiline)
    else:
        return read_csv(spark, path, schema, multiline=multiline)
    target_schema = schema or infer_schema(raw_df)
    return raw_df.select(
        [column(field.name).cast(field.dataType) for field in target_schema]
    )


def _compatible_types_mask(value: Column) -> Column:
    """Return a bitmask of the types that can represent ``value``."""
    masks = {
        **_TYPE_BITS,
        LongType(): _TYPE_BITS[LongType()] | _TYPE_BITS[DoubleType()],
    }
    candidates = [
        F.when(
            is_full_match(value, pattern) & value.try_cast(data_type).isNotNull(),
            masks[data_type],
        )
        for data_type, pattern in _TYPE_PATTERNS.items()
    ]
    # Every match starts with a sign, decimal point or digit, so most text can skip the regexes.
    return F.when(F.ascii(value) > ord("9"), 0).otherwise(
        F.coalesce(*candidates, F.lit(0))
    )


def _preferred_type(mask: int) -> DataType:
    return next(
        (data_type for data_type, bit in _TYPE_BITS.items() if mask & bit), StringType()
    )
