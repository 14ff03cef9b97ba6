"""Reading delimited text files, with the options of the loading job.

Defaults reproduce what the job effectively does: pipe delimiter, header line, UTF-8,
inferred types, ``null`` as the NULL token, permissive parsing of ragged rows. Two
defaults differ on purpose: timestamps use a 24-hour ``HH`` clock (the job's ``hh``
pattern reads 12:30 as 00:30 and 13:30 as NULL; pass it explicitly to reproduce that),
and a file whose header disagrees with the given schema fails instead of being read
by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

PIPE = "|"


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    sep: str = PIPE,
    header: bool = True,
    encoding: str = "UTF-8",
    quote: str = '"',
    schema: StructType | str | None = None,
    null_value: str = "null",
    empty_as_null: bool = False,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
    mode: str = "PERMISSIVE",
    enforce_header: bool = True,
    infer_types: bool = True,
) -> DataFrame:
    """Read delimited text into a DataFrame.

    ``schema=None`` infers types with one distributed pass over the input; giving a
    schema or turning ``infer_types`` off (all columns are text) skips that pass. ``empty_as_null`` also turns quoted empty strings into NULL.
    ``quote=""`` turns quoting off entirely.
    """
    reader = (
        spark.read.option("sep", sep)
        .option("header", header)
        .option("encoding", encoding)
        .option("quote", quote if quote else "\u0000")
        .option("nullValue", null_value)
        .option("timestampFormat", timestamp_format)
        .option("mode", mode)
        .option("enforceSchema", not enforce_header)
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", infer_types)
    df = reader.csv(path)
    if empty_as_null:
        df = df.select(*[
            F.nullif(F.col(f"`{f.name}`"), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType)
            else F.col(f"`{f.name}`") for f in df.schema.fields
        ])
    return df


def header_line(spark: SparkSession, path: str | list[str], **read_options) -> list[str]:
    """The header names as they stand in the first file, blank and repeated ones included."""
    options = {**read_options, "header": False, "null_value": "", "enforce_header": False}
    first = read_delimited(spark, path, **{**options, "infer_types": False}).first()
    return [name or "" for name in first or ()]


def schema_report(df: DataFrame) -> DataFrame:
    """position, name, data_type, nullable of a DataFrame's schema, as a DataFrame."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, data_type string, nullable boolean")


def load_profile(df: DataFrame) -> DataFrame:
    """n_rows, n_columns of an input, counted before any key column is added."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).alias("n_columns")
    )


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; ordered (and so repeatable) when ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
