"""File sources and sinks: CSV with declared or inferred schemas, JSON-lines documents, Parquet copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Quotes inside quoted texts are doubled, as other CSV readers expect.
CSV_MARKS = {"escape": '"'}

_CSV_WRITE_OPTIONS = {
    **CSV_MARKS,
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                   encoding: str = "UTF-8") -> DataFrame:
    """Read CSV under a declared schema; a value that does not fit its type becomes NULL."""
    return (
        spark.read.option("header", str(header).lower())
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )


def csv_scan_inferred(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read CSV with names from the header and types inferred from the data (one extra pass)."""
    return spark.read.csv(path, header=True, inferSchema=True, encoding=encoding)


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header, replacing the folder; one part file only when asked.

    Writing in parallel is the default: a single file funnels every row through one task.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_CSV_WRITE_OPTIONS).csv(path)


def all_text_schema(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def document_load(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store rows as JSON-lines documents (one document per row), replacing or appending."""
    df.write.mode(mode).json(path)


def document_scan(spark: SparkSession, path: str, fields) -> DataFrame:
    """Read loosely typed documents with every field as text, so a field mixing numbers and
    strings never fails the scan; typing happens afterwards with guarded casts."""
    return spark.read.schema(all_text_schema(fields)).json(path)
