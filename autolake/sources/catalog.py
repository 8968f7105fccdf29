"""Table and view declarations in the session catalog.

Most tables are declared over folders in the lake, so declaring one moves no data; managed ones are
written to the warehouse. Every declaration drops and recreates, which makes a second run of a job leave the catalog as the first run did.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from autolake.sources.files import CSV_MARKS


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def _literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def external_text_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                        skip_header: bool = False, delimiter: str = ",") -> DataFrame:
    """Declare a comma-delimited text table over ``location``; columns bind by position."""
    spark.sql(f"DROP TABLE IF EXISTS {_ident(name)}")
    spark.sql(
        f"CREATE TABLE {_ident(name)} ({_ddl(schema)}) USING csv "
        f"OPTIONS (header {_literal(str(skip_header).lower())}, delimiter {_literal(delimiter)}, "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false', multiLine 'true', "
        + ", ".join(f"{_ident(k)} {_literal(v)}" for k, v in CSV_MARKS.items()) + ") "
        f"LOCATION {_literal(location)}"
    )
    return spark.table(name)


def external_store_table(spark: SparkSession, name: str, fmt: str, options: dict[str, str],
                         schema: T.StructType | None = None) -> DataFrame:
    """Expose a table of another store or format (``parquet``, ``jdbc``, ...) to SQL without copying."""
    spark.sql(f"DROP TABLE IF EXISTS {_ident(name)}")
    cols = f"({_ddl(schema)}) " if schema is not None else ""
    opts = ", ".join(f"{_ident(k)} {_literal(str(v))}" for k, v in options.items())
    spark.sql(f"CREATE TABLE {_ident(name)} {cols}USING {fmt} OPTIONS ({opts})")
    return spark.table(name)


def table_replace(spark: SparkSession, name: str, schema: T.StructType, fmt: str = "parquet") -> None:
    """Drop, recreate and leave empty a managed table."""
    spark.sql(f"DROP TABLE IF EXISTS {_ident(name)}")
    spark.sql(f"CREATE TABLE {_ident(name)} ({_ddl(schema)}) USING {fmt}")


def managed_table_load(df: DataFrame, name: str) -> DataFrame:
    """Replace a managed Parquet table with the rows of ``df`` (written in parallel, no staging).

    Each load is a managed table of its own in the warehouse, and ``name`` shows the one that was completed last. So
    loads may run side by side, a failed one changes nothing, and what reads an earlier one goes on reading it.
    """
    spark = df.sparkSession
    version = f"{name}_{uuid.uuid4().hex}"
    df.write.format("parquet").saveAsTable(version)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {_ident(name)}")
    return view_replace(spark, name, f"SELECT * FROM {_ident(version)}")


def view_replace(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a view defined by SQL over declared tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {_ident(name)} AS {query}")
    return spark.table(name)


def parquet_table(spark: SparkSession, name: str, location: str, schema: T.StructType | None = None) -> DataFrame:
    """Declare a Parquet table over a lake folder."""
    return external_store_table(spark, name, "parquet", {"path": location}, schema)
