"""Readers for the landed tables and reference files.

Every reader takes the folder that holds the tables; nothing here names a
particular data set. Raw on-time tables are read with a declared all-text
schema, so no type is ever inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources import schemas as S

# Tables this library reads, and the declared schema of each.
TABLE_SCHEMAS = {
    "flight_records": S.FEDERAL_RAW,
    "flight_records_alt": S.LEGACY_RAW,
    "carrier_ref": S.CARRIER_REF,
    "airport_ref": S.AIRPORT_REF,
    "airline_dim": S.AIRLINES,
    "airport_dim": S.AIRPORTS,
    "load_audit": S.ETL_LOG,
    "risk_inquiries": S.RISK_INQUIRIES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name, with its declared schema when there is one."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


CSV_NULL = "\\N"


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by ``write_csv`` with its declared schema."""
    return (spark.read.option("header", True).option("nullValue", CSV_NULL)
            .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).schema(schema).csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files, one header line per file.

    Empty strings are written quoted and nulls as the marker ``\\N``, so
    ``read_csv_export`` gives back exactly the rows written.
    """
    (df.write.mode("overwrite").option("header", True)
     .option("emptyValue", '""').option("nullValue", CSV_NULL)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
