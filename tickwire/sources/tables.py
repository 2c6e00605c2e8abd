"""Read Parquet tables and streams with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tickwire.schemas import TABLE_SCHEMAS


def require_columns(df: DataFrame, expected: list[str], description: str) -> None:
    missing = [name for name in expected if name not in df.columns]
    if missing:
        raise ValueError(f"{description} lacks the columns {', '.join(missing)}")


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files with the schema of `table`, raising on missing columns instead of reading them as nulls."""
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
    require_columns(
        spark.read.parquet(path), df.columns, f"the {table} table at {path}"
    )
    return df


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`."""
    return read_parquet(spark, f"{data_dir}/{table}.parquet", table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, with the schema of `table`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
