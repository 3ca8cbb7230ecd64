"""Reading and writing tables held as Parquet under a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tatami.session import checkpoint_dir


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a Parquet file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def read_wide_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a folder of sheet exports with their header names kept as stored.

    CSV exports are read with every cell as text (no type inference), quoted
    multi-line cells allowed, and the header checked against the file so that
    reordered columns raise instead of being swapped silently.
    """
    if fmt == "csv":
        return (spark.read.option("header", True).option("multiLine", True)
                .option("escape", '"').option("enforceSchema", False)
                .option("inferSchema", False).csv(path))
    if fmt == "json":
        return spark.read.option("primitivesAsString", True).json(path)
    return spark.read.parquet(path)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast and order ``df`` to a declared schema.

    Declared columns missing from the input raise an error naming them when
    they are required, and are added as nulls when optional. Extra columns
    are dropped. Casts are ANSI casts, so a value that does not fit fails.
    """
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have and not f.nullable]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        source = F.col(f.name) if f.name in have else F.lit(None)
        cols.append(source.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet; one task per partition writes in parallel."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored_rows(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as Parquet to the shared checkpoint folder and read again.

    Unlike a checkpoint it is compressed, gives only the columns asked for and
    has a known size, so joins with few rows don't shuffle the other side.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str, batch_id: int | str, partition_by: list[str] | None = None) -> None:
    """Append a batch of rows to a Parquet table, which shows it in the column ``batch_id``.

    Each batch has a folder of its own, so appending one again after a stop
    stores it once.
    """
    write_table(df, f"{path}/batch_id={batch_id}", partition_by=partition_by)
