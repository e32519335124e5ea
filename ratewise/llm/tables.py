"""Reading corpus tables and carrying their other columns through an operator."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.store import ensure_checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def pack(df: DataFrame, key: str, text: str) -> DataFrame:
    """Columns `doc` and `text` for an operator's own work, and `row` with all but the text.

    Operators work on these three names only, so no other column of the input can clash.
    """
    others = [df[c] for c in df.columns if c != text]
    return df.select(F.struct(*others).alias("row"), df[key].alias("doc"), df[text].alias("text"))


def unpack(df: DataFrame, like: DataFrame, results: dict[str, Column]) -> DataFrame:
    """The columns of `like` from `row`, then `results`; a result replaces a column of its name."""
    new = {name.lower(): (name, value) for name, value in results.items()}
    kept = []
    for c in like.columns:
        name, value = new.pop(c.lower(), (c, F.col("row").getField(c) if c.lower() not in new else None))
        kept.append(value.alias(name))
    return df.select(*kept, *[value.alias(name) for name, value in new.values()])


def schema_of(df: DataFrame, *columns: str) -> str:
    """DDL of some columns of `df`, for functions over Arrow batches."""
    types = dict(df.dtypes)
    return ", ".join(f"`{c}` {types[c]}" for c in columns)


def write_and_reread(df: DataFrame, name: str) -> DataFrame:
    """`df` as a new Parquet table next to the session's checkpoints, read back from there."""
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
