"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import checkpoint_dir


def read_documents(spark: SparkSession, tables_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def pinned(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the shared checkpoint folder.

    For small tables that several later steps read; a lost executor costs a
    read of those files, not the work behind them.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def short_batches(spark: SparkSession, rows: int = 500) -> None:
    """Let Python tasks of this session take at most ``rows`` rows at a time.

    Rows here are whole texts. Both the JVM and Python hold several copies of a
    batch outside the heap and keep that memory for later tasks.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not use yet, whatever the case of its letters."""
    taken = {x.lower() for x in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def text_key(text: Column) -> Column:
    """16 bytes that stand for a text; a null text is the empty one."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def strings(values: Iterable[str | None]) -> pd.Series:
    """Strings for Arrow, as one plain column whatever string type pandas would pick."""
    return pd.Series(list(values), dtype=object)


def fold(doc_id: Column, folds: int) -> Column:
    """Remainder that assigns a document to a fold; null where the id is null."""
    return F.crc32(doc_id.cast("string")) % folds


def sample_rows(df: DataFrame, available: int, wanted: int, seed: int) -> DataFrame:
    """About ``wanted`` of ``available`` rows, whatever they hold; the same ones for the same input files."""
    return df if available <= wanted else df.sample(fraction=wanted / available, seed=seed)
