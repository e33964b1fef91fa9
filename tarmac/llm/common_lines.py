"""Removal of lines that many documents share, such as menus, notices and licences.

How many documents hold a line is kept in runs: tables of line hashes, bucketed
and sorted by hash, so that a batch meets them by merging. Each new batch leaves
out the lines that a run already knows to be common, and adds its own run.
When a level has ``fanout`` runs, they are merged into one of the next level, so a
line is rewritten once for each level, however many batches arrive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.dimensions import bounded_broadcast
from tarmac.session import scratch_dir

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """16 bytes that stand for a line without outer white space and A-Z in lower case; null if nothing is left."""
    line = F.trim(line, F.lit(SPACE))
    folded = F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))
    return F.when(line != "", F.unhex(F.md5(folded)))


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def distinct_lines(text: Column) -> Column:
    """Keys of the lines of a text, each once."""
    return F.array_distinct(F.array_compact(F.transform(text_lines(text), line_key)))


class LineRuns:
    """In how many documents each line occurs, over all batches added so far.

    A line is common from ``least`` documents on. Its number is exact below
    that; a common line is no longer counted.
    """

    def __init__(self, spark: SparkSession, least: int = 10, fanout: int = 4, buckets: int | None = None):
        self.spark, self.least, self.fanout = spark, least, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = scratch_dir(spark, "line-runs")
        self.levels: list[list[str]] = [[]]

    def _write(self, lines: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (lines.select("line", "docs").repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line")
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)

    def _merged(self, names: list[str]) -> DataFrame:
        """One row for each line of the runs; every run is sorted already, so they are merged pair by pair."""
        merged, both = self.spark.table(names[0]), F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))
        for name in names[1:]:
            run = self.spark.table(name).select("line", F.col("docs").alias("more"))
            merged = merged.join(run, "line", "full").select("line", both.alias("docs"))
        return merged

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def add(self, lines: DataFrame) -> None:
        """Add a batch: a row (``line``) for each distinct line of each of its documents."""
        batch = lines.groupBy("line").agg(F.count(F.lit(1)).alias("docs"))
        for name in (x for level in self.levels for x in level):
            batch = batch.join(self.spark.table(name).where(F.col("docs") >= self.least).select("line").hint("merge"), "line", "left_anti")
        self._write(batch, 0)
        level = 0
        while len(self.levels[level]) == self.fanout:
            runs, self.levels[level] = self.levels[level], []
            self._write(self._merged(runs), level + 1)
            self._forget(runs)
            level += 1

    def close(self) -> DataFrame:
        """The common lines (``line``), written as a table of their own; the runs leave the catalog."""
        names = [x for level in self.levels for x in level]
        path = f"{self.folder}/common"
        if names:
            self._merged(names).where(F.col("docs") >= self.least).select("line").write.parquet(path)
            self._forget(names)
        else:
            self.spark.createDataFrame([], "line binary").write.parquet(path)
        self.levels = [[]]
        return self.spark.read.schema("line binary").parquet(path)


def common_lines(docs: DataFrame, least: int = 10, batches: int = 8) -> DataFrame:
    """Keys (``line``) of the lines found in at least ``least`` rows of ``docs`` (doc_id, text), taken in by batches."""
    runs = LineRuns(docs.sparkSession, least)
    staged = f"{runs.folder}/batches"
    (docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch"), F.explode(distinct_lines(F.col("text"))).alias("line"))
     .write.partitionBy("batch").parquet(staged))
    lines = docs.sparkSession.read.schema("line binary, batch int").parquet(staged)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    return runs.close()


def without_common_lines(docs: DataFrame, least: int = 10, batches: int = 8) -> DataFrame:
    """doc_id, text without its common lines, n_lines (before) and n_dropped, for each row of ``docs`` (doc_id, text).

    Lines are compared without outer white space and with A-Z in lower case;
    lines of white space alone stay. A common line goes wherever it stands. Every row
    counts as a document, so rows repeated ``least`` times lose all their lines.
    A null or empty text is one empty line. Other columns are ignored.
    """
    common = common_lines(docs, least, batches)
    # Texts that happen to share a number get each other's common lines, which changes nothing.
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_number", F.xxhash64("text"))
    gone = (rows.select("text_number", F.explode(distinct_lines(F.col("text"))).alias("line")).join(bounded_broadcast(common), "line")
            .groupBy("text_number").agg(F.collect_set("line").alias("gone")))
    lines = text_lines(F.col("text"))
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("gone", line_key(x)), F.lit(False)))
    return (rows.join(gone, "text_number", "left").withColumn("kept", F.when(F.col("gone").isNotNull(), kept))
            .select("doc_id", F.coalesce(F.array_join("kept", "\n"), "text").alias("text"), F.size(lines).cast("long").alias("n_lines"),
                    F.when(F.col("kept").isNull(), 0).otherwise(F.size(lines) - F.size("kept")).cast("long").alias("n_dropped")))
