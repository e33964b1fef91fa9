"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on what the stage before
it kept. All but the last keep the columns of ``docs``, whatever their names. A
document without text goes at the first stage; taken alone, the later stages
treat a null text as an empty one. No documents give no rows. ``run`` writes every stage's rows to the shared scratch folder and
reads them back, so a lost executor or a failed stage repeats no earlier one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import free_name, pinned, read_documents, short_batches
from tarmac.llm.decontamination import leaked_items, prepare_tests
from tarmac.llm.language import UNKNOWN, identify_language, train_language_model
from tarmac.llm.near_duplicates import one_of_each_class
from tarmac.llm.packing import default_tokenizer, pack_documents
from tarmac.llm.personal_data import find_candidates, masked, train_span_classifier
from tarmac.session import scratch_dir

#: A document whose best language is less likely than this is in none of them.
LEAST_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a letter and those that fit none of the corpus's languages."""
    short_batches(spark)
    found = identify_language(F.col("text"), train_language_model(docs.select("text", "lang")))
    name = free_name(docs, "found")
    return (docs.withColumn(name, found)
            .where((F.col(f"{name}.lang") != UNKNOWN) & (F.col(f"{name}.score") >= LEAST_LANGUAGE_SCORE)).drop(name))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    short_batches(spark)
    return one_of_each_class(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    short_batches(spark)
    for tests in prepare_tests(docs, read_documents(spark, tables_dir, "benchmark")):
        name = free_name(docs, "leaks")
        docs = docs.withColumn(name, leaked_items(F.col("text"), tests)).where(F.size(name) == 0).drop(name)
    return docs


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind; every document stays."""
    short_batches(spark)
    weights = train_span_classifier(pinned(docs.select(find_candidates("text").alias("spans"))))
    columns = docs.columns
    return docs.withColumn("text", masked(F.col("text"), weights)).withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs all documents into sequences."""
    short_batches(spark)
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    folder = scratch_dir(spark, "corpus")
    rows = read_documents(spark, tables_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, rows, tables_dir).write.parquet(f"{folder}/{i}")
        rows = spark.read.parquet(f"{folder}/{i}")
    return rows
