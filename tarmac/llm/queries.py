"""Corpus jobs over stored tables: each takes (spark, tables_dir) and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import fold, read_documents
from tarmac.llm.common_lines import without_common_lines
from tarmac.llm.decontamination import contaminated_documents
from tarmac.llm.html import extract_main_text
from tarmac.llm.language import identify_language, train_language_model
from tarmac.llm.near_duplicates import near_duplicates
from tarmac.llm.packing import default_tokenizer, pack_documents
from tarmac.llm.personal_data import personal_data
from tarmac.llm.quality import quality_verdicts
from tarmac.llm.repeated_passages import repeated_bytes
from tarmac.llm.sharding import document_sizes, shuffle_into_shards
from tarmac.llm.toxicity import labelled_texts, toxicity_score, train_toxicity

def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as pieces of training sequences of at most 4096 tokens."""
    docs = read_documents(spark, tables_dir)
    return pack_documents(docs, default_tokenizer())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; one fold in three is never learned from."""
    docs = read_documents(spark, tables_dir)
    third = fold(F.col("doc_id"), 3)
    model = train_language_model(docs.where(third != 1).select("text", "lang"))
    return (docs.select("doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"), identify_language(F.col("text"), model).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; one fold in four is never learned from."""
    docs = read_documents(spark, tables_dir)
    quarter = fold(F.col("doc_id"), 4)
    labels = read_documents(spark, tables_dir, "labels").where(quarter != 2).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = train_toxicity(labelled_texts(docs, labels))
    return (docs.select("doc_id", F.coalesce(quarter == 2, F.lit(False)).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_documents(spark, tables_dir, "pages")
    return pages.select("page_id", "url", extract_main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates of every document, with its number of links."""
    return near_duplicates(read_documents(spark, tables_dir)).drop("text_key", "class_key")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited."""
    return contaminated_documents(read_documents(spark, tables_dir), read_documents(spark, tables_dir, "benchmark"))


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shuffled shards whose row counts differ by one at most."""
    rows = shuffle_into_shards(document_sizes(read_documents(spark, tables_dir)), 40)
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"), "row_number")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return quality_verdicts(read_documents(spark, tables_dir))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when passages of 400 bytes or more that repeat are removed."""
    return repeated_bytes(read_documents(spark, tables_dir))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data(read_documents(spark, tables_dir))


def common_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps when lines found in ten documents or more are removed."""
    return (without_common_lines(read_documents(spark, tables_dir))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
