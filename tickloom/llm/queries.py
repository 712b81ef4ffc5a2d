"""Queries that run the corpus operators with production settings on a directory of ingested tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tickloom.llm.decontamination import find_contamination
from tickloom.llm.embedding_dedup import SearchConfig, embedding_duplicates
from tickloom.llm.html_text import extract_main_text
from tickloom.llm.language import LanguageModel, fit_languages, identify_languages
from tickloom.llm.lm_scoring import cross_entropy_difference
from tickloom.llm.minhash import MinHash, near_duplicates
from tickloom.llm.packing import pack_documents
from tickloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tickloom.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rule_table

TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `embeddings`, `labels` or `benchmark` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """Return the production tokenizer's path in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def held_out() -> Column:
    """Flag the 25% of documents that are held out from model training."""
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model on the documents that are not held out."""
    return fit_languages(read_table(spark, data_dir, "documents").filter(~held_out()))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its highest-scoring clause."""
    docs = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return docs.select(
        "doc_id", held_out(), "score", predicted, "n_clauses", "worst_clause"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    scheme = MinHash(shingle_words=3, threshold=0.85)
    return near_duplicates(read_table(spark, data_dir, "documents"), scheme)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL, with the matching rule."""
    pages = filter_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return pages.select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination."""
    docs = read_table(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that have the same label and a cosine similarity of at least 0.93."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return embedding_duplicates(embeddings, SearchConfig(threshold=0.93)).vectors


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a token id checksum."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and of each of its spans."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, train_language_model(spark, data_dir))
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "spans")


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, with those labelled high quality as the target."""
    high_quality = read_table(spark, data_dir, "labels").filter(col("quality") == 1)
    return cross_entropy_difference(
        read_table(spark, data_dir, "documents"), high_quality
    )
