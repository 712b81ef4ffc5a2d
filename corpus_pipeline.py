"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the landing directory that
holds the training labels and the benchmark. The first stage drops rows whose text is null or has
no letters; the third drops duplicate rows and rows with a null ID. Columns outside the
`documents` schema are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.llm import queries
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.language import identify_languages
from tickloom.llm.minhash import drop_near_duplicates
from tickloom.llm.packing import pack_documents
from tickloom.llm.toxicity import score_toxicity
from tickloom.workspace import save, scratch_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half of their text in a single known language."""
    identified_df = identify_languages(
        docs, queries.train_language_model(spark, sf_dir)
    )
    return identified_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select(
        DOCUMENT_COLUMNS
    )


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold."""
    scored_df = score_toxicity(docs, queries.train_toxicity_model(spark, sf_dir))
    return scored_df.filter(col("score") < queries.TOXICITY_THRESHOLD).select(
        DOCUMENT_COLUMNS
    )


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the first per group."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark_df = queries.read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), benchmark_df)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into 2048-token sequences."""
    return pack_documents(docs, queries.tokenizer_path())


STAGES = [
    ("language_id", keep_identified),
    ("toxicity", keep_civil),
    ("near_dedup", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result to a new directory under `output_dir`."""
    output_dir = output_dir or scratch_folder(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
