"""Helpers for building small test corpora. All texts, pages and vectors are synthetic."""

from collections.abc import Hashable, Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = """
    block bucket component_id digest domain evidence host ids item_id kept key lang_pred leader
    length n_links node offset path payload piece position range root rule score shard size spans
    stack toxic vector verdict""".split()


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build documents with sequential IDs from 0 and extra columns that expose name collisions."""
    return make_documents_with_ids(spark, list(enumerate(texts)))


def make_documents_with_ids(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return add_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("unrelated")))


def generate_words(
    rng: Random, n_words: int, syllables: str = "ka lo mi nu pe ra so ti"
) -> list:
    """Generate random words of one to five syllables. Short words repeat frequently."""
    choices = syllables.split()
    return ["".join(rng.choices(choices, k=rng.randint(1, 5))) for _ in range(n_words)]


def generate_text(rng: Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words))


def mutate_text(rng: Random, text: str, n_changes: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict[Hashable, tuple]:
    return {row[key]: row for row in df.collect()}
