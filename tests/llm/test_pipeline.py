"""Test the corpus pipeline on the sample tables, with synthetic cases injected for each stage."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import collect_column
from tests.llm.corpus import mutate_text


@pytest.fixture
def land_corpus(sample_dir, tmp_path):
    def write_corpus(documents):
        pq.write_table(documents, tmp_path / "documents.parquet")
        for name in ("labels.parquet", "benchmark.parquet"):
            (tmp_path / name).symlink_to(Path(sample_dir, name))
        return str(tmp_path)

    return write_corpus


def test_stages_drop_expected_documents_and_remainder_is_packed(
    spark, sample_dir, land_corpus
):
    rng = Random(18)
    sample = pq.read_table(f"{sample_dir}/documents.parquet")
    benchmark_text = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][2].as_py()

    def generate_clean_text():
        return " ".join(rng.choices(benchmark_text.split(), k=300))

    original = generate_clean_text()
    cases_by_stage = {
        "language_id": [None, "", "1234 !!!", "λόγος και έργον"],
        "toxicity": ["You stupid idiot, the thing is that you are a pathetic moron."],
        "near_dedup": [original.upper(), mutate_text(rng, original, 3)],
        "decontamination": [
            f"{generate_clean_text()} {benchmark_text} {generate_clean_text()}"
        ],
    }
    texts = [
        original,
        generate_clean_text(),
        *(text for cases in cases_by_stage.values() for text in cases),
    ]
    id_by_text = {text: 10**6 + i for i, text in enumerate(texts)}
    rows = pa.Table.from_pylist(
        [{"doc_id": id_by_text[t], "text": t} for t in texts], sample.schema
    )
    data_dir = land_corpus(pa.concat_tables([sample, rows, rows[1:2]]))
    packed = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")

    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for stage, cases in cases_by_stage.items():
        output_df = spark.read.parquet(f"{data_dir}/out/{stage}")
        removed_ids = set(collect_column(input_df, "doc_id")) - set(
            collect_column(output_df, "doc_id")
        )
        assert output_df.schema == input_df.schema
        assert removed_ids & set(id_by_text.values()) == {
            id_by_text[text] for text in cases
        }
        assert len(removed_ids) < 0.15 * len(sample)
        input_df = output_df
    assert collect_column(packed.filter("piece = 0"), "doc_id") == sorted(
        set(collect_column(input_df, "doc_id"))
    )


def test_empty_input_returns_no_sequences(spark, sample_dir, land_corpus):
    data_dir = land_corpus(
        pq.read_schema(f"{sample_dir}/documents.parquet").empty_table()
    )
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
