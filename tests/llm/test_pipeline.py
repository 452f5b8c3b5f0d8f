import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from rentlens.llm.corpus import stored
from tests.llm.corpora import make_documents, apply_random_edits, random_text

BENCHMARK_ITEM = "which of these twelve made up words comes last in the sentence"


def write_benchmark(directory) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        directory / "benchmark.parquet",
    )
    return str(directory)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(15)
    texts, footer = [random_text(rng, 80) for _ in range(30)], random_text(rng, 20)
    texts[1] += f"\n{footer}"
    expected_texts = list(texts)
    texts[2] += f"\n{footer}"
    texts += [
        None,
        "12345",
        texts[3],
        apply_random_edits(rng, texts[4], 1),
        f"{random_text(rng, 40)} {BENCHMARK_ITEM.upper()}",
    ]
    rows = [
        (doc_id, text, "xx" if doc_id else None, f"site{doc_id % 2}")
        for doc_id, text in enumerate(texts)
    ]
    docs_df, input_dir = make_documents(
        spark, [*rows, rows[5], (None, "no id")]
    ), write_benchmark(tmp_path)
    docs_df = docs_df.withColumn("n_chars", docs_df.doc_id)
    input_columns = docs_df.columns
    previous_ids = set(range(len(texts)))
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, input_dir), name)
        remaining_ids = {row.doc_id for row in docs_df.select("doc_id").collect()}
        previous_ids, dropped_by_stage[name] = (
            remaining_ids,
            previous_ids - remaining_ids,
        )
        assert docs_df.columns == input_columns
    assert dropped_by_stage == {
        "language_id": {30, 31},
        "line_dedup": {32},
        "near_duplicates": {33},
        "decontamination": {34},
    }
    retained_rows = (
        docs_df.orderBy("doc_id").select("text", "n_chars", "lang").collect()
    )
    assert retained_rows == [(text, len(text), "xx") for text in expected_texts]
    sampled_rows = corpus_pipeline.mix_to_targets(spark, docs_df, input_dir).collect()
    assert 5 < len(sampled_rows) < 25 and all(
        row.copies > 0 and row.text == expected_texts[row.doc_id]
        for row in sampled_rows
    )


def test_handles_empty_corpus(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, write_benchmark(tmp_path)).isEmpty()
