"""Tests that each corpus pipeline stage filters out the expected documents, using synthetic data."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import documents, generate_text
from tests.support import data_dir, collect_sorted_tuples
from webevents.llm.steps import checkpoint_table
from webevents.llm.tables import CORPUS_TABLES


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = {
        doc_id: "\n".join(generate_text(rng, 30) for _ in range(3))
        for doc_id in (*range(20), None)
    }
    benchmark_text = generate_text(rng, 25)
    pq.write_table(
        pa.table({"item_id": [1, 2], "text": [benchmark_text, None]}),
        tmp_path / "benchmark.parquet",
    )
    dropped_by_stage = {
        "language_id": {30: None, 31: "", 32: "1 2 3"},
        "line_dedup": {40: clean_texts[0], 41: clean_texts[1] + "!"},
        "jaccard_join": {50: clean_texts[2].replace("\n", " ")},
        "decontamination": {60: f"{generate_text(rng, 30)} {benchmark_text}"},
        "bpe": {},
    }
    texts = clean_texts | {70: f"{clean_texts[3]}\n{generate_text(rng, 100_000)}"}
    texts |= {
        doc_id: text
        for stage_texts in dropped_by_stage.values()
        for doc_id, text in stage_texts.items()
    }
    rows = [
        (doc_id, text, "en" if doc_id else None, None, None)
        for doc_id, text in texts.items()
    ]
    docs_df = documents(spark, rows + rows[:1], CORPUS_TABLES["documents"])
    columns = docs_df.columns
    remaining_ids = set(texts)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df, remaining_ids = checkpoint_table(
            stage(spark, docs_df, str(tmp_path))
        ), remaining_ids - set(dropped_by_stage[name])
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == remaining_ids
        if name == "line_dedup":
            assert (
                docs_df.filter("doc_id = 70").first().n_chars
                == len(texts[70]) - len(clean_texts[3]) - 1
            )
    assert collect_sorted_tuples(docs_df, "lossless") == [(True,)] * len(remaining_ids)


def test_handles_empty_tables(spark, tmp_path):
    for name in ("documents", "benchmark"):
        pq.write_table(
            pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
