"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import to_records, table, to_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, frame
from tests.llm.test_jaccard_join import brute_force_groups
from threadwarden.execution import staged
from threadwarden.llm.token_store import TokenStore

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NO_LETTERS, COPY, NEAR_COPY, LEAK, LONG = range(10**6, 10**6 + 5)


@pytest.fixture(scope="module")
def outputs(spark, sample_dir):
    """Return the input and each stage's output for generated documents plus injected test cases."""
    rng = random.Random(0)
    rows = [tuple(row.values()) for row in table(sample_dir, "documents")]
    original = next(
        text for _, text, *_ in rows if len(set(text.split())) > 300
    ).split()
    benchmark_words = max(
        (row["text"].split() for row in table(sample_dir, "benchmark")), key=len
    )
    injected_docs = {
        NO_LETTERS: ["12", "+", "34"],
        COPY: original,
        NEAR_COPY: apply_random_edits(rng, original, 3),
        LEAK: benchmark_words[20:] + rng.sample(original, 300) + benchmark_words[:20],
        LONG: rng.choices(original, k=50_000),
    }
    rows += [
        (doc_id, " ".join(words), None, None, None)
        for doc_id, words in injected_docs.items()
    ]
    rows += [
        (-i, text, "en", None, 0) for i, text in enumerate(EDGE_CASE_TEXTS, start=1)
    ]
    rows += [rows[0], (None, "of the and to", "en", "src0", 13)]

    docs = frame(spark, rows, DOCUMENTS_SCHEMA)
    rows_by_stage = {"input": to_records(docs)}
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, sample_dir))
        rows_by_stage[name] = to_records(docs)
    return rows_by_stage


def ids(rows):
    return {row["doc_id"] for row in rows}


def test_stages_output_strict_subset_of_input_rows(outputs):
    stages = [
        {tuple(row.items()) for row in rows} for rows in list(outputs.values())[:-1]
    ]
    assert all(after < before for before, after in zip(stages, stages[1:]))


def test_drops_texts_without_detected_language(outputs):
    dropped_ids = ids(outputs["input"]) - ids(outputs["language_id"])
    assert (
        {NO_LETTERS, -1, -2, -3} <= dropped_ids
        and len(dropped_ids) < 15
        and LONG not in dropped_ids
    )


def test_keeps_one_document_per_near_duplicate_group(outputs):
    texts = {row["doc_id"]: row["text"] for row in outputs["language_id"]}
    texts.pop(None, None)
    representative_ids = {component for _, _, component, _ in brute_force_groups(texts)}
    assert sorted(row["doc_id"] for row in outputs["near_duplicates"]) == sorted(
        representative_ids
    )
    assert {COPY, NEAR_COPY} <= texts.keys() - representative_ids


def test_drops_contaminated_documents(outputs):
    dropped_ids = ids(outputs["near_duplicates"]) - ids(outputs["decontamination"])
    assert LEAK in dropped_ids and len(dropped_ids) < 0.05 * len(
        outputs["near_duplicates"]
    )


def test_tokenization_preserves_mix_order(outputs):
    sample_counts = Counter(row["doc_id"] for row in outputs["mixing"])
    assert 1 < max(sample_counts.values()) <= 3
    encoded = sorted(outputs["token_ids"], key=lambda row: row["start"])
    assert [row["doc_id"] for row in encoded] == [
        row["doc_id"] for row in outputs["mixing"]
    ]
    assert all(
        a["start"] + a["n_tokens"] == b["start"] for a, b in zip(encoded, encoded[1:])
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    frame(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert to_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_cli_writes_token_files_to_output_path(spark, tmp_path, monkeypatch):
    frame(spark, {1: "a", 2: None}).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.main([f"--data={tmp_path}", f"--output={tmp_path}/tokens"])
    stored_df = TokenStore(spark, f"{tmp_path}/tokens").read()
    assert sorted(to_tuples(stored_df.select("doc_id", "n_tokens"))) == [(1, 2), (2, 1)]
