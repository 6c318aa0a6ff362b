import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from firmlink.llm.queries import read_corpus_table
from firmlink.scratch import get_checkpoint_folder, create_small_df, store
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, generate_text, read_table_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_only_targeted_content(spark, larger_sample_dir):
    benchmark_text = read_table_rows(larger_sample_dir, "benchmark", "text")[0][0]
    # The insults and the email address are synthetic test data.
    texts = {
        1: generate_text(1, 40_000),
        2: f"{generate_text(2, 100)} idiot moron scum loser stupid trash",
        3: f"{generate_text(1, 40_000)} more",
        4: f"{generate_text(4, 50)} {benchmark_text} {generate_text(5, 50)}",
        5: f"{generate_text(6, 50)} sam.42@example.com",
        6: None,
        7: "",
        None: generate_text(7, 50),
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts.items(), (5, texts[5])]
    ]
    documents_df = create_small_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )
    input_dtypes = documents_df.dtypes
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = store(stage(spark, documents_df, larger_sample_dir))
        ids_by_stage[name] = sorted(row.doc_id or 0 for row in documents_df.collect())
    assert ids_by_stage == {
        "toxicity": [0, 1, 3, 4, 5, 5, 6, 7],
        "near_duplicates": [0, 1, 4, 5, 6],
        "decontamination": [0, 1, 5, 6],
        "personal_data": [0, 1, 5, 6],
        "tokenization": [0, 1, 5, 6],
    }
    output_by_id = {row.doc_id: row for row in documents_df.collect()}
    assert output_by_id[1].text == texts[1] and output_by_id[6].n_tokens == 0
    assert "sam.42@" not in output_by_id[5].text and output_by_id[5].n_chars == len(
        texts[5]
    )
    assert all(
        row[name] == "mine"
        for row in output_by_id.values()
        for name in CONFLICTING_COLUMN_NAMES
        if name != "token_ids"
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, sample_dir, name, stage):
    assert (
        stage(spark, create_small_df(spark, [], DOCUMENT_SCHEMA), sample_dir).collect()
        == []
    )


def test_hide_personal_data_adds_no_columns(spark, sample_dir):
    documents_df = create_small_df(spark, [("text",)], "text string")
    assert corpus_pipeline.hide_personal_data(
        spark, documents_df, sample_dir
    ).columns == ["text"]


def test_pipeline_removes_duplicates_benchmark_text_and_original_emails(
    spark, sample_dir
):
    input_rows = read_corpus_table(spark, sample_dir, "documents").collect()
    checkpoint_dir = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    output_rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert [
        folder.name.partition("-")[0]
        for folder in set(checkpoint_dir.iterdir()) - existing_checkpoints
    ] == ["tokenization"]
    assert (
        len(input_rows) / 2
        < len({row.text for row in output_rows})
        == len(output_rows)
        < len(input_rows)
    )
    forbidden_texts = [
        text for (text,) in read_table_rows(sample_dir, "benchmark", "text")
    ]
    forbidden_texts += [
        email for row in input_rows for email in re.findall(r"\S+@\S+", row.text)
    ]
    assert not any(text in row.text for row in output_rows for text in forbidden_texts)
    assert all(4 * row.n_tokens == len(row.token_ids) > 0 for row in output_rows)
