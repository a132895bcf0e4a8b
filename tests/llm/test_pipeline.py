"""The injected texts and the password are synthetic test data."""

import pytest

import corpus_pipeline
from quayside.sources.scratch import materialise
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)
from tests.support import create_df, read_stored_rows, collect_tuples

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def iter_stage_outputs(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, data_dir))
        yield docs


def test_each_stage_removes_only_targeted_content(spark, tiny_dir):
    item = read_stored_rows(tiny_dir, "benchmark")[0]["text"]
    clean = {doc_id: generate_text(doc_id, 400) for doc_id in range(20)} | {
        20: generate_text(20, 50_000),
        None: generate_text(21, 50),
    }
    unknown_lang = {30: None, 31: "", 32: "12 34 ?!", 33: "漢字かな交じり文"}
    duplicates = {40: clean[0].upper(), 41: f"{clean[20]} ka"}
    contaminated = {50: f"{generate_text(50, 200)} {item}"}
    with_secret = {60: f"{generate_text(60, 100)} password=not-a-real-one"}
    texts = clean | unknown_lang | duplicates | contaminated | with_secret
    rows = [
        (doc_id, text, None if doc_id in unknown_lang else "xx", None, None)
        for doc_id, text in texts.items()
    ]
    docs = with_colliding_columns(create_df(spark, COLUMNS, [*rows, rows[1]]))

    *filtered_dfs, packed_df = iter_stage_outputs(spark, docs, tiny_dir)
    redacted = {60: f"{generate_text(60, 100)} [REDACTED]"}
    expected = [
        clean | duplicates | contaminated | with_secret,
        clean | contaminated | with_secret,
        clean | with_secret,
        clean | redacted,
    ]
    for stage_df, expected_texts, num_duplicate_rows in zip(
        filtered_dfs, expected, [1, 0, 0, 0], strict=True
    ):
        actual = collect_tuples(stage_df.select("doc_id", "text"))
        assert (
            stage_df.dtypes == docs.dtypes
            and dict(actual) == expected_texts
            and len(actual) == len(expected_texts) + num_duplicate_rows
        )
    assert_colliding_columns_preserved(filtered_dfs[-1])
    assert {row.doc_id for row in packed_df.select("doc_id").collect()} == expected[
        -1
    ].keys()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_table(spark, tiny_dir, name, stage):
    assert stage(spark, create_df(spark, COLUMNS, []), tiny_dir).collect() == []


def test_pipeline_packs_most_documents_without_duplicates(spark, tiny_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(tiny_dir, "documents")
    }
    packed = [
        texts[row.doc_id]
        for row in corpus_pipeline.run(spark, tiny_dir).filter("start = 0").collect()
    ]
    assert 0.8 * len(texts) < len(packed) == len(set(packed)) < len(set(texts.values()))
