from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from stocktake.sources.small import create_local_df
from tests.compare import values
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    token_ids,
    unpack_token_ids,
)

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _write_documents(spark, data_dir, rows):
    rows = [
        (doc_id, text, None, doc_id and f"s{doc_id % 3}", text and len(text) or 0)
        for doc_id, text in rows
    ]
    create_local_df(spark, rows, DOCUMENTS_DDL).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return str(data_dir)


def test_each_stage_receives_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = Random(1)
    clean_texts = {doc_id: random_text(rng, 100) for doc_id in range(1, 31)}
    unique_line = random_text(rng, 70)
    dirty_texts = {
        31: "too short",
        32: "again and again " * 40,
        33: clean_texts[1],
        34: f"{clean_texts[2].upper().replace('SS', 'ß')}!\n{unique_line}",
        # Inserting a line break changes the lines but not the shingles.
        35: clean_texts[3].replace(" ", "\n", 60).replace("\n", " ", 59),
    }
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run_stage(session, docs, data_dir):
            assert [
                f"{column} {dtype}" for column, dtype in docs.dtypes
            ] == DOCUMENTS_DDL.split(", ")
            stage_inputs[name] = docs.collect()
            return stage(session, docs, data_dir)

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    data_dir = _write_documents(
        spark,
        tmp_path,
        [*clean_texts.items(), *dirty_texts.items(), *make_edge_case_rows()],
    )
    chunks = corpus_pipeline.run(spark, data_dir).collect()

    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in stage_inputs.items()
    }
    assert set(id_counts["quality_rules"] - id_counts["line_dedup"]) == {
        31,
        32,
        -1,
        -2,
        -3,
        -7,
        2**62,
    }
    assert set(id_counts["line_dedup"] - id_counts["near_dedup"]) == {33, -5}
    assert [
        (row.text, row.n_chars)
        for row in stage_inputs["near_dedup"]
        if row.doc_id == 34
    ] == [(unique_line, len(unique_line))]
    assert set(id_counts["near_dedup"] - id_counts["source_mixing"]) == {35}
    assert (
        set(id_counts["packing"]) <= set(id_counts["source_mixing"])
        and max(id_counts["packing"].values()) == 2
    )

    packed_tokens = {}
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        packed_tokens.setdefault((chunk.doc_id, chunk["copy"]), []).extend(
            unpack_token_ids(chunk.ids)
        )
    expected_tokens = {
        row.doc_id: token_ids("word_bpe_49k.json", row.text, 1)
        for row in stage_inputs["source_mixing"]
    }
    assert packed_tokens == {
        (doc_id, copy): expected_tokens[doc_id]
        for doc_id, n in id_counts["packing"].items()
        for copy in range(n)
    }


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.apply_quality_rules, [None, -6, -5, -5, -4]),
        (corpus_pipeline.remove_repeated_lines, [None, -7, -6, -4, -3, -2, -1, 2**62]),
    ],
)
def test_filter_stage_handles_edge_cases_and_column_collisions_in_isolation(
    spark, stage, kept
):
    docs = make_documents_df(spark, make_edge_case_rows())
    result = stage(spark, docs, "")
    assert result.columns == docs.columns
    assert values(result, "doc_id") == kept


def test_mixing_and_packing_handle_edge_cases_and_column_collisions_in_isolation(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert set(values(mixed, "doc_id")) == {None, -7, -6, -5, -4, 2**62}
    first_chunks = corpus_pipeline.pack_sequences(spark, docs, "").filter("start = 0")
    assert Counter(values(first_chunks, "doc_id")) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, _write_documents(spark, tmp_path, [])).collect()
        == []
    )
