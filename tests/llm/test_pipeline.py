import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENTS_DDL,
    create_documents_df,
    generate_labelled_corpus,
    build_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_packing import expected_pieces, validate_and_group_sequences
from tests.support import assert_same_rows, collect_as_dicts, write_parquet

# Expected number of edge-case rows retained by each stage.
EDGE_CASE_RETAINED_COUNTS = {
    "quality_rules": 10,
    "exact_dedup": 9,
    "near_dedup": 11,
    "pii": 14,
}


def write_corpus(data_dir, rows, labels):
    document_rows = [(doc_id, text, len(text or "")) for doc_id, text in rows]
    write_parquet(
        f"{data_dir}/documents.parquet",
        document_rows,
        f"{DOCUMENTS_DDL}, n_chars bigint",
    )
    write_parquet(f"{data_dir}/labels.parquet", labels, "doc_id bigint, quality int")
    return str(data_dir)


def test_applies_all_stages_and_skips_completed_stages_on_rerun(
    spark, tmp_path, monkeypatch, load_tokenizer
):
    corpus = generate_labelled_corpus(300)
    original = generate_prose("original", 140)
    rows = [
        *(row[:2] for row in corpus),
        (1_000, corpus[1][1]),
        (1_001, original),
        (1_002, original + " more"),
    ]
    # The email address is synthetic.
    rows += [
        (1_003, f"{generate_prose(9)} jo@a.example"),
        (1_004, None),
        (1_005, "too short"),
    ]
    data_dir = write_corpus(
        tmp_path, rows, [(doc_id, label) for doc_id, _, label in corpus]
    )
    packed_rows = collect_as_dicts(
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    )

    expected = {doc_id: text for doc_id, text, label in corpus if label and doc_id != 1}
    expected |= {
        1_000: corpus[1][1],
        1_001: original,
        1_003: f"{generate_prose(9)} <EMAIL>",
    }
    assert_same_rows(
        spark.read.parquet(f"{data_dir}/out/pii"),
        [(*row, len(row[1])) for row in expected.items()],
    )
    pieces = expected_pieces(
        expected.items(), load_tokenizer("byte_bpe_50k.json")[1], 1024
    )
    assert_same_rows([list(row.values())[:5] for row in packed_rows], pieces)
    validate_and_group_sequences(packed_rows, 1024)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/out"), packed_rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_conflicting_columns(
    spark, tmp_path, load_tokenizer, name, stage
):
    docs = with_conflicting_columns(create_documents_df(spark, build_edge_case_rows()))
    result = stage(spark, docs, write_corpus(tmp_path, [], [(4, 1), (None, None)]))
    if name in EDGE_CASE_RETAINED_COUNTS:
        assert (result.dtypes, len(collect_as_dicts(result))) == (
            docs.dtypes,
            EDGE_CASE_RETAINED_COUNTS[name],
        )
    else:
        assert result.filter("piece = 0").count() == len(build_edge_case_rows())


def test_empty_input(spark, tmp_path, load_tokenizer):
    assert (
        collect_as_dicts(corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])))
        == []
    )
