"""Tests for the pipeline from raw documents to packed sequences. A nonsense word stands in for toxic content."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelmart.scratch import materialize
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    with_conflicting_columns,
    write_corpus,
)

BOILERPLATE_LINE = "This made-up notice is on many of the pages."
TOXIC = set(range(0, 200, 5))
COPY = 200
NEAR_COPY = 201
LEAK = 202


@pytest.fixture
def corpus(spark, dice, tmp_path):
    benchmark_text = random_text(dice, 30)
    long_text = random_text(dice, 5000)
    texts = [
        f"{random_text(dice, 60)}{' zlurp' * (doc_id in TOXIC)}.\n{BOILERPLATE_LINE}"
        for doc_id in range(199)
    ]
    texts += [
        long_text,
        long_text.upper(),
        f"{long_text} more",
        f"{random_text(dice, 100)} {benchmark_text}",
    ]
    docs_df = make_documents(spark, texts)
    labels_df = table(
        spark,
        [(doc_id, int(doc_id in TOXIC)) for doc_id in range(150)],
        "doc_id long, toxic int",
    )
    benchmark_df = table(spark, [(1, benchmark_text)], "item_id long, text string")
    return docs_df, write_corpus(
        tmp_path, documents=docs_df, labels=labels_df, benchmark=benchmark_df
    )


def test_each_stage_removes_only_expected_content(spark, corpus):
    docs_df, corpus_dir = corpus
    expected_texts = dict(collect_sorted(docs_df, "doc_id", "text"))
    removed_ids = {
        "toxicity": TOXIC,
        "line_dedup": set(),
        "near_dedup": {COPY, NEAR_COPY},
        "decontamination": {LEAK},
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        expected_texts = {
            doc_id: text
            for doc_id, text in expected_texts.items()
            if doc_id not in removed_ids[name]
        }
        if name == "line_dedup":
            expected_texts = {
                doc_id: text if doc_id == 198 else text.split("\n")[0]
                for doc_id, text in expected_texts.items()
            }
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert collect_sorted(docs_df, "doc_id", "text", "n_chars") == [
            (i, text, len(text)) for i, text in expected_texts.items()
        ]
    assert {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, corpus_dir).collect()
    } == set(expected_texts)


def test_drops_near_duplicates_without_broadcasting_fingerprints(
    spark, corpus, fingerprint_joins
):
    deduplicated_df = corpus_pipeline.near_dedup(spark, *corpus)
    assert {row.doc_id for row in deduplicated_df.collect()} == set(range(LEAK + 1)) - {
        COPY,
        NEAR_COPY,
    }
    assert fingerprint_joins == {("SortMergeJoin", "bucket"), ("SortMergeJoin", "id")}


def test_interrupted_job_resumes_and_assembles_sequences(
    spark, corpus, tokenizer_path, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    corpus_dir = corpus[1]
    output_dir = str(tmp_path / "results")
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.publish_stages(spark, corpus_dir, output_dir, end_id=7)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    results = corpus_pipeline.publish_stages(spark, corpus_dir, output_dir, end_id=7)

    texts = dict(collect_sorted(results["decontamination"], "doc_id", "text"))
    assert set(texts) == set(range(200)) - TOXIC
    sequences = {row.bin_id: row.ids for row in results["sequences"].collect()}
    tokens_by_doc = {i: [] for i in texts}
    for chunk in results["packing"].orderBy("token_start").collect():
        tokens_by_doc[chunk.doc_id] += sequences[chunk.bin_id][
            chunk.bin_offset : chunk.bin_offset + chunk.n_tokens
        ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert tokens_by_doc == {
        i: [*tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for i, text in texts.items()
    }
    with pytest.raises(ValueError, match="another job"):
        corpus_pipeline.publish_stages(spark, corpus_dir, output_dir, end_id=8)


@pytest.mark.parametrize("count", [0, 99])
def test_every_stage_handles_edge_case_rows(spark, dice, corpus, count):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, random_text(dice, 50_000)])
    ]
    input_df = with_conflicting_columns(
        table(
            spark,
            [*rows, rows[3], (None, "no id", "en", "s", 5)][:count],
            DOCUMENTS_SCHEMA,
        )
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        result_df = stage(spark, input_df, corpus[1])
        assert result_df.dtypes == input_df.dtypes
        expected_df = (
            input_df.filter("doc_id is null or doc_id not in (1, 2)").distinct()
            if name == "near_dedup"
            else input_df
        )
        assert collect_sorted(result_df) == collect_sorted(expected_df)
    assert set(
        collect_sorted(packing_stage(spark, input_df, corpus[1]), "doc_id")
    ) == set(collect_sorted(input_df, "doc_id"))
