"""Tests for toxicity scoring trained on document-level labels. The toxic terms are synthetic nonsense words."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmart.llm import queries
from reelmart.llm.corpus import is_held_out, read_table
from reelmart.llm.toxicity import drop_toxic, fit_toxicity, train_toxicity
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_rows,
    table,
    with_conflicting_columns,
    write_corpus,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def text(dice, is_toxic, sentences=6):
    parts = [random_text(dice, 8, vocabulary=300) for _ in range(sentences)]
    parts[dice.randrange(sentences)] += (
        f" {dice.choice(['grobnik', 'grobnak', 'zlurp'])} you" * is_toxic
    )
    return ". ".join(parts) + "."


@pytest.fixture
def model(dice):
    is_toxic = np.arange(600) % 5 == 0
    return fit_toxicity(
        pa.array([text(dice, bool(label)) for label in is_toxic]),
        is_toxic,
        np.ones(600),
    )


def test_locates_toxic_sentences_without_sentence_labels(model):
    document = "Héllo 😀 w1. You w2 «ZLURP» w3!\nw4 w5? A grobnikish w6"
    (result,) = model.assess(pa.array([document])).to_pylist()
    flagged_sentences = [
        document[sentence["start"] : sentence["end"]]
        for sentence in result["offending"]
    ]
    assert flagged_sentences == ["You w2 «ZLURP» w3", "A grobnikish w6"]
    non_toxic_prob = np.exp(-model.noisy_or.leak) * np.prod(
        [1 - sentence["score"] for sentence in result["offending"]]
    )
    assert result["score"] == pytest.approx(1 - non_toxic_prob)


def test_score_is_robust_to_document_length(model, dice):
    clean_text = text(dice, False, sentences=20_000)
    scores = (
        model.assess(pa.array([clean_text, f"{clean_text} grobnik you"]))
        .field("score")
        .to_pylist()
    )
    assert scores[0] < 0.05 < 0.9 < scores[1]


def test_toxic_near_duplicates_do_not_inflate_benign_word_scores(dice):
    near_duplicates = [
        f"{random_text(dice, 3)}. The rare harmless words here. You zlurp you."
        for _ in range(300)
    ]
    is_toxic = np.array([i % 5 == 0 or i >= 600 for i in range(900)])
    corpus = pa.array(
        [*(text(dice, bool(label)) for label in is_toxic[:600]), *near_duplicates]
    )
    (result,) = (
        fit_toxicity(corpus, is_toxic, np.ones(900))
        .assess(pa.array(["Rare harmless words."]))
        .to_pylist()
    )
    assert result["score"] < 0.05


def test_only_toxic_documents_are_dropped(spark, model):
    corpus = [*EDGE_CASE_TEXTS, "fine", "fine", "fine", "zlurp you"]
    input_df = with_conflicting_columns(
        make_documents(spark, corpus, [*range(len(EDGE_CASE_TEXTS)), None, 7, 7, 8])
    )
    filtered_df = drop_toxic(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert collect_sorted(filtered_df) == collect_sorted(
        input_df.filter("doc_id is distinct from 8")
    )
    assert drop_toxic(input_df.limit(0), model).collect() == []


def test_trains_accurately_on_bounded_sample_with_edge_case_rows(spark, dice):
    corpus = [
        *(text(dice, doc_id % 9 == 0) for doc_id in range(900)),
        *EDGE_CASE_TEXTS,
        text(dice, False, 5000),
    ]
    labels = [
        *((doc_id, int(doc_id % 9 == 0)) for doc_id in range(len(corpus))),
        (0, 1),
        (1, None),
        (None, 1),
    ]
    input_df = with_conflicting_columns(make_documents(spark, corpus))
    trained_model = train_toxicity(
        input_df,
        table(spark, labels, LABEL_SCHEMA),
        sample_documents=90,
        sample_bytes=50_000,
    )
    scores = (
        trained_model.assess(pa.array([text(dice, i % 2) for i in range(100)]))
        .field("score")
        .to_numpy()
    )
    assert ((scores >= 0.3) == np.arange(100) % 2).all()


@pytest.mark.parametrize("labels", [[], [(3, 0)], [(3, 1)], [(1, 0), (2, 1)]])
def test_returns_scores_with_insufficient_labels(spark, labels):
    input_df = make_documents(spark, EDGE_CASE_TEXTS)
    scored_df = input_df.select(
        train_toxicity(input_df, table(spark, labels, LABEL_SCHEMA)).verdict(
            F.col("text")
        )
    )
    scores = [result.score for (result,) in scored_df.collect()]
    assert scores == pytest.approx(
        [0.5 if len(labels) == 2 else 0] * len(EDGE_CASE_TEXTS), abs=0.01
    )


def test_held_out_accuracy(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    eval_pairs = np.array(
        [
            (row.predicted, labels[row.doc_id])
            for row in rows
            if row.held_out and row.doc_id in labels
        ]
    )
    precision, recall = eval_pairs.all(axis=1).sum() / eval_pairs.sum(axis=0)
    assert precision > 0.9 and recall > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels_df = read_table(spark, sample_dir, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    data_dir = write_corpus(
        tmp_path,
        documents=read_table(spark, sample_dir, "documents"),
        labels=flipped_df,
    )
    assert collect_sorted(queries.toxicity_scores(spark, data_dir)) == collect_sorted(
        queries.toxicity_scores(spark, sample_dir)
    )
