"""Tests for tokenization and round-tripping token IDs through ORC files."""

import json
import os
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from reelmart.llm import queries, token_files
from reelmart.llm.token_files import read_token_files, write_token_files
from reelmart.llm.tokens import Encoder
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_rows,
    with_conflicting_columns,
)


def compute_reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize(
    ("name", "is_wordwise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(dice, name, is_wordwise):
    path = Path(os.environ["TOKENIZER_DIR"]) / name
    encoder = Encoder(path.read_text(encoding="utf-8"), remembered_words=300)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0 ́\x00'.!1aZΣİß😀中",
        "'s",
        "the",
        "<|endoftext|>",
        "é",
    ]
    assert encoder.is_wordwise == is_wordwise
    for _ in range(4):
        texts = [
            "".join(dice.choices(fragments, k=dice.randrange(25))) for _ in range(500)
        ]
        assert encoder.encode(
            pa.array(["skipped", *texts])[1:]
        ).to_pylist() == compute_reference_token_ids(path, texts)


@pytest.mark.parametrize(
    "change", [None, "keep case", "keep marks", "add a word", "lose a word end"]
)
def test_stem_sharing_is_enabled_only_for_compatible_tokenizers(
    dice, tokenizer_path, tmp_path, change
):
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    if change == "keep case":
        config["normalizer"] = {"type": "NFC"}
    elif change == "keep marks":
        config["pre_tokenizer"] = {"type": "WhitespaceSplit"}
    elif change == "add a word":
        config["added_tokens"].append(
            {**config["added_tokens"][0], "id": 49408, "content": "The"}
        )
    elif change == "lose a word end":
        model = config["model"]
        model["merges"], model["vocab"]["unused"] = [], model["vocab"].pop("z</w>")
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(config))

    encoder = Encoder(path.read_text(), remembered_words=300)
    assert encoder.shares_stems == (change in (None, "lose a word end"))
    fragments = [*"    .,;:!?aAzZéÉßÿÞ×İ\u0301-", "The", "ing", "'S", "<|ENDOFTEXT|>"]
    for texts in (
        [],
        [""],
        ["..."],
        ["word"],
        ["".join(dice.choices(fragments, k=30)) for _ in range(2000)],
    ):
        assert encoder.encode(
            pa.array(texts, pa.string())
        ).to_pylist() == compute_reference_token_ids(path, texts)


def test_sample_documents_match_reference_tokens(
    foreign_spark, sample_dir, tokenizer_path
):
    rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    expected, offset = [], 0
    for row, token_ids in zip(
        rows, compute_reference_token_ids(tokenizer_path, [row["text"] for row in rows])
    ):
        expected.append(
            (
                row["doc_id"],
                offset,
                len(token_ids) + 1,
                zlib.crc32(struct.pack(f"<{len(token_ids) + 1}I", *token_ids, 1)),
            )
        )
        offset += len(token_ids) + 1
    assert collect_sorted(queries.stored_tokens(foreign_spark, sample_dir)) == expected


@pytest.mark.usefixtures("small_blocks")
def test_edge_case_rows_round_trip_in_doc_id_order(
    foreign_spark, dice, tokenizer_path, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", random_text(dice, 100_000)]
    doc_ids = [None, -5, 0, 1, 2, 3, 8, 8, 2**62]
    input_df = with_conflicting_columns(
        make_documents(foreign_spark, texts[::-1], doc_ids[::-1])
    )
    write_token_files(input_df, str(tmp_path), tokenizer_path, end_id=7)
    rows = read_token_files(foreign_spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == doc_ids
    assert [row.ids for row in rows] == [
        [*token_ids, 7]
        for token_ids in compute_reference_token_ids(tokenizer_path, texts)
    ]
    assert [row.start for row in rows] == [
        sum(row.n_tokens for row in rows[:i]) for i in range(len(rows))
    ]

    write_token_files(input_df.limit(0), str(tmp_path), tokenizer_path, end_id=7)
    assert read_token_files(foreign_spark, str(tmp_path)).collect() == []


def test_orc_files_have_stripes_indexes_and_bloom_filters(
    spark, dice, tokenizer_path, tmp_path, monkeypatch
):
    monkeypatch.setitem(token_files.ORC_OPTIONS, "orc.stripe.row.count", 2000)
    input_df = make_documents(
        spark, [random_text(dice, 5) for _ in range(7000)], range(0, 14_000, 2)
    )
    (path,) = Path(
        write_token_files(input_df, str(tmp_path), tokenizer_path, end_id=1), "tokens"
    ).glob("*.orc")
    assert orc.ORCFile(path).nstripes > 1 and orc.ORCFile(path).row_index_stride == 1000

    jvm_apache = spark._jvm.org.apache
    options = jvm_apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = jvm_apache.orc.OrcFile.createReader(
        jvm_apache.hadoop.fs.Path(str(path)), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    doc_id_col_idx, token_col_idx = 1, 5
    assert {
        (doc_id_col_idx, "ROW_INDEX"),
        (doc_id_col_idx, "BLOOM_FILTER_UTF8"),
    } <= streams
    assert footer.getColumns(token_col_idx).getKind().name() == "DIRECT_V2"

    small_split_spark = spark.newSession()
    small_split_spark.conf.set(
        "spark.sql.files.maxPartitionBytes", path.stat().st_size // 4
    )
    all_tokens_df = read_token_files(small_split_spark, str(tmp_path))
    assert all_tokens_df.selectExpr("spark_partition_id()").distinct().count() > 1
    filtered_df = read_token_files(spark, str(tmp_path), [4, 5, 13_998, 10**9])
    assert collect_sorted(filtered_df) == collect_sorted(
        all_tokens_df.filter("doc_id in (4, 13998)")
    )
    assert read_token_files(spark, str(tmp_path), []).collect() == []
