"""Test that tokenization matches the `tokenizers` library and that token files round-trip losslessly."""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from aidloom.llm import queries, tokens
from aidloom.llm.batches import TextBuffer
from aidloom.llm.token_files import (
    decode_ranks,
    encode_ranks,
    read_token_files,
    write_token_files,
)
from aidloom.llm.tokens import DEFAULT_VOCABULARY, Tokenizer
from aidloom.runtime.session import session_settings
from tests.llm.brute_force import by_id, encode_token_ids
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.support.compare import assert_same_rows, table_rows

FRAGMENTS = [*"  \n\t.,'aé語\xa0\u2003\x85\x1c\ufdd0", "\n\n", "'s", "The", "12"]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=25).map("".join),
    max_size=8,
)


@cache
def tokenizer(name):
    return Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_to_lists(texts, name=DEFAULT_VOCABULARY):
    ids, offsets = tokenizer(name).encode(
        TextBuffer.of(pa.array(texts, pa.string())), 7
    )
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
@given(texts=EDGE_CASE_TEXTS)
@settings(max_examples=300)
def test_word_splitting_preserves_token_ids(name, texts):
    assert encode_to_lists(texts, name) == [
        encode_token_ids(text, 7, name) for text in texts
    ]


def test_trailing_spaces_are_tokenized_independently_of_next_text(tmp_path):
    hf_tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE({"a": 0, "Ġ": 1, "ĠĠ": 2}, [("Ġ", "Ġ")])
    )
    hf_tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    hf_tokenizer.save(path := str(tmp_path / "spaces.json"))
    assert encode_to_lists(["a  ", "a"], path) == [[0, 2, 7], [0, 7]]


def test_cache_collisions_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_SLOT_BITS", 3)
    texts = [
        prose(0, 200),
        *(
            f"{char * length}{suffix}"
            for char in "a\x01"
            for length in range(17, 27)
            for suffix in "b\0"
        ),
    ]
    small_cache_tokenizer = Tokenizer()
    buffer = TextBuffer.of(pa.array(texts))
    for _ in range(3):
        assert small_cache_tokenizer.encode(buffer, 7)[0].tolist() == [
            token for text in texts for token in encode_token_ids(text, 7)
        ]


def test_encode_ranks_stores_lengths_in_control_bytes_and_values_in_minimal_bytes():
    control, data = encode_ranks(np.array([255, 256, 65_536, 2**32 - 1], np.uint32))
    assert (
        control.tolist() == [0b11_10_01_00]
        and data.tobytes().hex() == "ff0001000001ffffffff"
    )


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_rank_encoding_round_trips(values):
    assert (
        decode_ranks(*encode_ranks(np.array(values, np.uint32)))[: len(values)].tolist()
        == values
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_token_files_round_trip_in_order_with_frequency_ranks(spark, tmp_path, rows):
    output_dir = tmp_path / "tokens"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(documents(spark, rows), str(output_dir), end_id=0)
    (output_dir / "part-000000-lost.svb").write_bytes(b"what a lost task left behind")
    stored_rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert_same_rows(
        actual, [(doc_id, encode_token_ids(text, 0)) for doc_id, text in rows]
    )
    assert actual == sorted(actual, key=by_id)
    assert [row.start for row in stored_rows] == list(
        accumulate((len(ids) for _, ids in actual), initial=0)
    )[:-1]
    token_counts = Counter(token for _, ids in actual for token in ids)
    assert json.loads((output_dir / "ranks.json").read_text()) == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )


def test_file_count_scales_with_input_size(spark, tmp_path):
    rows = [(doc_id, prose(doc_id, 100)) for doc_id in range(200)]
    documents(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/docs")
    (input_file,) = tmp_path.glob("docs/*.parquet")
    with session_settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": str(input_file.stat().st_size // 12 + 1)},
    ):
        write_token_files(
            spark.read.parquet(str(input_file)), f"{tmp_path}/tokens", end_id=0
        )
    assert len(list(tmp_path.glob("tokens/*.svb"))) == 12
    stored_rows = (
        read_token_files(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == [
        encode_token_ids(text, 0) for _, text in rows
    ]


def test_rejects_existing_output_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), end_id=0)


def test_stored_tokens_query_returns_offsets_lengths_and_checksums(spark, small_corpus):
    expected, offset = [], 0
    for row in sorted(
        table_rows(small_corpus, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(encode_token_ids(row["text"], 0), "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(queries.stored_tokens(spark, small_corpus).collect(), expected)
