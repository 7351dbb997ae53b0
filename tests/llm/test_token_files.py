"""Test token IDs against the tokenizer library, and check Simple-8b word layout and round trips."""

import os
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from corate.llm import queries, simple8b, tokens
from corate.llm.token_files import read_token_files, write_token_files
from corate.llm.tokens import Vocabulary
from tests.helpers import assert_same_rows, new_session
from tests.llm.corpus import (
    checksum,
    to_token_ids,
    edge_case_texts,
    generate_text,
    read_columns,
    make_texts_df,
    tokenizer,
)

FRAGMENTS = [*"a'’ \n\té  1!.日\x1c\x7f😀", "the", "'s", "ll", "  ", "<|endoftext|>"]
EDGE_CASE_TEXTS = (
    st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
)
RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=5)
DETERMINISTIC_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


def encode_to_lists(vocabulary, batch):
    ids, offsets = vocabulary.encode(pa.array(["skipped", *batch], pa.string())[1:])
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@DETERMINISTIC_SETTINGS
@given(st.lists(EDGE_CASE_TEXTS, min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(batch):
    assert encode_to_lists(queries.load_byte_bpe(0), batch) == [
        to_token_ids(text, 0) for text in batch
    ]


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 2000)
    for seed in (1, 2, 1):
        assert encode_to_lists(
            queries.load_byte_bpe(0), [generate_text(seed, 500)]
        ) == [to_token_ids(generate_text(seed, 500), 0)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    filename = "word_bpe_49k.json"
    text = "Two  WORDS, don't\nsplit"
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], filename), 7)
    expected = tokenizer(filename).encode(text, add_special_tokens=False).ids
    assert encode_to_lists(vocabulary, [text, None]) == [[*expected, 7], [7]]


@DETERMINISTIC_SETTINGS
@given(RUNS, st.integers(0, 2**32))
def test_simple8b_round_trips_arbitrary_values_and_ranges(runs, seed):
    rng = np.random.default_rng(seed)
    parts = [
        rng.integers(0, 2**bits, length, np.uint64) for bits, length in [(0, 0), *runs]
    ]
    values = np.concatenate(parts)
    encoded = simple8b.encode(values)
    start, stop = sorted(rng.integers(0, len(values) + 1, 2))
    assert simple8b.decode(encoded, 0, len(values)).tolist() == values.tolist()
    assert simple8b.decode(encoded, start, stop).tolist() == values[start:stop].tolist()


def test_simple8b_words_match_documented_layout():
    values = [0] * 240 + [9, 10, 11, 12, 13, 14, 50_000] + [8] * 8
    encoded = simple8b.encode(np.array(values + [1000] * 600, np.uint32))
    assert encoded.words[:2].tolist() == [0, 0x5_88888888_F_EDCBA9]
    assert encoded.escapes[: encoded.escape_offsets[1]].tolist() == [50_000]
    slots = simple8b.VALUES_PER_WORD[encoded.words >> 60]
    assert (
        np.add.reduceat(slots, encoded.word_offsets[:-1]).tolist()
        == [simple8b.BLOCK_SIZE] * 2
    )


def test_token_files_round_trip_edge_cases_in_doc_id_order(spark, tmp_path):
    session = new_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    rows = edge_case_texts() + [(100 + n, generate_text(n, 3000)) for n in range(40)]
    write_token_files(
        make_texts_df(session, rows), str(tmp_path), queries.load_byte_bpe(0)
    )
    assert len(list(tmp_path.glob("segments/*.parquet"))) > 1

    stream = read_token_files(session, str(tmp_path)).orderBy("start").collect()
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stream]
    assert_same_rows(actual, [(doc_id, to_token_ids(text, 0)) for doc_id, text in rows])
    assert [row.doc_id for row in stream] == [
        None,
        None,
        *sorted(n for n, _ in rows if n),
    ]
    assert [row.start for row in stream] == [
        0,
        *accumulate(len(ids) for _, ids in actual[:-1]),
    ]


def test_writes_empty_stream_and_rejects_overwrite(spark, tmp_path):
    write_token_files(make_texts_df(spark, []), str(tmp_path), queries.load_byte_bpe(0))
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            make_texts_df(spark, []), str(tmp_path), queries.load_byte_bpe(0)
        )


def test_token_stream_index_returns_metadata_for_each_document(spark, small_tables):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_columns(small_tables, "documents", "doc_id", "text")
    ):
        ids = to_token_ids(text, 0)
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert_same_rows(queries.token_stream_index(spark, small_tables), expected)
