"""Tests that packing preserves the tokenizer's ids and that each window matches the target source mixture."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dealscope.llm.mixture import Mixture
from dealscope.llm.packing import Packing, assemble_sequences, pack_documents
from dealscope.llm.tokens import Encoder, default_tokenizer_path
from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    sorted_rows,
    random_text,
)

FRAGMENTS = [*" \n\t\r\u00a0\u2003asé×ÿЖ😀1'.!\0", "  ", "word", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path().removeprefix("file://"))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("count", [0, 1, 32, 33, 200])
def test_encodes_word_batch_into_single_array(tokenizer, encoder, count):
    words = [f" {'wéЖ'[i % 3]}{'ord' * (i // 3)}" for i in range(count)]
    packed = encoder._word_ids(pa.array(words, pa.large_string())).to_pylist()
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert [
        np.frombuffer(id_bytes, np.uint32).tolist() for id_bytes in packed
    ] == expected


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.integers(0, 400), st.integers(1, 50)), min_size=1, max_size=7
    ),
    st.integers(1, 40),
)
def test_independent_ranges_fill_every_window_with_bounded_deficits(queues, window):
    mixture = Mixture(*zip(*queues))
    range_starts = range(0, mixture.total, 3 * window)
    allocated = np.zeros(len(queues), int)
    for quotas in (
        quotas
        for start in range_starts
        for quotas in mixture.rounds(start, start + 3 * window, window)
    ):
        assert min(quotas) >= 0 and sum(quotas) == min(
            window, mixture.total - allocated.sum()
        )
        allocated += quotas
        assert np.abs(allocated - mixture.owed(allocated.sum())).max() < 3
    assert allocated.tolist() == mixture.sizes


def test_packs_each_edge_case_token_exactly_once_into_full_sequences(spark, tokenizer):
    rows = [
        (*row, [None, "a", "b", "c"][i % 4])
        for i, row in enumerate(edge_case_documents())
    ]
    packed_df = pack_documents(create_documents_df(spark, rows), Packing(max_queues=2))
    expected = Counter()
    for doc_id, text, source in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, source, len(ids), *entry) for entry in enumerate(ids))

    actual, sequences = Counter(), defaultdict(list)
    for piece in packed_df.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert 0 < piece.length == len(ids) and piece.offset == len(
            sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id] += ids
        actual.update(
            (piece.doc_id, piece.source, piece.doc_tokens, *entry)
            for entry in enumerate(ids, piece.start)
        )
    assert actual == expected
    assert list(sequences) == list(range(len(sequences))) and set(
        map(len, list(sequences.values())[:-1])
    ) == {2048}
    for sequence in assemble_sequences(packed_df, pad_id=7).collect():
        assert (
            np.frombuffer(sequence.ids, "<u4").tolist()
            == (sequences[sequence.sequence_id] + [7] * 2048)[:2048]
        )


def test_windows_match_target_mixture_regardless_of_partitioning(spark, configure):
    rows = [
        (
            n,
            random_text(n, 5 + n % 40),
            ["web", "web", "code", "books", "unlisted"][n % 5],
        )
        for n in range(300)
    ]
    config = Packing(
        window=64,
        weights={"web": 0.5, "code": 0.3, "books": 0.2},
        windows_per_stretch=5,
    )
    pieces = pack_documents(create_documents_df(spark, rows), config).collect()
    token_counts = np.zeros((max(piece.sequence_id for piece in pieces) + 1, 4))
    for piece in pieces:
        token_counts[
            piece.sequence_id, [*config.weights, "unlisted"].index(piece.source)
        ] += piece.length

    last_code_window, last_web_window = (
        np.flatnonzero(token_counts[:, source])[-1] for source in (1, 0)
    )
    assert (
        np.abs(
            (
                token_counts[:last_code_window] - 64 * np.array([0.5, 0.3, 0.2, 0])
            ).cumsum(axis=0)
        ).max()
        < 1.5
    )
    assert (
        np.abs(
            token_counts[last_code_window + 1 : last_web_window]
            - 64 * np.array([5, 0, 2, 0]) / 7
        ).max()
        < 2
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert sorted_rows(
        pack_documents(create_documents_df(spark, rows[::-1], partitions=7), config)
    ) == sorted_rows(pieces)


def test_power_of_two_length_sequence_is_not_padded(spark):
    packed_df = pack_documents(
        create_documents_df(spark, [(n, "") for n in range(20)]),
        replace(Packing(), window=16),
    )
    assert sorted_rows(
        assemble_sequences(packed_df, 16).selectExpr("n_tokens", "length(ids) DIV 4")
    ) == [(16, 16), (4, 4)]


def test_empty_input(spark):
    assert pack_documents(create_documents_df(spark, [])).count() == 0
