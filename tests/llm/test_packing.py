import os
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelcast.llm import jobs, tokens
from panelcast.llm.packing import (
    assemble_sequences,
    minimum_slack_bins,
    pack_documents,
    plan_sequences,
    tightest_fill,
)
from panelcast.llm.tokens import Encoder, read_tokenizer_json
from tests.llm.corpus import random_words, collect_sorted_tuples

TEXT_FRAGMENTS = [*"  \n\t\xa0\u3000aé漢𝄞's.", "  ", "the", "12", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_json())


def assert_contiguous_packing(pieces: list, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within capacity, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_whole_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokens, "CHUNK_BYTES", 30)
    tokenizer_json = read_tokenizer_json(Path(os.environ["TOKENIZER_DIR"], name))
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @for_all(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)
            | st.text(),
            max_size=6,
        )
    )
    def assert_encodings_match(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
        ] == expected

    assert_encodings_match()


@settings(deadline=None)
@for_all(
    st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=4),
    st.integers(0, 60),
)
def test_tightest_fill_matches_brute_force_optimum(counts, capacity):
    sums = (
        np.dot(quantities, list(counts))
        for quantities in product(*(range(count + 1) for count in counts.values()))
    )
    selected = tightest_fill(sorted(counts), counts, capacity)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)
    assert selected <= Counter(counts)


def test_minimum_slack_fills_bins_where_greedy_packing_would_not():
    assert list(minimum_slack_bins({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        [5, 3, 2],
        [4, 4, 2],
    ]


@settings(deadline=None)
@for_all(st.lists(st.integers(1, 250), max_size=40), st.sampled_from([0, 0.05, 1]))
def test_plans_cover_every_token_once_within_max_slack(lengths, max_slack):
    sequences = list(plan_sequences(lengths, 100, max_slack))
    positions = [
        (piece.document, piece.start + i)
        for pieces in sequences
        for piece in pieces
        for i in range(piece.length)
    ]
    assert sorted(positions) == [
        (document, i) for document, length in enumerate(lengths) for i in range(length)
    ]
    slacks = [100 - sum(piece.length for piece in pieces) for pieces in sequences]
    assert (
        min(slacks, default=0) >= 0
        and sum(slack > 100 * max_slack for slack in slacks) <= 1
    )
    if max_slack == 1:
        assert sum(map(len, sequences)) == sum(-(-length // 100) for length in lengths)


def test_packing_layout_covers_all_tokens_of_sample_documents(
    spark, chain, given, tokenizer
):
    texts = dict(given("documents", "doc_id", "text"))
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    pieces = jobs.packing_layout(spark, chain).orderBy("start").collect()
    packed_counts = Counter()
    for piece in pieces:
        piece_tokens = np.array(
            token_ids[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(piece_tokens.tobytes())
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert (
        len(assert_contiguous_packing(pieces, 2048))
        <= packed_counts.total() // 2048 + 2
    )


def test_edge_cases_round_trip_through_packed_sequences(cluttered, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, " ".join(random_words(1, 30_000))),
        (4, "twice"),
        (4, "twice"),
    ]
    rows += [(10 + i, " ".join(["same"] * 40)) for i in range(60)]
    packed_df = pack_documents(
        cluttered([*rows, (None, "no id")]), capacity=64, pool_bytes=60_000
    )
    pieces = packed_df.orderBy("start").collect()
    assert np.mean(assert_contiguous_packing(pieces, 64)) > 63
    expected = defaultdict(list)
    actual = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        actual[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    assert actual == expected
    reordered_df = pack_documents(
        cluttered(rows[::-1]).repartition(5), capacity=64, pool_bytes=60_000
    )
    assert collect_sorted_tuples(reordered_df) == collect_sorted_tuples(packed_df)


def test_empty_input_returns_no_rows(cluttered):
    assert pack_documents(cluttered([])).collect() == []
