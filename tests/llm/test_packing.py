import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paytally.llm import tokens
from paytally.llm.cutting_stock import (
    choose_length_classes,
    plan_bins,
    solve_relaxation,
)
from paytally.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack,
    get_tokenizer_path,
)
from tests.llm.corpora import (
    deduplicate_texts_by_id,
    documents,
    generate_text,
    with_edge_case_rows,
)


def make_simple_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 5000)
    tokenizer = make_simple_tokenizer(name)
    encoder = tokens.TokenEncoder(get_tokenizer_path(name).read_text("utf-8"))
    edge_cases = [
        " ",
        " ",
        "\n",
        " ",
        " ",
        "\x1c",
        "'s",
        "the",
        "9",
        "я",
        "<|endoftext|>",
    ]
    text_strategy = st.lists(
        st.sampled_from(edge_cases) | st.text(max_size=3), max_size=12
    ).map("".join)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(text_strategy, min_size=1, max_size=5))
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    assert_token_ids_match()


def test_sequences_contain_every_token_exactly_once(spark, in_small_parts):
    rows = with_edge_case_rows(
        [generate_text(n, n % 70) for n in range(300)] + [generate_text(0, 11)] * 150
    )
    packed_df = pack(
        tokenize_and_split(documents(spark, rows), get_tokenizer_path(), 128),
        128,
        max_classes=40,
    )
    sequences = assemble_sequences(packed_df).collect()
    pieces = []
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            pieces.append((piece.doc_id, piece.start, token_ids[piece.offset : offset]))
        assert offset == len(token_ids) == sequence.length <= 128

    reconstructed = {id: [] for id in deduplicate_texts_by_id(rows)}
    tokenizer = make_simple_tokenizer()
    for id, start, token_ids in sorted(pieces):
        assert start == len(reconstructed[id])
        reconstructed[id] += token_ids
    assert reconstructed == {
        id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for id, text in deduplicate_texts_by_id(rows).items()
    }
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert len(sequences) <= math.ceil(sum(row.length for row in sequences) / 128) + 8


def test_rejects_pieces_exceeding_capacity(spark):
    with pytest.raises(ValueError):
        pack(spark.sql("SELECT 1L AS doc_id, 0L AS start, 9L AS length"), capacity=8)


def test_plan_is_optimal_on_first_fit_decreasing_worst_case():
    # First-fit decreasing uses 11/9 of the optimal number of bins on this input.
    lengths = np.array([23, 26, 27, 51])
    demand = np.array([12, 6, 6, 6]) * 10**9
    assert sum(num_bins for _, num_bins in plan_bins(lengths, demand, 100)) == 9 * 10**9


def test_lp_relaxation_matches_brute_force_optimum():
    lengths = np.array([5, 7, 9])
    demand = np.array([250, 410, 630])
    patterns = [
        pattern
        for pattern in product(range(5), repeat=3)
        if 15 < lengths @ pattern <= 20
    ]
    bases = [np.transpose(columns) for columns in product(patterns, repeat=3)]
    solutions = [
        np.linalg.solve(basis, demand)
        for basis in bases
        if abs(np.linalg.det(basis)) > 0.5
    ]
    optimum = min(bin_counts.sum() for bin_counts in solutions if bin_counts.min() >= 0)
    assert solve_relaxation(lengths, demand, 20)[1].sum() == pytest.approx(
        optimum, abs=1
    )


@settings(max_examples=100, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**10) | st.integers(1, 3)))
def test_plan_meets_demand_exactly_within_bin_capacity(histogram):
    lengths, demand = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    plan = plan_bins(lengths, demand, 64)
    assert all(lengths @ pattern <= 64 for pattern, _ in plan)
    assert (sum(pattern * num_bins for pattern, num_bins in plan) == demand).all()


def test_frequent_lengths_get_dedicated_length_class():
    classes = choose_length_classes(
        np.array([1, 2, 3, 10, 11]), np.array([900, 1, 1, 1, 1]), 3
    )
    assert classes.tolist() == [1, 3, 11]
