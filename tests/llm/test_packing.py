"""Test the cutting-stock solver against known optima, and packed sequences against their input."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from corate.llm import queries
from corate.llm.cutting_stock import (
    ABSOLUTE_GAP,
    solve_cutting_stock,
    solve_lp_relaxation,
)
from corate.llm.packing import pack_chunks, build_sequences, tokenize_and_chunk
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    checksum,
    to_token_ids,
    edge_case_texts,
    read_columns,
    make_texts_df,
    with_conflicting_columns,
)

LENGTHS_SCHEMA = "doc_id bigint, start bigint, length bigint"


def assert_gapless(chunks, sequence_length):
    """Assert that sequences have no gaps, overlaps or overflow, and return the padding fraction."""
    filled_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == filled_lengths[chunk.sequence_id]
        filled_lengths[chunk.sequence_id] += chunk.length
    assert sorted(filled_lengths) == list(range(len(filled_lengths)))
    assert max(filled_lengths.values()) <= sequence_length
    return 1 - sum(filled_lengths.values()) / (len(filled_lengths) * sequence_length)


def brute_force_lp_optimum(demand, capacity):
    """Compute the LP optimum by enumerating every basis of three feasible patterns."""
    lengths, counts = np.array(list(demand.items())).T
    patterns = product(*(range(capacity // length + 1) for length in lengths))
    bases = np.array(
        list(combinations([p for p in patterns if 0 < p @ lengths <= capacity], 3)),
        float,
    )
    bases = bases[np.abs(np.linalg.det(bases)) > 0.5].transpose(0, 2, 1)
    solutions = np.linalg.solve(bases, counts[:, None])[..., 0]
    return solutions[solutions.min(axis=1) > -1e-9].sum(axis=1).min()


@pytest.mark.parametrize("seed", range(12))
def test_lp_relaxation_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    demand = {
        length: rng.randrange(100, 5000) for length in rng.sample(range(5, 20), 3)
    }
    total = sum(solve_lp_relaxation(demand, 30).values())
    assert total == pytest.approx(
        brute_force_lp_optimum(demand, 30), abs=2 * ABSOLUTE_GAP
    )


def test_cutting_stock_is_optimal_on_first_fit_decreasing_worst_case():
    demand = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert sum(solve_cutting_stock(demand, 100).values()) == 9000


@pytest.mark.parametrize("most", [1, 3, 10**10])
def test_cutting_stock_meets_demand_exactly(most):
    rng = random.Random(most)
    demand = {length: rng.randint(1, most) for length in range(1, 129)}
    used = Counter()
    for pattern, pattern_count in solve_cutting_stock(demand, 128).items():
        assert sum(pattern) <= 128
        used.update(
            {length: n * pattern_count for length, n in Counter(pattern).items()}
        )
    assert used == demand


def test_sequences_contain_each_edge_case_token_exactly_once(strained):
    packed_df = pack_chunks(
        tokenize_and_chunk(
            make_texts_df(strained, edge_case_texts()), queries.load_byte_bpe(1), 100
        ),
        100,
        30,
    )
    assert_gapless(packed_df.collect(), 100)
    actual = []
    for _, doc_ids, lengths, ids in build_sequences(
        packed_df, 100, pad_id=70_000
    ).collect():
        *chunks, padding = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths))
        assert padding.tolist() == [70_000] * (100 - sum(lengths))
        actual += [(doc_id, chunk.tolist()) for doc_id, chunk in zip(doc_ids, chunks)]
    tokenized_docs = [
        (doc_id, to_token_ids(text, 1)) for doc_id, text in edge_case_texts()
    ]
    assert_same_rows(
        actual,
        [
            (n, tokens[s : s + 100])
            for n, tokens in tokenized_docs
            for s in range(0, len(tokens), 100)
        ],
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(strained):
    rows = [(n, 0, 20 if n % 2 else 1 + n % 64) for n in range(3000)]
    chunks_df = with_conflicting_columns(make_df(strained, rows, LENGTHS_SCHEMA))
    first, second = (
        pack_chunks(chunks_df.repartition(n), 64).collect() for n in (1, 5)
    )
    assert_same_rows(first, second)
    assert assert_gapless(first, 64) < 0.05
    assert {(row["class"], row["a.b"]) for row in first} == {("class", "a.b")}


def test_packed_pieces_covers_each_document_with_low_padding(spark, medium_tables):
    packed_rows = queries.packed_pieces(spark, medium_tables).collect()
    assert assert_gapless(packed_rows, 2048) < 0.01
    expected = []
    for doc_id, text in read_columns(medium_tables, "documents", "doc_id", "text"):
        ids = to_token_ids(text, 1)
        chunks = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            (doc_id, s, len(chunk), checksum(chunk), len(ids))
            for s, chunk in chunks.items()
        ]
    assert_same_rows([row[:5] for row in packed_rows], expected)


def test_accepts_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert queries.build_packing_index(make_texts_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            make_df(
                spark, [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)], LENGTHS_SCHEMA
            ),
            8,
        )
