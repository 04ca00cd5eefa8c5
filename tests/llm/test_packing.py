import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelstar.llm.packing import pack_sequences, plan_sequences, explode_sequence_pieces
from reelstar.llm.queries import SEQUENCE_VOCABULARY, packed_pieces
from reelstar.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import make_corpus, make_unique_text


def cost(length):
    return length + length * length / 100


def test_assigns_each_document_to_lowest_cost_sequence_with_capacity():
    lengths = [random.Random(seed).randint(1, 30) for seed in range(60)] + [100, 250]
    expected = [[] for _ in range(-(-sum(length % 100 for length in lengths) // 100))]
    for doc_index in sorted(range(62), key=lambda i: -(lengths[i] % 100))[:-1]:
        remainder = lengths[doc_index] % 100
        candidates = [
            pieces
            for pieces in expected
            if sum(p[2] for p in pieces) + remainder <= 100
        ]
        cheapest = min(candidates, key=lambda pieces: sum(cost(p[2]) for p in pieces))
        cheapest.append((doc_index, lengths[doc_index] - remainder, remainder))
    full_sequences = [[(60, 0, 100)], [(61, 0, 100)], [(61, 100, 100)]]
    assert (
        plan_sequences(lengths, 100, cost, smallest_gap=5) == full_sequences + expected
    )


@pytest.mark.parametrize("length", [1, 342, 513, 700, 1010, 1024, 1025])
def test_uniform_edge_case_lengths_have_low_padding_overhead(length):
    plan = plan_sequences([length] * 3000, 1024, cost, smallest_gap=16)
    token_counts = [sum(piece[2] for piece in pieces) for pieces in plan]
    assert sum(token_counts) == 3000 * length and max(token_counts) <= 1024
    assert sum(token_counts) / (1024 * len(plan)) > 0.97


def test_packs_every_token_once_regardless_of_partitioning(documents):
    texts = make_corpus(
        *(make_unique_text(seed % 20, 3 * (seed % 20) + 1) for seed in range(40))
    )
    tokenizer_path = resolve_tokenizer_path(SEQUENCE_VOCABULARY)
    docs_df = documents(texts)
    options = {"end_id": 0, "capacity": 128, "pad_id": 7, "pool_bytes": 50_000}
    packed_df = pack_sequences(docs_df, tokenizer_path, **options)
    sequences = sorted(packed_df.collect())
    assert sequences == sorted(
        pack_sequences(docs_df.repartition(5), tokenizer_path, **options).collect()
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert len({row.sequence_id >> 32 for row in sequences}) > 1
    for row in sequences:
        lengths = [piece.length for piece in row.pieces]
        assert [piece.offset for piece in row.pieces] == [0, *np.cumsum(lengths)[:-1]]
        assert row.n_tokens == sum(lengths)
        assert row.cost == pytest.approx(sum(n + n * n / 4096 for n in lengths))
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * (
            128 - row.n_tokens
        )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    reconstructed = defaultdict(list)
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    for piece in sorted(
        explode_sequence_pieces(packed_df).collect(), key=lambda piece: piece.start
    ):
        assert piece.start == len(reconstructed[piece.doc_id])
        assert piece.doc_tokens == len(expected[piece.doc_id])
        reconstructed[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert reconstructed == expected


def test_empty_input_returns_no_sequences(no_documents):
    assert (
        pack_sequences(
            no_documents, resolve_tokenizer_path(SEQUENCE_VOCABULARY), 0
        ).count()
        == 0
    )


def test_job_has_low_padding_overhead(spark, corpus_dir):
    pieces = packed_pieces(spark, corpus_dir).collect()
    sequence_ids = {piece.sequence_id for piece in pieces}
    assert sum(piece.length for piece in pieces) > 0.99 * 1024 * len(sequence_ids)
