import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from reelstar.llm import tokenizing
from reelstar.llm.queries import FILE_VOCABULARY, SEQUENCE_VOCABULARY, token_file_index
from reelstar.llm.range_coder import (
    ID_LIMIT,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from reelstar.llm.token_files import read_token_files, write_token_files
from reelstar.llm.tokenizing import Encoder, resolve_tokenizer_path
from reelstar.operators import sizing
from tests.llm.support import collect_by_id, make_corpus, make_unique_text

TEXT_FRAGMENTS = [
    *"aZ1's.,!#<[|é日Σ \n\t\r\x1c\x85\u00a0\u2003\u3000\u0301",
    "  ",
    "<|endoftext|>",
    "'ll",
]


def reference_token_ids(tokenizer, text, end_id):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 1)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module", params=[FILE_VOCABULARY, SEQUENCE_VOCABULARY])
def tokenizer(request):
    return Tokenizer.from_file(resolve_tokenizer_path(request.param))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.by_word
    assert encode_to_lists(encoder, texts) == [
        reference_token_ids(tokenizer, text, 1) for text in texts
    ]


def test_word_cache_eviction_preserves_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    for seed in (1, 2, 1, 3):
        assert encode_to_lists(encoder, [make_unique_text(seed, 90)]) == [
            reference_token_ids(tokenizer, make_unique_text(seed, 90), 1)
        ]


def test_falls_back_to_full_text_encoding_with_prepend_normalizer():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(SEQUENCE_VOCABULARY))
    tokenizer.normalizer = normalizers.Prepend("_")
    encoder = Encoder(tokenizer)
    assert not encoder.by_word
    assert encode_to_lists(encoder, ["a b c"]) == [
        reference_token_ids(tokenizer, "a b c", 1)
    ]


@pytest.mark.parametrize("count", [1, 2, 511, 513, 40_000])
@pytest.mark.parametrize("limit", [1, 3, ID_LIMIT])
def test_block_encoding_round_trips(count, limit):
    ids = np.random.default_rng(count).integers(0, limit, count).astype(np.uint32)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_each_context_order_improves_compression():
    rng, n_tokens = np.random.default_rng(0), 200_000
    order1_transitions = rng.permutation(64)
    order2_transitions = rng.integers(0, 64, (64, 64))
    noise = rng.integers(0, 64, n_tokens)
    order1_ids = noise.copy()
    order2_ids = noise.copy()
    for pos in np.flatnonzero(rng.random(n_tokens) < 0.9):
        order1_ids[pos] = order1_transitions[order1_ids[pos - 1]]
        order2_ids[pos] = order2_transitions[order2_ids[pos - 2], order2_ids[pos - 1]]

    def bits_per_token(ids):
        return 8 * len(encode_block((700 * ids).astype(np.uint32))) / n_tokens

    assert bits_per_token(noise) < 6.7
    assert bits_per_token(order1_ids) < 2 and bits_per_token(order2_ids) < 2.5


def test_rejects_corrupt_blocks_and_out_of_range_ids():
    block = encode_block(np.arange(2000, dtype=np.uint32))
    # Simulate corruption with a truncated block, an empty block and a flipped bit.
    for corrupt_block in (
        block[:-1],
        b"",
        block[:99] + bytes([block[99] ^ 1]) + block[100:],
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError):
        encode_block(np.array([ID_LIMIT], np.uint32))


def test_token_files_round_trip_all_documents_in_order(
    spark, documents, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "SMALLEST_TASK_BYTES", 64 * 1024)
    texts = make_corpus(*(make_unique_text(seed, 40 * seed) for seed in range(1, 12)))
    path = str(tmp_path / "ids")
    write_token_files(
        documents(texts),
        path,
        resolve_tokenizer_path(FILE_VOCABULARY),
        1,
        block_ids=1500,
    )
    blocks_df = spark.read.parquet(path)
    assert blocks_df.count() > blocks_df.select("file").distinct().count() > 1

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(FILE_VOCABULARY))
    expected_token_ids = [
        reference_token_ids(tokenizer, text, 1) for text in texts.values()
    ]
    starts = accumulate(map(len, expected_token_ids), initial=0)
    assert collect_by_id(read_token_files(spark, path), "start", "n_tokens", "ids") == {
        doc_id: (start, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, start, ids in zip(texts, starts, expected_token_ids)
    }


def test_empty_input_round_trips(spark, no_documents, tmp_path):
    write_token_files(
        no_documents, str(tmp_path / "ids"), resolve_tokenizer_path(FILE_VOCABULARY), 1
    )
    assert read_token_files(spark, str(tmp_path / "ids")).count() == 0


def test_job_index_matches_tokenizer_output(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(FILE_VOCABULARY))
    start = 0
    actual = collect_by_id(
        token_file_index(spark, corpus_dir), "start", "n_tokens", "ids_crc32"
    )
    for row in (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(reference_token_ids(tokenizer, row["text"], 1), "<u4")
        assert actual.pop(row["doc_id"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert not actual
