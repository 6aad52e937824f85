import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bonebed.llm.queries import tokenizer_file
from bonebed.llm.token_shards import (
    TokenShards,
    _deserialize_shards,
    write_token_shards,
)
from bonebed.llm.tokenizing import encoder, pack_token_ids
from bonebed.llm.wavelet import WaveletMatrix
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"aJsΣİß'.,!<|>7 \t\n\x1c\x85\u00a0\u030c\u0301𠁌",
    "ll",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def read_tokenizer_definition(name: str = "word_bpe_49k.json") -> str:
    return Path(tokenizer_file().removeprefix("file://")).with_name(name).read_text()


@settings(deadline=None, database=None, max_examples=60)
@given(
    length=st.sampled_from([0, 1, 63, 64, 511, 512, 513, 9000]),
    vocabulary=st.sampled_from([1, 2, 256, 50_000, 2**32]),
    seed=st.integers(0, 9),
)
def test_wavelet_matrix_queries_match_plain_array(length, vocabulary, seed):
    ids = np.random.default_rng(seed).integers(0, vocabulary, length)
    original = WaveletMatrix.of(ids)
    matrix = WaveletMatrix.from_bytes(
        length, original.planes.tobytes(), original.directory.tobytes()
    )
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in {*ids[:3].tolist(), 0, -1, vocabulary, 2**40}:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.count(token, length // 3, length // 2) == np.sum(
            ids[length // 3 : length // 2] == token
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizers_library(name):
    definition = read_tokenizer_definition(name)
    rng = random.Random(9)
    tokenizer = Tokenizer.from_str(definition)
    encode = encoder(definition)
    for fragments in [
        EDGE_CASE_FRAGMENTS,
        [chr(code_point) for code_point in range(0x200)],
    ] * 5000:
        text = "".join(rng.choices(fragments, k=rng.randrange(12)))
        assert encode([text.encode()]) == [
            pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        ], text


@pytest.mark.parametrize("remembered_words", [1, 300, 100_000])
def test_token_ids_are_independent_of_word_cache_size(remembered_words):
    definition = read_tokenizer_definition()
    rng = random.Random(11)
    tokenizer = Tokenizer.from_str(definition)
    encode = encoder(definition, remembered_words)
    shared_prefix_words = [
        f" {'w' * length}{suffix} "
        for length in (7, 8, 15, 16, 22, 23, 24, 40)
        for suffix in ("", *"a\0")
    ]
    fragments = [*EDGE_CASE_FRAGMENTS, *shared_prefix_words, *"é×#$%  "]
    for batch_size in [0, 1, 60] * 100:
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12)))
            for _ in range(batch_size)
        ]
        expected = [
            pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert encode([text.encode() for text in texts]) == expected


def test_deserializing_shards_clears_encoder_cache():
    encoder(read_tokenizer_definition())
    assert list(_deserialize_shards(iter([]))) == []
    assert encoder.cache_info().currsize == 0


def test_shards_round_trip_in_order_and_support_search(spark, as_if_large, tmp_path):
    rng = random.Random(10)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    rows = [
        *[
            (doc_id, generate_text(rng, 40, "cc"))
            for doc_id in rng.sample(range(500), 60)
        ],
        *edge_case_rows(),
    ]
    docs = with_clashing_columns(documents(spark, rows), "key_0")
    write_token_shards(
        docs, str(tmp_path), tokenizer_file(), end_id=1, shard_tokens=300
    )
    shards = TokenShards(spark, str(tmp_path))

    actual = shards.documents().orderBy("start").collect()
    expected = [
        (
            row[0],
            pack_token_ids(
                [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1]
            ),
        )
        for row in rows
    ]
    assert_same_rows([(row.doc_id, bytes(row.ids)) for row in actual], expected)
    assert [row.doc_id for row in actual] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0, *[row.n_tokens for row in actual[:-1]]]
    ).tolist()
    assert len(list(tmp_path.glob("shards/*.zstd.parquet"))) > 15

    stream = np.frombuffer(b"".join(row.ids for row in actual), "<u4").tolist()
    assert_same_rows(
        shards.tokens(len(stream) - 900, len(stream) + 5),
        list(enumerate(stream))[-900:],
    )
    assert_same_rows(
        shards.counts([stream[0], 10**6]),
        [(stream[0], stream.count(stream[0])), (10**6, 0)],
    )
    assert_same_rows(
        shards.occurrences(1),
        [(r.start + r.n_tokens - 1, r.doc_id, r.n_tokens - 1) for r in actual],
    )


def test_empty_table(spark, tmp_path):
    assert (
        write_token_shards(documents(spark, []), str(tmp_path), tokenizer_file(), 1)
        .documents()
        .count()
        == 0
    )
