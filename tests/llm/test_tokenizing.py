"""Tests that per-word and rank-queue encoding produce the same token IDs as the reference libraries on full texts."""

import hashlib
import random
from base64 import b64decode, b64encode

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from farelake.llm import queries, tokenizing
from farelake.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, RankQueue, detokenize
from farelake.llm.tokenizing import LibraryTokenizer, tokenize, vocabulary_path
from tests.helpers import collect_rows
from tests.llm import corpora
from tests.llm.corpora import assert_rows, documents, numbered, generate_text

WHITESPACE_CHARS = (
    " \n\t\r\x1c\x85\xa0\N{MONGOLIAN VOWEL SEPARATOR}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
)
# Letters and digits added in recent Unicode versions.
RECENT_UNICODE_CHARS = [
    chr(code_point) for code_point in (0x88F, 0x1C89, 0x10D40, 0x11DE0)
]
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *RECENT_UNICODE_CHARS,
    *".,'aZé1Σİ日\x00\N{COMBINING ACUTE ACCENT}\N{TAXI}",
    "  ",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=8,
)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def as_tiktoken(codec):
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, codec.rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(tokenizer_dir):
    return ByteBpe.load(vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir))


@pytest.fixture(scope="module")
def library(codec):
    return as_tiktoken(codec)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids_on_overflow(tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    cached = LibraryTokenizer.load(vocabulary_path(name, tokenizer_dir))
    reference = Tokenizer.from_str(cached.definition)
    reference.encode_special_tokens = True

    @settings(deadline=None, database=None, max_examples=300)
    @given(TEXTS)
    def assert_matches_reference(texts):
        assert encode_texts(cached, texts) == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(
        str(tmp_path / "merging.json")
    )
    with pytest.raises(ValueError, match="word by word"):
        LibraryTokenizer.load(tmp_path / "merging.json")


def test_rank_queue_returns_ranks_in_ascending_order():
    queue = RankQueue(300_000)
    ranks = [299_999, 0, 63, 64, 4095, 4096, 262_144]
    actual = []
    for rank in ranks:
        queue.push(rank, 1)
    while (rank := queue.lowest()) is not None:
        actual.append(rank)
        queue.release(rank)
    assert actual == sorted(ranks)


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_rank_queue_encoding_matches_tiktoken(codec, library, texts):
    assert encode_texts(codec, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_new_lower_rank_merges_take_priority(seed):
    # Shuffle a synthetic vocabulary so that merged tokens often have lower ranks than their parts.
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)})
    rng.shuffle(tokens)
    tokens = [bytes([byte]) for byte in range(256)] + tokens
    shuffled_codec = ByteBpe(
        b"\n".join(
            b"%s %d" % (b64encode(token), rank) for rank, token in enumerate(tokens)
        )
    )
    texts = [
        "".join(rng.choices("aab ", [9, 9, 9, 1], k=rng.randrange(90)))
        for _ in range(40)
    ]
    assert encode_texts(shuffled_codec, texts) == as_tiktoken(
        shuffled_codec
    ).encode_ordinary_batch(texts)


def test_very_long_pre_tokens(codec, library):
    texts = [
        "a" * 50_001,
        " " * 20_000 + "x",
        "".join(filter(str.isalpha, generate_text(1, 10_000))),
    ]
    assert encode_texts(codec, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_decode_raises_on_unknown_token_id(codec):
    with pytest.raises(IndexError):
        codec.decode(pa.array([np.array([60_000], "<u4").tobytes()]))


def test_edge_case_rows_round_trip_losslessly(spark, codec, library):
    rows = corpora.make_edge_case_rows()
    result = detokenize(
        tokenize(corpora.add_conflicting_columns(documents(spark, rows)), codec), codec
    )
    expected = [
        (doc_id, len(library.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows(result, ["doc_id", "n_tokens", "decoded"], expected)
    corpora.assert_columns_preserved(result, "ids")


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_and_null_input(spark, codec, texts):
    result = detokenize(tokenize(numbered(spark, texts), codec), codec)
    assert collect_rows(result, "ids", "decoded") == [(b"", b"")] * len(texts)


def test_query_matches_tiktoken(spark, sample_dir, library):
    expected = []
    for doc_id, text in collect_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(library.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(payload).hexdigest()
                    for payload in (ids, text.encode())
                ),
            )
        )
    assert_rows(queries.byte_bpe_round_trip(spark, sample_dir), [], expected)
