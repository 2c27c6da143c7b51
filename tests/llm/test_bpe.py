import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from quotemill.llm.bpe import Encoder, decode_tokens, encode_texts, read_vocabulary
from quotemill.llm.perfect_hash import PerfectHash
from quotemill.llm.piece_memory import PretokenCache
from quotemill.llm.pretokens import STANDARD_PATTERN, make_splitter
from quotemill.llm.queries import token_round_trip
from quotemill.llm.words import hash_values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    read,
    sha256_hex,
    build_rows_with_edge_cases,
    write,
)
from tests.support import assert_rows_equal, collect_sorted_rows

_TEXT_FRAGMENTS = [
    *"'''   \n\t \x1c\x85stmdSé漢7½.!😀",
    "re",
    "ve",
    "ll",
    "l",
    "r",
    "the",
    "<|endoftext|>",
]
_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=14).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def split():
    return make_splitter()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return _build_tiktoken_encoder(vocabulary, STANDARD_PATTERN)


def _build_tiktoken_encoder(vocabulary, pattern):
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_perfect_hash_is_minimal_and_rejects_unknown_keys(vocabulary):
    keys = pa.array(vocabulary)
    index = PerfectHash(keys)
    assert np.array_equal(np.sort(index.slots(hash_values(keys))), np.arange(len(keys)))
    assert np.array_equal(index.find(keys), np.arange(len(keys)))
    assert index.find(pa.array([b"", b"the\0", b"no such token" * 9])).tolist() == [
        -1,
        -1,
        -1,
    ]


@settings(max_examples=500, deadline=None)
@given(
    _TEXTS_STRATEGY
    | st.lists(
        st.text(st.characters(exclude_categories=("Cs", "Cn"))), min_size=1, max_size=3
    )
)
def test_vectorized_splitter_matches_regex(split, texts):
    expected = [
        [pretoken.encode() for pretoken in regex.findall(STANDARD_PATTERN, text)]
        for text in texts
    ]
    assert split(pa.array(texts)).to_pylist() == expected


@settings(max_examples=300, deadline=None)
@given(_TEXTS_STRATEGY | st.lists(st.text(), min_size=1, max_size=3))
def test_encoding_matches_tiktoken(encoder, expected_ids, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_pretoken_boundaries_match_tiktoken_for_every_code_point(split):
    prefixes = "a1!"
    single_bytes = [bytes([code]) for code in range(256)]
    merges = [prefix.encode() + byte for prefix in prefixes for byte in single_bytes]
    encode = _build_tiktoken_encoder(single_bytes + merges, STANDARD_PATTERN)
    # Only the first four Unicode planes contain letters, numbers or whitespace.
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    for prefix in prefixes:
        pairs = [prefix + character for character in characters]
        unsplit_mask = split(pa.array(pairs)).value_lengths().to_numpy() == 1
        assert [
            pair
            for pair, is_unsplit in zip(pairs, unsplit_mask)
            if is_unsplit != (encode(pair)[0] >= 256)
        ] == []


def test_cache_stays_within_capacity_and_retains_frequent_pretokens():
    cache_misses = []
    cache = PretokenCache(
        lambda pretoken: cache_misses.append(pretoken) or list(pretoken), capacity=2000
    )
    for batch_id in range(50):
        pretokens = [
            b"often",
            b"x" * 3000 * (batch_id % 7 == 6),
            *(b"rare %d %d" % (batch_id, n) for n in range(9)),
        ]
        for _ in range(2):
            assert cache.encode(pa.array(pretokens[:1])).to_pylist() == [list(b"often")]
        assert cache.encode(pa.array(pretokens)).to_pylist() == list(
            map(list, pretokens)
        )
        assert cache.nbytes <= 2000
    assert cache_misses.count(b"often") == 1


def test_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        "quotemill.llm.piece_memory.hash_values",
        lambda values: hash_values(values) % np.uint64(2),
    )
    cache = PretokenCache(list)
    pretokens = [b"a", b"b", b"ab", b"ba", b"c"]
    for batch in (pretokens[:3], pretokens, [], pretokens[::-1]):
        assert cache.encode(pa.array(batch, pa.binary())).to_pylist() == list(
            map(list, batch)
        )


def test_custom_split_pattern_matches_tiktoken(vocabulary):
    pattern = r"(\p{L}+)|\p{N}{1,3}|[^\p{L}\p{N}]"
    texts = ["It's 1234567 unheard-of things", ""]
    encoded = Encoder(vocabulary, pattern).encode(pa.array(texts))
    assert encoded.to_pylist() == list(
        map(_build_tiktoken_encoder(vocabulary, pattern), texts)
    )


def test_full_documents_round_trip(spark, source, small_sample, expected_ids):
    rows = build_rows_with_edge_cases(
        text for (text,) in read(small_sample, "documents", "text")
    )
    write(source, "documents", DOCUMENTS_SCHEMA, rows)
    encoded = ((doc_id, text or "", expected_ids(text or "")) for doc_id, text in rows)
    expected = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    ]
    assert_rows_equal(token_round_trip(spark, source), expected)


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [[15496, 995], [], None, [0, None], [-1], [len(vocabulary)]]
    decoded_df = decode_tokens(
        spark.createDataFrame(
            enumerate(token_id_lists), "row int, token_ids array<int>"
        ),
        vocabulary,
    )
    assert [
        value for _, value in collect_sorted_rows(decoded_df, "row", "decoded")
    ] == [b"Hello world", b"", None, None, None, None]


def test_handles_column_name_collisions_invalid_utf8_and_empty_input(
    spark, vocabulary, expected_ids
):
    # The 0xFF byte is synthetic corruption: it is not valid UTF-8.
    docs_df = documents(spark, [(1, "")], "token_ids", "decoded").withColumn(
        "text", unhex(lit("61FF")).cast("string")
    )
    result_df = decode_tokens(encode_texts(docs_df, vocabulary), vocabulary)
    assert collect_sorted_rows(result_df, "token_ids", "decoded") == [
        (expected_ids("a�"), "a�".encode())
    ]
    assert (
        decode_tokens(
            encode_texts(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
