import hashlib
import random
from itertools import accumulate, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import bpe, queries
from cartlake.llm.pretokenize import PreTokenizer
from cartlake.llm.texts import TextBlock
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    collect_sorted_rows,
    with_conflicting_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRE_TOKENIZER = PreTokenizer()


def create_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_same_pieces(texts):
    block = TextBlock.of(pa.array(texts, pa.string()))
    pieces = [
        piece.decode()
        for piece in block.cut_at(PRE_TOKENIZER.boundaries(block)).to_pylist()
    ]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


def test_pretokenizer_matches_regex_on_all_short_texts():
    assert_same_pieces(
        [
            "".join(chars)
            for length in range(6)
            for chars in product("'slre1! \n", repeat=length)
        ]
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("'stmdrevlSé字1²½!😀 \t\n 　\x1c\x00", max_size=40),
        min_size=1,
        max_size=5,
    )
)
def test_pretokenizer_matches_regex_on_mixed_scripts(texts):
    assert_same_pieces(texts)


def test_code_point_classification_matches_tiktoken():
    # With this vocabulary, a probe character merges with the next byte if and only if both are in the same piece.
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {
        bytes(pair): 256 + i for i, pair in enumerate(product(b"a1!", range(128, 256)))
    }
    chars = [
        chr(code_point) for code_point in [*range(128, 0xD800), *range(0xE000, 0x40000)]
    ]
    for probe in "a1!":
        text = "".join(f"{probe}{char}\n" for char in chars)
        token_ids = bpe._Encoder(ranks)(pa.array([text]))["token_ids"].flatten()
        assert token_ids.equals(
            pa.array(create_tiktoken_encoder(ranks).encode_ordinary(text), pa.int32())
        )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks):
    long_piece = "".join(random.Random(1).choices("abcdeé", k=20_000))
    texts = [*EDGE_CASE_TEXTS, long_piece, "<|endoftext|> we'll  see", "twice", "twice"]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts, ids=[*range(len(texts) - 2), None, None]),
        "token_ids",
        "DECODED",
    )
    rows = collect_sorted_rows(bpe.decode(bpe.encode(docs, ranks), ranks))
    reference_encoder = create_tiktoken_encoder(ranks)
    for row, text in zip(rows, texts, strict=True):
        expected_ids = reference_encoder.encode_ordinary(text or "")
        assert (row["token_ids"], row["decoded"], row["a.b"]) == (
            expected_ids,
            (text or "").encode(),
            "extra",
        )
        assert (
            row["token_offsets"]
            == [
                0,
                *accumulate(
                    map(len, reference_encoder.decode_tokens_bytes(expected_ids))
                ),
            ][:-1]
        )


def test_invalid_token_ids_decode_to_null(spark, ranks):
    token_id_lists = [None, [], [ranks[b"a"]], [ranks[b"a"], None], [-1], [10**6]]
    rows = collect_sorted_rows(
        bpe.decode(
            spark.createDataFrame(
                enumerate(token_id_lists), "doc_id long, token_ids array<int>"
            ),
            ranks,
        )
    )
    assert [row["decoded"] for row in rows] == [None, b"", b"a", None, None, None]


def test_invalid_utf8_bytes_become_replacement_characters(spark, ranks):
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        bpe.decode(bpe.encode(invalid_utf8_df, ranks), ranks)
        .select("decoded")
        .first()[0]
        == "a�b".encode()
    )


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, ranks):
    assert (
        bpe.decode(bpe.encode(create_documents_df(spark, []), ranks), ranks).collect()
        == []
    )
    with pytest.raises(ValueError, match="every single byte"):
        bpe.encode(create_documents_df(spark, []), {b"a": 0})


def test_corpus_encoding_matches_tiktoken_without_shuffle(spark, ranks, corpus):
    result_df = queries.token_round_trip(spark, corpus)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )
    texts = pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id")["text"]
    reference_encoder = create_tiktoken_encoder(ranks)
    for row, text in zip(
        collect_sorted_rows(result_df), texts.to_pylist(), strict=True
    ):
        expected_ids = reference_encoder.encode_ordinary(text)
        assert (row["n_tokens"], row["decoded_sha256"]) == (
            len(expected_ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        assert (
            row["ids_sha256"]
            == hashlib.sha256(",".join(map(str, expected_ids)).encode()).hexdigest()
        )
