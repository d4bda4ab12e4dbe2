"""Byte-level BPE encoding and decoding without a shuffle.

Each block of texts is pre-tokenized into pieces with vectorized operations. Only distinct pieces are converted to
Python objects, and merges run only for pieces that the task has not already cached.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from cartlake.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    segment_sums,
    to_list_array,
)
from cartlake.llm.columns import quoted_col, with_struct_fields
from cartlake.llm.pair_merging import PairMerger
from cartlake.llm.pretokenize import PreTokenizer
from cartlake.llm.texts import BLOCK_BYTES, TextBlock, make_block_udf

_ENCODED_SCHEMA = "token_ids array<int>, token_offsets array<int>"


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], text_column: str = "text"
) -> DataFrame:
    """Tokenize `docs`, adding `token_ids` and `token_offsets` (the UTF-8 byte offset at which each token starts).

    The offsets map any slice of ids to the corresponding slice of text. `ranks` must contain all 256 single bytes.
    There are no special tokens. Null or empty text yields no tokens, invalid UTF-8 is replaced with U+FFFD, and text
    is never truncated. Rows are encoded independently, so duplicates are preserved.
    """
    encode_udf = make_block_udf(_Encoder(ranks), _ENCODED_SCHEMA, 2 * BLOCK_BYTES)
    return with_struct_fields(
        docs, encode_udf(make_valid_utf8(quoted_col(text_column)))
    )


def decode(
    df: DataFrame, ranks: Mapping[bytes, int], ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a `decoded` column, which is binary because a slice of ids may split a character.

    An empty list yields empty bytes. The result is null if the list is null or contains a null or an id not in `ranks`.
    """
    return with_struct_fields(
        df,
        make_block_udf(_Decoder(ranks), "decoded binary")(
            quoted_col(ids_column).cast("array<int>")
        ),
    )


def round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], text_column: str = "text"
) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""
    encoder = _Encoder(ranks)
    decoder = _Decoder(ranks)

    def encode_and_decode(column: pa.Array) -> dict:
        encoded = encoder(column)
        return encoded | decoder(encoded["token_ids"])

    round_trip_udf = make_block_udf(
        encode_and_decode, f"{_ENCODED_SCHEMA}, decoded binary", 2 * BLOCK_BYTES
    )
    return with_struct_fields(
        docs, round_trip_udf(make_valid_utf8(quoted_col(text_column)))
    )


class _Encoder:
    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary must have a token for every single byte"
            )
        self._splitter = PreTokenizer()
        self._merger = PairMerger(ranks)
        self._token_bytes = np.diff(TextBlock.of(_tokens_by_id(ranks)).offsets)

    def __call__(self, column: pa.Array) -> dict:
        texts = TextBlock.of(column)
        boundaries = self._splitter.boundaries(texts)
        pieces = texts.cut_at(boundaries).dictionary_encode()
        ids, piece_offsets = from_list_array(
            self._merger.ids_of(pieces.dictionary).take(pieces.indices)
        )
        ids = ids.to_numpy()
        row_offsets = piece_offsets[np.searchsorted(boundaries, texts.offsets)]
        byte_offsets = lengths_to_offsets(self._token_bytes.take(ids))[:-1] - np.repeat(
            texts.offsets[:-1], np.diff(row_offsets)
        )
        return {
            "token_ids": to_list_array(ids, row_offsets),
            "token_offsets": to_list_array(byte_offsets.astype(np.int32), row_offsets),
        }


class _Decoder:
    def __init__(self, ranks: Mapping[bytes, int]):
        self._tokens = _tokens_by_id(ranks)

    def __call__(self, column: pa.Array) -> dict:
        ids, row_offsets = from_list_array(column)
        ids = ids.fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        token_block = TextBlock.of(tokens)
        has_unknown_id = (
            segment_sums(tokens.is_null().to_numpy(zero_copy_only=False), row_offsets)
            > 0
        )
        indices = pa.array(
            np.arange(len(column)),
            mask=has_unknown_id | column.is_null().to_numpy(zero_copy_only=False),
        )
        return {
            "decoded": token_block.cut_at(token_block.offsets[row_offsets]).take(
                indices
            )
        }


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
        pa.large_binary(),
    )
