"""Encode and decode text with byte-level BPE, producing the same token IDs as the ``tokenizers`` library.

Each batch of texts is pre-tokenized into pieces, :mod:`hexloom.llm.merge_trees` applies merges to the distinct
pieces, and the results are concatenated per text. IDs are stored in ``token_ids``, a binary column of little-endian
uint32 values, so Spark avoids per-token overhead and training data loaders can memory-map it directly.
"""

import json
import os
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from hexloom.functions.sql import let
from hexloom.llm.merge_trees import ABSORBED, Merges, merge_pieces
from hexloom.llm.pieces import character_classes, find_piece_offsets
from hexloom.llm.tasks import (
    Batches,
    Columns,
    binary_array,
    flatten_bytes,
    map_batches,
    strings,
    slice_by_text_size,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_BYTES = 4

_ID_TYPE = np.dtype("<u4")
_BATCH_TEXT_BYTES = 2 << 20

# Bytes that map to themselves in byte-level vocabularies; the rest map to code points starting at U+0100.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += (
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, dropout, word marks or stripping"
        )


def _concat_by_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the values between each pair of consecutive offsets into one binary value."""
    data, value_offsets = flatten_bytes(values)
    return binary_array(data, value_offsets[offsets])


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer. At a few megabytes, like its source file, it is small enough to broadcast."""

    byte_ids: np.ndarray
    merges: Merges
    specials: dict[bytes, int]
    spellings: pa.Array
    classes: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, defaulting to :data:`DEFAULT_VOCABULARY` in ``$TOKENIZER_DIR``."""
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )
        _check_supported(config)
        token_to_id = config["model"]["vocab"]
        extra_code_points = count(0x100)
        alphabet = [
            chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
            for byte in range(0x100)
        ]
        unicode_to_byte = {
            ord(character): byte for byte, character in enumerate(alphabet)
        }
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: token.translate(unicode_to_byte).encode("latin-1", "ignore")
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: content for content, token_id in special_tokens.items()
        }
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        return cls(
            byte_ids=np.array(
                [token_to_id[character] for character in alphabet], dtype=np.int32
            ),
            merges=Merges(
                pd.Index(
                    [
                        token_to_id[left] << 32 | token_to_id[right]
                        for left, right in merge_pairs
                    ],
                    dtype=np.int64,
                ),
                np.array([token_to_id[left + right] for left, right in merge_pairs]),
            ),
            specials=special_tokens,
            spellings=pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 2)
                ],
                pa.binary(),
            ),
            classes=character_classes(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token IDs."""
        data, text_offsets = flatten_bytes(texts)
        piece_offsets = find_piece_offsets(
            data, text_offsets, self.classes, self.specials
        )
        pieces = binary_array(data, piece_offsets).dictionary_encode()
        dictionary_bytes, dictionary_offsets = flatten_bytes(pieces.dictionary)
        tokens = self.byte_ids[dictionary_bytes]
        merge_pieces(tokens, dictionary_offsets, self.merges)
        for piece_index in np.flatnonzero(
            pc.is_in(pieces.dictionary, pa.array(list(self.specials), pa.binary()))
        ):
            tokens[
                dictionary_offsets[piece_index] : dictionary_offsets[piece_index + 1]
            ] = ABSORBED
            tokens[dictionary_offsets[piece_index]] = self.specials[
                pieces.dictionary[piece_index].as_py()
            ]
        token_positions = np.flatnonzero(tokens != ABSORBED)
        encoded_pieces = binary_array(
            tokens[token_positions].astype(_ID_TYPE),
            ID_BYTES * token_positions.searchsorted(dictionary_offsets),
        )
        return _concat_by_offsets(
            encoded_pieces.take(pieces.indices),
            piece_offsets.searchsorted(text_offsets),
        )

    def decode(self, token_ids: pa.Array) -> list[str]:
        """Decode each sequence of packed token IDs to text."""
        data, offsets = flatten_bytes(token_ids)
        if (offsets % ID_BYTES).any():
            raise ValueError(f"Token ids take {ID_BYTES} bytes each")
        token_bytes = self.spellings.take(
            np.minimum(data.view(_ID_TYPE), len(self.spellings) - 1)
        )
        return strings(_concat_by_offsets(token_bytes, offsets // ID_BYTES))


def _encode(batches: Batches, vocabulary: Broadcast) -> Columns:
    for batch in batches:
        for chunk in slice_by_text_size(batch, "text", _BATCH_TEXT_BYTES):
            yield chunk["doc_id"], vocabulary.value.encode(chunk["text"])


def _decode(batches: Batches, vocabulary: Broadcast) -> Columns:
    for batch in batches:
        yield *batch.columns, vocabulary.value.decode(batch["token_ids"])


def encode(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize (``doc_id``, ``text``) rows into (``doc_id``, ``token_ids``) without a shuffle.

    No tokens are added, and there is no truncation or padding. Special token strings map to their token IDs.
    Null text produces no tokens. Null document IDs and duplicate rows pass through, and other columns are ignored.
    Long texts are encoded in full, and empty input returns no rows.
    """
    broadcast_vocabulary = documents_df.sparkSession.sparkContext.broadcast(vocabulary)
    texts_df = documents_df.selectExpr("bigint(doc_id) AS doc_id", "text")
    return map_batches(
        texts_df, _encode, "doc_id long, token_ids binary", broadcast_vocabulary
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode (``doc_id``, ``token_ids``) rows, returning both columns and the decoded ``text``.

    Special tokens are decoded to their strings, unknown token IDs are skipped, and invalid UTF-8 is replaced with
    U+FFFD. Null ``token_ids`` produce empty text, and long sequences are decoded in full. Null document IDs and
    duplicate rows pass through, empty input returns no rows, and other columns are ignored.
    """
    broadcast_vocabulary = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)
    tokens_df = encoded_df.selectExpr("bigint(doc_id) AS doc_id", "token_ids")
    return map_batches(
        tokens_df,
        _decode,
        "doc_id long, token_ids binary, text string",
        broadcast_vocabulary,
    )


def unpack_token_ids(token_ids: str) -> str:
    """Return a SQL expression that unpacks binary token IDs into an array of integers."""
    big_endian_bytes = ", ".join(
        f"substring(packed, {ID_BYTES} * i + {byte_position}, 1)"
        for byte_position in range(ID_BYTES, 0, -1)
    )
    placeholder_array = f"array_repeat(0, int(length(packed) div {ID_BYTES}))"
    return let(
        "packed",
        token_ids,
        f"transform({placeholder_array}, (unused, i) -> bigint(conv(hex(concat({big_endian_bytes})), 16, 10)))",
    )
