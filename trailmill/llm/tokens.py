"""Tokenise whole texts with a `tokenizers` vocabulary file.

A byte-level BPE never merges across the space before a word, and words repeat heavily in a corpus. Texts are
therefore split at those spaces, and each Python worker encodes a distinct word once and caches the result.
"""

import json
import os
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from trailmill.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_string_bytes,
    flatten_lists,
    chunk_by_size,
    iter_text_slices,
    with_text_columns,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_BYTES_PER_CALL = 2048
_MEMO_BYTES = 80 << 20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_SPACE_BEFORE_WORD = re.compile(
    rb" (?![%b])[0-9A-Za-z\x80-\xff]" % bytes(_MULTIBYTE_SPACE_LEAD_BYTES)
)


def with_token_columns(
    docs: DataFrame,
    kernel: Callable[[RaggedArray], Sequence],
    schema: str,
    vocabulary: str | None = None,
) -> DataFrame:
    """Add the columns that `kernel` computes from the token ids of each `text`, with no special tokens added.

    `vocabulary` is a file on the driver, by default `byte_bpe_50k.json` in `$TOKENIZER_DIR`. As in
    `tokenizers`, a special token that appears literally in a text is encoded as that token's id.
    """
    path = Path(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text("utf-8")}
    )

    def compute_columns(texts: pa.Array) -> Sequence:
        # Cache the encoder in the broadcast value, which a worker reuses across tasks.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        return kernel(tokenizer_broadcast.value["encoder"].encode(texts))

    return with_text_columns(docs, compute_columns, schema)


def with_token_count(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add or replace `n_tokens`, which is 0 for a null or empty text."""
    return with_token_columns(
        docs, lambda ids: [ids.sizes], "n_tokens BIGINT", vocabulary
    )


class Encoder:
    """Produces the same ids as `Tokenizer.encode`, using a per-word cache when the vocabulary allows it."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_before_words(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._memo = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.uint32())}
        ).empty_table()

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._by_word:
            ids = [self._encode(text) for text in texts.to_pylist()]
            return RaggedArray(
                np.concatenate(ids),
                sizes_to_offsets([len(text_ids) for text_ids in ids]),
            )
        ids, sizes = [], np.zeros(len(texts), np.int64)
        for rows, text_slice in iter_text_slices(texts, cut=_SPACE_BEFORE_WORD):
            slice_ids = self._encode_by_word(text_slice)
            ids.append(slice_ids.items)
            sizes[rows] += slice_ids.sizes
        return RaggedArray(np.concatenate(ids), sizes_to_offsets(sizes))

    def _encode_by_word(self, texts: pa.Array) -> RaggedArray:
        words = _pretokenize(texts)
        dict_encoded = words.items.dictionary_encode()
        ids = flatten_lists(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return RaggedArray(ids.items.to_numpy(), ids.bounds[words.bounds])

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding any cache misses.

        The cache stops growing when full, by which point it holds the frequent words.
        """
        cache_hits = pa.table(
            {"at": pc.index_in(self._memo["word"], words), "ids": self._memo["ids"]}
        ).drop_null()
        row_idx = np.full(len(words), -1)
        row_idx[cache_hits["at"].to_numpy()] = np.arange(len(cache_hits))
        new_words = words.filter(row_idx < 0)
        row_idx[row_idx < 0] = len(cache_hits) + np.arange(len(new_words))
        new_ids = self._encode_words(new_words)
        if self._memo.nbytes < _MEMO_BYTES and len(new_words):
            self._memo = pa.concat_tables(
                [self._memo, pa.table({"word": new_words, "ids": new_ids})]
            )
        return pa.concat_arrays([*cache_hits["ids"].chunks, new_ids]).take(row_idx)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, then split the ids by word using each token's byte length."""
        data, offsets = concat_string_bytes(words)
        required_splits = offsets[:-1][
            ~_word_boundary_mask(data, offsets)[offsets[:-1]]
        ]
        batch_offsets = np.union1d(
            required_splits,
            offsets[
                [
                    0,
                    *(
                        stop
                        for _, stop in chunk_by_size(np.diff(offsets), _BYTES_PER_CALL)
                    ),
                ]
            ],
        ).tolist()
        encoded_batches = [
            self._encode(data[start:stop].decode())
            for start, stop in zip(batch_offsets, batch_offsets[1:])
        ]
        ids = np.concatenate([np.zeros(0, np.uint32), *encoded_batches])
        return pa.ListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets).astype(
                np.int32
            ),
            ids,
        )


def _splits_before_words(definition: dict) -> bool:
    """Return whether this is a plain byte-level BPE that is lossless and splits before each word's leading space."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    has_plain_added_tokens = all(
        re.fullmatch(r"[<\[][!-~]*", token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition["added_tokens"]
    )
    return (
        (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"), model["type"])
        == ("ByteLevel", True, "BPE")
        and not (definition["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and has_plain_added_tokens
    )


def _word_boundary_mask(data: bytes, at: np.ndarray) -> np.ndarray:
    """Return a byte mask of the spaces followed by a word in the same string. `at` holds the string offsets."""
    starts_word = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
    starts_word[_MULTIBYTE_SPACE_LEAD_BYTES] = False
    values = np.frombuffer(data + b"\0\0", np.uint8)
    is_boundary = values[:-1] == ord(" ")
    space_idx = np.flatnonzero(is_boundary)
    is_boundary[space_idx] = starts_word[values[space_idx + 1]]
    is_boundary[at[at > 0] - 1] = False
    return is_boundary


def _pretokenize(texts: pa.Array) -> RaggedArray:
    data, text_offsets = concat_string_bytes(texts)
    is_boundary = _word_boundary_mask(data, text_offsets)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return RaggedArray(words, np.searchsorted(word_offsets, text_offsets))
