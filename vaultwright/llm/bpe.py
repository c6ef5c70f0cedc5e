"""Byte-level BPE encoding and decoding that matches the ``tokenizers`` library for the same tokenizer file.

Texts are split into chunks before spaces, and each task deduplicates and caches chunks to avoid re-encoding them.
Merging is implemented in this package (see ``merge_tree``). There is no shuffle, and only the driver needs the file.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Tokenizer

from vaultwright.llm.batches import (
    batched,
    build_binary_array,
    build_list_array,
    flatten_binary,
    ids_to_bytes,
    value_lengths,
    sizes_to_offsets,
)
from vaultwright.llm.frames import sanitize_text
from vaultwright.llm.merge_tree import REMOVED_ID, MergeTable

ENCODE_BATCH_SIZE = 4 << 20
DECODE_BATCH_SIZE = 1 << 20
REMEMBERED_BYTES = 4 << 20

# The word pattern built into the ByteLevel pre-tokenizer, applied when ``use_regex`` is enabled.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Latin, Greek, Cyrillic and general punctuation, whose character classes are stable across Unicode versions in use.
# Chunks containing any other character fall back to the slower regex engine in ``tokenizers``.
SAFE_UNICODE_PATTERN = r"^[\x{0}-\x{52F}\x{2000}-\x{206F}]*$"

# The UTF-8 lead bytes of all whitespace characters.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

# Vocabularies map these bytes to the code points of the same value, and all other bytes to U+0100 and up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CODE_POINT_TO_UNPRINTABLE_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 0x100)
)

# Prefix that distinguishes special tokens from regular words. This byte never occurs in valid UTF-8.
SPECIAL_TOKEN_MARKER = b"\xff"


def encode(
    docs_df: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids"
) -> DataFrame:
    """Encode ``text`` into the token id column ``ids``, replacing it if it exists. No special tokens are added.

    Each row is encoded independently and without truncation, so duplicate rows are preserved. Null and empty
    texts produce an empty array. A special token string within a text is encoded as that token.
    """
    encoder = Encoder(Vocabulary(tokenizer_path))
    return docs_df.withColumn(
        ids,
        batched(encoder.encode, "array<int>", ENCODE_BATCH_SIZE)(sanitize_text(text)),
    )


def decode(
    docs_df: DataFrame, tokenizer_path: str, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode ``ids``, including special tokens, into the ``text`` column, replacing it if it exists.

    Null and unknown ids are skipped, a null array is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = Decoder(Vocabulary(tokenizer_path))
    ids_or_empty = coalesce(ids, array().cast("array<int>"))
    return docs_df.withColumn(
        text, batched(decoder.decode, "string", DECODE_BATCH_SIZE)(ids_or_empty)
    )


def round_trip(
    docs_df: DataFrame, tokenizer_path: str, text: str = "text"
) -> DataFrame:
    """Add each text's token ``ids``, serialized as little-endian uint32 values, and the text ``decoded`` from them.

    The results match :func:`encode` followed by :func:`decode`, and replace existing columns of the same names.
    Both steps run in one Python worker, so each task loads the vocabulary once and transfers the ids once.
    """
    vocabulary = Vocabulary(tokenizer_path)
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids_to_bytes(ids), decoder.decode(ids)], ["ids", "decoded"]
        )

    result_df = docs_df.withColumn(
        "ids",
        batched(encode_and_decode, "ids binary, decoded string")(sanitize_text(text)),
    )
    return result_df.withColumns(
        {field: col("ids")[field] for field in ("ids", "decoded")}
    )


class Vocabulary:
    """A parsed tokenizer file. Unsupported settings that would affect the output raise ``ValueError``."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizers = (config["pre_tokenizer"] or {}).get(
            "pretokenizers", [config["pre_tokenizer"]]
        )
        match pre_tokenizers:
            case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
                self.word_pattern = BYTE_LEVEL_SPLIT_PATTERN
            case [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]:
                self.word_pattern = pattern
            case _:
                raise ValueError(f"{path} has a pre-tokenizer that isn't supported")
        added_token_options = ("single_word", "lstrip", "rstrip", "normalized")
        unsupported = [
            *(
                option
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
                if model.get(option)
            ),
            *(
                option
                for token in config["added_tokens"]
                for option in added_token_options
                if token[option]
            ),
            *({model["type"]} - {"BPE"}),
            *({config["decoder"]["type"]} - {"ByteLevel"} if config["decoder"] else ()),
        ]
        if unsupported:
            raise ValueError(
                f"{path} uses what isn't supported: {', '.join(unsupported)}"
            )

        self.ids: dict[str, int] = model["vocab"]
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.pairs = [
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in model["merges"]
        ]
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.decodes_bytes = config["decoder"] is not None
        self.text_rules = json.dumps(
            {
                **config,
                "added_tokens": [],
                "model": {**model, "vocab": {}, "merges": []},
            }
        )

    def byte_ids(self, suffix: str) -> np.ndarray:
        """Return the token id of each of the 256 bytes, with ``suffix`` appended to its token."""
        byte_to_code_point = {
            byte: code_point
            for code_point, byte in CODE_POINT_TO_UNPRINTABLE_BYTE.items()
        }
        return np.array(
            [
                self.ids[chr(byte_to_code_point.get(byte, byte)) + suffix]
                for byte in range(256)
            ]
        )

    def merges(self) -> MergeTable:
        # Deduplicate pairs, keeping the rank of the last occurrence.
        pairs = reversed(dict.fromkeys(reversed(self.pairs)))
        ids = self.ids
        rules = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int64,
        )
        if rules.max(initial=0) >= REMOVED_ID:
            raise ValueError(f"ids must be below {REMOVED_ID}")
        return MergeTable(rules.reshape(-1, 3))


class Encoder:
    """Encodes texts by splitting them into chunks, pre-tokenizing uncached chunks and applying BPE to uncached words."""

    def __init__(self, vocabulary: Vocabulary):
        self.merges = vocabulary.merges()
        self.inner_ids = vocabulary.byte_ids("")
        self.final_ids = vocabulary.byte_ids(vocabulary.word_end)
        self.special_ids = vocabulary.special_ids
        self.text_rules = vocabulary.text_rules
        self.word_pattern = regex.compile(vocabulary.word_pattern)
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self.starts_word = np.ones(256, bool)
        self.starts_word[
            [*WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)]
        ] = False
        sample_words = self.word_pattern.findall("a a 1 1 . . a . 1 a")
        self.may_cut = not any(
            " " in word[1:] for word in sample_words
        ) and " " not in "".join(special_tokens)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = flatten_binary(texts)
        chunk_offsets = self._cuts(data, offsets)
        return _concat_lists(
            self._chunk_ids(build_binary_array(data, chunk_offsets)),
            np.searchsorted(chunk_offsets, offsets),
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the chunk offsets: text boundaries, plus spaces guaranteed to start a word within the same text."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.may_cut:
            space_positions = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[space_positions] = self.starts_word[data[space_positions + 1]]
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        chunks = chunks.cast(pa.string())
        fast_path_mask = pc.match_substring_regex(chunks, SAFE_UNICODE_PATTERN)
        for token in self.special_ids:
            fast_path_mask = pc.and_not(
                fast_path_mask, pc.match_substring(chunks, token)
            )
        normalizer = self._rules.normalizer
        find_words = self.word_pattern.findall
        normalize = normalizer.normalize_str if normalizer else str
        words = [
            (
                find_words(normalize(chunk))
                if use_fast_path
                else self._words_by_library(chunk, normalize)
            )
            for chunk, use_fast_path in zip(
                chunks.to_numpy(False).tolist(), fast_path_mask.to_numpy(False).tolist()
            )
        ]
        ids = self._word_ids(pa.array(list(chain.from_iterable(words)), pa.binary()))
        return _concat_lists(
            ids, sizes_to_offsets(np.fromiter(map(len, words), np.int64))
        )

    def _words_by_library(
        self, chunk: str, normalize: Callable[[str], str]
    ) -> list[bytes]:
        words = []
        for part in self.special_pattern.split(chunk):
            if part in self.special_ids:
                words.append(SPECIAL_TOKEN_MARKER + part.encode())
            else:
                words += [
                    _token_to_bytes(word)
                    for word, _ in self._rules.pre_tokenizer.pre_tokenize_str(
                        normalize(part)
                    )
                ]
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_binary(words)
        symbols = self.inner_ids[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self.final_ids[data[last_positions]]
        return build_list_array(*self.merges.apply(symbols, offsets))

    @cached_property
    def _rules(self) -> Tokenizer:
        return Tokenizer.from_str(self.text_rules)

    @cached_property
    def _chunk_ids(self) -> _EncodingCache:
        return _EncodingCache(self._encode_chunks, {})

    @cached_property
    def _word_ids(self) -> _EncodingCache:
        special_entries = {
            SPECIAL_TOKEN_MARKER + token.encode(): [token_id]
            for token, token_id in self.special_ids.items()
        }
        return _EncodingCache(self._encode_words, special_entries)


class Decoder:
    """Decodes token ids into text. If the tokenizer file defines no decoder, tokens are joined with spaces."""

    def __init__(self, vocabulary: Vocabulary):
        self.decodes_bytes = vocabulary.decodes_bytes
        to_bytes = _token_to_bytes if self.decodes_bytes else str.encode
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in vocabulary.ids.items()
        }
        id_to_bytes |= {
            token_id: token.encode()
            for token, token_id in vocabulary.special_ids.items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Return the decoded text for each list of token ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.spellings) - 1
        tokens = self.spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = sizes_to_offsets(value_lengths(ids))
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                sizes_to_offsets(tokens.is_valid().to_numpy(False))[offsets],
            )
        texts = pc.binary_join(
            build_list_array(tokens, offsets), b"" if self.decodes_bytes else b" "
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


class _EncodingCache:
    """Encodes each distinct byte string once per batch and caches the earliest seen, which include the common ones."""

    def __init__(
        self,
        encode_fn: Callable[[pa.Array], pa.ListArray],
        initial_entries: dict[bytes, list[int]],
    ):
        self.work_out = encode_fn
        self.known = pa.array(list(initial_entries), pa.binary())
        self.ids = pa.array(list(initial_entries.values()), pa.list_(pa.int32()))

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        num_cached = len(self.known)
        dict_array = pa.concat_arrays([self.known, strings]).dictionary_encode()
        ids = pa.concat_arrays(
            [self.ids, self.work_out(dict_array.dictionary[num_cached:])]
        )
        num_retained = np.searchsorted(
            value_lengths(dict_array.dictionary).cumsum(), REMEMBERED_BYTES
        )
        self.known, self.ids = dict_array.dictionary[:num_retained], ids[:num_retained]
        return ids.take(dict_array.indices[num_cached:])


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    return build_list_array(
        lists.flatten(), sizes_to_offsets(value_lengths(lists))[group_offsets]
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(CODE_POINT_TO_UNPRINTABLE_BYTE).encode("latin-1")
