"""Count SentencePiece tokens per document with bounded memory usage.

Long texts are split into chunks at boundaries that no token can span: between words or, for scripts without
spaces, between two characters that never appear together in a token. Chunks are encoded in batches of similar
byte size, and each task emits only one count per text. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor

from vaultwright.llm.batches import batched, slice_by_size
from vaultwright.llm.frames import text_bytes, sanitize_text

CHUNK_BYTES = 2048
ENCODE_BATCH_BYTES = 256 << 10

# SentencePiece's whitespace symbol. A literal occurrence in the input is treated as a space.
SPACE_MARKER = "▁"

# Matches a space that follows a non-space character and is not the last byte of the text.
SAFE_BOUNDARY = re.compile(f"(?<=[^ ])(?<!{SPACE_MARKER}) (?=.)".encode(), re.DOTALL)

# Splitting inside a word requires this many characters on each side to be unchanged by normalization.
STABLE_CHARACTERS = 8


def count_tokens(
    docs: DataFrame, model_path: str, text: str = "text", piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add or replace the ``n_bytes`` (UTF-8) and ``n_tokens`` (excluding BOS/EOS tokens) columns.

    Rows are counted independently, so duplicates are preserved and empty input produces empty output.
    Null and empty texts have zero bytes and zero tokens. The model file is only needed on the driver.
    """
    counter = TokenCounter(Path(model_path).read_bytes(), piece_bytes)
    n_bytes = octet_length(text_bytes(text)).cast("bigint")
    return docs.withColumns(
        {
            "n_bytes": n_bytes,
            "n_tokens": batched(counter.count, "bigint")(sanitize_text(text)),
        }
    )


class TokenCounter:
    """Count tokens with a SentencePiece model, splitting long inputs at safe boundaries."""

    def __init__(self, model: bytes, piece_bytes: int = CHUNK_BYTES):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.piece_bytes = piece_bytes
        vocabulary = self.processor.id_to_piece(
            list(range(self.processor.get_piece_size()))
        )
        has_multiword_tokens = any(
            SPACE_MARKER in token.lstrip(SPACE_MARKER) for token in vocabulary
        )
        # Splitting drops the space at the boundary, so the model must restore it as the next chunk's dummy prefix.
        self.may_cut = (
            self.processor.normalize("a").startswith(SPACE_MARKER)
            and not has_multiword_tokens
        )
        # Without byte fallback, adjacent unknown characters would be merged into one token.
        self.may_cut_words = self.may_cut and self.processor.is_byte(
            self.processor.piece_to_id("<0x00>")
        )
        self.joined_pairs = {
            token[i : i + 2] for token in vocabulary for i in range(len(token) - 1)
        }

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        encoded = texts.cast(pa.binary()).to_pylist()
        row_indices, signs, chunks = zip(
            *((i, *term) for i, text in enumerate(encoded) for term in self.terms(text))
        )
        counts = np.zeros(len(texts), np.int64)
        for batch in slice_by_size(
            np.fromiter(map(len, chunks), np.int64), ENCODE_BATCH_BYTES
        ):
            tokens = self.processor.encode(
                [chunk.decode() for chunk in chunks[batch]], num_threads=1
            )
            np.add.at(
                counts,
                list(row_indices[batch]),
                np.multiply(signs[batch], list(map(len, tokens))),
            )
        return pa.array(counts)

    def terms(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Yield ``(sign, chunk)`` pairs whose signed token counts sum to the token count of the text."""
        for chunk in self.pieces(text):
            if self.may_cut_words and len(chunk) > 2 * self.piece_bytes:
                yield from (
                    (sign, part.encode())
                    for sign, part in self._overlapping_parts(chunk.decode())
                )
            else:
                yield 1, chunk

    def pieces(self, text: bytes) -> Iterator[bytes]:
        """Split the text at word boundaries into chunks, preserving the total token count."""
        start = 0
        while self.may_cut and (
            boundary := SAFE_BOUNDARY.search(text, start + self.piece_bytes)
        ):
            yield text[start : boundary.start()]
            start = boundary.end()
        yield text[start:]

    def _overlapping_parts(self, chunk: str) -> Iterator[tuple[int, str]]:
        """Split a chunk between characters. A span stays intact if every adjacent pair in it occurs in a token.

        The model prepends a space to each part. To isolate that space, each part starts one character before
        its split point, and the token count of that overlapping character is then subtracted.
        """
        start, end = 0, self.piece_bytes
        while end < len(chunk):
            if chunk[
                end - 1 : end + 1
            ] not in self.joined_pairs and self._is_read_as_written(chunk, end):
                yield 1, chunk[start:end]
                yield -1, chunk[end - 1]
                start, end = end - 1, end + self.piece_bytes
            else:
                end += 1
        yield 1, chunk[start:]

    def _is_read_as_written(self, chunk: str, split_index: int) -> bool:
        if {" ", SPACE_MARKER} & {chunk[split_index - 1], chunk[split_index]}:
            return False
        context = chunk[
            max(0, split_index - STABLE_CHARACTERS) : split_index + STABLE_CHARACTERS
        ]
        return self.processor.normalize(context) == f" {context}".replace(
            " ", SPACE_MARKER
        )
