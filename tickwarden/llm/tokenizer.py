"""Batched byte-pair encoding (BPE) that matches the output of the `tokenizers` library.

Texts are split into pieces at boundaries that no token can cross, and each distinct piece is encoded once. Plain
words, which make up nearly all pieces, use vectorised merges in NumPy. The rest fall back to the library, which
handles Unicode, whitespace and special tokens.
"""

import json
import os
from collections.abc import Iterable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickwarden.llm.text_bytes import (
    split_at_offsets,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    repair_utf8,
)
from tickwarden.storage.files import Location

# Larger batches benefit more from word deduplication. A batch of this size uses about 100 MB of memory.
ENCODING_BATCH_BYTES = 4 << 20

# Latin-1 and basic Cyrillic letters, whose category, composition and lowercasing are stable across Unicode versions.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿА-я]{1,60}$"
_POSITION_BITS = 7
_NO_MERGE = 1 << 23
_PROBE_TEXT = (
    "The Über-café's  3.14 résumés,\nNext line.\n\n  Привет, 世界! a\tb it 's; Naïve  "
)


def _build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _build_byte_mask(
    chain(range(ord("A"), ord("Z") + 1), range(ord("a"), ord("z") + 1))
)
_MAY_START_PIECE = _build_byte_mask(b" \n.,")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the tokenizer's path under `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Load a `BulkTokenizer` (a few megabytes) from a local path or Hadoop URI and broadcast it to the executors."""
    tokenizer_json = (
        Location(spark, path).read_text()
        if "://" in path
        else Path(path).read_text(encoding="utf-8")
    )
    return spark.sparkContext.broadcast(BulkTokenizer(tokenizer_json))


class BulkTokenizer:
    """A byte-level BPE tokenizer that splits on whitespace and punctuation, built from `tokenizers` JSON."""

    def __init__(self, tokenizer_json: str):
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        self.special_tokens = {
            i: token.content
            for i, token in self._library.get_added_tokens_decoder().items()
        }
        model = json.loads(tokenizer_json)["model"]
        vocabulary = model["vocab"]
        alphabet = _build_byte_alphabet()
        word_suffix = model.get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or not all(
            char in vocabulary and char + word_suffix in vocabulary for char in alphabet
        ):
            raise ValueError("only byte-level BPE tokenizers are supported")

        self._id_of_byte = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._id_of_last_byte = np.array(
            [vocabulary[char + word_suffix] for char in alphabet], np.int32
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs_by_rank = pa.array(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in merges], pa.int64()
        )
        self._merged_id = np.array([vocabulary[a + b] for a, b in merges], np.int32)

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, token))
            for token, i in vocabulary.items()
            if i not in self.special_tokens
        }
        id_to_bytes |= {i: token.encode() for i, token in self.special_tokens.items()}
        self._token_bytes = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

        self._lower_cases = self.encode_text("A") == self.encode_text("a")
        self._drops_blanks = self.encode_text(" a") == self.encode_text("a")
        splits_special_tokens = _MAY_START_PIECE[
            list("".join(self.special_tokens.values()).encode())
        ].any()
        if splits_special_tokens or self.encode(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() != self.encode_text(_PROBE_TEXT):
            raise ValueError(
                "only tokenizers that split at white space and punctuation are supported"
            )
        self.is_lossless = (
            b"".join(self.spell(np.array(self.encode_text(_PROBE_TEXT))))
            == _PROBE_TEXT.encode()
        )

    def encode_text(self, text: str) -> list[int]:
        """Encode a single text to token IDs by calling the `tokenizers` library directly."""
        return self._library.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to a list of token IDs. `texts` must not contain nulls."""
        data, text_starts = flatten_bytes(texts)
        piece_offsets = _find_piece_offsets(data, text_starts)
        pieces = split_at_offsets(
            data, piece_offsets, pa.large_string()
        ).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(piece_offsets, text_starts)), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self._token_bytes) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        data, token_starts = flatten_bytes(
            self._token_bytes.take(
                np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
            )
        )
        texts = split_at_offsets(
            data,
            token_starts[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def spell(self, ids: np.ndarray) -> list[bytes]:
        """Return the raw bytes for each token ID."""
        return self._token_bytes.take(ids).to_pylist()

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_idx = np.flatnonzero(is_plain)
        fallback_idx = np.flatnonzero(~is_plain)
        id_chunks, index_chunks = self._merge_words(pieces.take(plain_idx))
        fallback_pieces = repair_utf8(pieces.take(fallback_idx)).to_pylist()
        id_chunks.append(
            pa.array(map(self.encode_text, fallback_pieces), pa.list_(pa.int32()))
        )
        inverse_order = np.empty(len(pieces), np.int64)
        inverse_order[
            np.concatenate(
                [*(plain_idx[word_idx] for word_idx in index_chunks), fallback_idx]
            )
        ] = np.arange(len(pieces))
        return (
            pa.chunked_array(id_chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(inverse_order)
        )

    def _merge_words(
        self, words: pa.Array
    ) -> tuple[list[pa.ListArray], list[np.ndarray]]:
        """Repeatedly apply each word's lowest-rank merge. Return token IDs and indices of the words finished per pass."""
        words = pc.utf8_ltrim(words, " ") if self._drops_blanks else words
        data, offsets = flatten_bytes(
            pc.utf8_lower(words) if self._lower_cases else words
        )
        lengths = np.diff(offsets)
        word_idx = np.arange(len(words))
        last_byte_idx = offsets[1:] - 1
        symbols = self._id_of_byte[data]
        symbols[last_byte_idx] = self._id_of_last_byte[data[last_byte_idx]]
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        ranks[last_byte_idx] = _NO_MERGE
        id_chunks, index_chunks = [], []
        while len(word_idx):
            starts = lengths_to_offsets(lengths)[:-1]
            best_merge = np.minimum.reduceat(
                ranks << _POSITION_BITS | concat_ranges(0, lengths).astype(np.int32),
                starts,
            )
            is_done = best_merge >> _POSITION_BITS == _NO_MERGE
            drop_mask = np.repeat(is_done, lengths)
            id_chunks.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(lengths[is_done]), symbols[drop_mask]
                )
            )
            index_chunks.append(word_idx[is_done])

            best_merge = best_merge[~is_done]
            starts = starts[~is_done]
            lengths = lengths[~is_done] - 1
            word_idx = word_idx[~is_done]
            position = best_merge & (1 << _POSITION_BITS) - 1
            merge_idx = starts + position
            symbols[merge_idx], ranks[merge_idx], drop_mask[merge_idx + 1] = (
                self._merged_id[best_merge >> _POSITION_BITS],
                _NO_MERGE,
                True,
            )
            idx_with_prev = merge_idx[position > 0]
            idx_with_next = merge_idx[position < lengths - 1]
            ranks[idx_with_prev - 1] = self._ranks(
                symbols[idx_with_prev - 1], symbols[idx_with_prev]
            )
            ranks[idx_with_next] = self._ranks(
                symbols[idx_with_next], symbols[idx_with_next + 2]
            )
            symbols = symbols[~drop_mask]
            ranks = ranks[~drop_mask]
        return id_chunks, index_chunks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = pc.index_in(left.astype(np.int64) << 32 | right, self._pairs_by_rank)
        return ranks.fill_null(_NO_MERGE).to_numpy(zero_copy_only=False, writable=True)


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, otherwise the next unused code point."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]


def _find_piece_offsets(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return offsets that no token crosses: text and whitespace starts, and between letters and periods, commas or newlines."""
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    candidates = np.flatnonzero(_MAY_START_PIECE[data])
    prev3, prev2, prev1, current, following = (padded[candidates + k] for k in range(5))
    # In UTF-8, non-ASCII whitespace has lead byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
    follows_non_whitespace = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[
        candidates[np.where(current <= 0x20, follows_non_whitespace, _IS_LETTER[prev1])]
    ] = True
    is_boundary[
        candidates[follows_non_whitespace & (current == 0x0A) & _IS_LETTER[following]]
        + 1
    ] = True
    is_boundary[text_starts] = True
    return np.flatnonzero(is_boundary)
