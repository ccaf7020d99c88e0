"""Token features for sequence tagging: word hashes and prefixes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwarden.llm.text_bytes import Words, repair_utf8

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_PREFIX_BYTES = (4, 5, 6)
N_FEATURE_TEMPLATES = 1 + len(_PREFIX_BYTES)


def extract_token_features(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the lowercased alphanumeric tokens and a matrix of 64-bit features with one column per token.

    The features are the word hash and the 4-, 5- and 6-byte prefixes, which let a model generalise to other forms
    of the word. If a word is shorter than the prefix length, the whole word is used.
    """
    normalised = pc.replace_substring_regex(
        repair_utf8(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    words = Words(pc.utf8_lower(normalised), _IS_WORD_BYTE)
    leading_bytes = words.heads()
    prefixes = [
        leading_bytes & np.uint64((1 << 8 * n) - 1) | np.uint64(n << 56)
        for n in _PREFIX_BYTES
    ]
    return words, np.stack([words.hashes(), *prefixes]).view(np.int64)


def match_features(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return a boolean mask, shaped like `features`, marking the entries that are in `targets`."""
    is_match = pc.is_in(features.ravel(), pa.array(targets, pa.int64()))
    return is_match.to_numpy(zero_copy_only=False).reshape(features.shape)


def tags_to_spans(
    words: Words, is_tagged: np.ndarray, **token_scores: np.ndarray
) -> pa.ListArray:
    """Merge each text's consecutive tagged tokens into code point spans, with the maximum of each named score per span."""
    tagged_idx = np.flatnonzero(is_tagged)
    text_idx = np.searchsorted(words.offsets, tagged_idx, side="right") - 1
    is_first = np.diff(tagged_idx + text_idx, prepend=-2) != 1
    first_tokens = tagged_idx[is_first]
    last_tokens = tagged_idx[np.roll(is_first, -1)]
    text_idx = text_idx[is_first]
    fields = {
        "start": words.code_points(words.starts[first_tokens], text_idx).astype(
            np.int32
        ),
        "end": words.code_points(
            words.starts[last_tokens] + words.lengths[last_tokens], text_idx
        ).astype(np.int32),
        **{
            name: np.maximum.reduceat(values[tagged_idx], np.flatnonzero(is_first))
            for name, values in token_scores.items()
        },
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(words.offsets))), spans
    )
