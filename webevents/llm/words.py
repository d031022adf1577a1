"""Tokenize texts and compute 64-bit hashes of tokens and shingles.

The tokenizers take an Arrow array of non-null texts. They return a flat array of hashes for all texts, and the offsets
that delimit each text's hashes.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from webevents.llm.batches import (
    to_list_array,
    expand_distinct,
    lengths_to_offsets,
    offsets_to_row_indices,
)

# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Matches one character of a script written without spaces, or a run of anything but letters, marks and digits.
WORD_BREAK_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}]\p{M}*)|[^\p{L}\p{M}\p{N}]+"


def hash_whitespace_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each token."""
    return expand_distinct(
        pc.ascii_split_whitespace(pc.ascii_lower(texts)), _hash_nonempty_tokens
    )


def hash_normalized_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash alphanumeric tokens after NFKD normalization, lowercasing and splitting on punctuation."""

    def normalize_and_hash(chunks: pa.Array) -> pa.ListArray:
        normalized = pc.utf8_lower(pc.utf8_normalize(chunks, "NFKD"))
        return to_list_array(
            *hash_whitespace_tokens(
                pc.replace_substring_regex(normalized, WORD_BREAK_PATTERN, r" \1 ")
            )
        )

    return expand_distinct(pc.ascii_split_whitespace(texts), normalize_and_hash)


def hash_sequences(words: np.ndarray, shifts: Iterable[int]) -> np.ndarray:
    """For each position, combine the word hashes at the relative offsets ``shifts``, zero-padding past the end."""
    hashes = np.zeros(len(words), np.uint64)
    for shift in shifts:
        shifted = words[shift:]
        hashes[: len(shifted)] += shifted
        hashes *= HASH_MULTIPLIER
    return hashes


def hash_shingles(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash all ``width``-word shingles, keeping duplicates. A shorter text yields one, or none if it has no words."""
    word_counts = np.diff(offsets)
    padded = np.insert(words, np.repeat(offsets[1:], width - 1), 0)
    shingle_offsets = lengths_to_offsets(
        np.maximum(word_counts - width + 1, word_counts > 0)
    )
    row_indices = offsets_to_row_indices(shingle_offsets)
    starts = (
        np.arange(shingle_offsets[-1])
        + (offsets - shingle_offsets)[row_indices]
        + row_indices * (width - 1)
    )
    return hash_sequences(padded, range(width))[starts], shingle_offsets


def _hash_nonempty_tokens(words: pa.Array) -> pa.ListArray:
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_nonempty).cast(pa.binary()).to_numpy(zero_copy_only=False)
    return to_list_array(
        np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64),
        lengths_to_offsets(is_nonempty),
    )
