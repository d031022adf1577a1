r"""Vectorized pre-tokenization: the split that byte-level tokenizers apply to text before merging.

Pre-tokens are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``: runs of
a single character class with an optional leading space, and English contractions.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# One sample per character class: letter, number and other visible character. Anything else is whitespace.
CHAR_CLASS_SAMPLES = "a1!"
WHITESPACE_CLASS = len(CHAR_CLASS_SAMPLES)


def find_pretoken_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a byte mask of pre-token starts in UTF-8 ``data``. ``offsets`` has the text starts and the end offset."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[np.searchsorted(char_offsets, offsets)] = True

    char_classes = _classify_chars(code_points)
    is_whitespace = char_classes == WHITESPACE_CLASS
    starts = is_boundary.copy()
    starts[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    starts[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    apostrophes = np.flatnonzero(starts[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + distance]]
            matches = matches[code_points[matches + distance] == ord(letter)]
        starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True

    byte_mask = np.zeros(len(data), bool)
    byte_mask[char_offsets] = starts[:-1]
    return byte_mask


def _classify_chars(code_points: np.ndarray) -> np.ndarray:
    """Classify each distinct character with the tokenizers library, as Unicode versions differ on newer characters."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    counts = np.bincount(code_points)
    class_lookup = np.zeros(len(counts), np.uint8)
    for code_point in np.flatnonzero(counts):
        token_counts = [
            len(pre_tokenizer.pre_tokenize_str(sample + chr(code_point)))
            for sample in CHAR_CLASS_SAMPLES
        ]
        class_lookup[code_point] = (
            token_counts.index(1) if 1 in token_counts else WHITESPACE_CLASS
        )
    return class_lookup[code_points]
