"""Byte-level BPE encoding and decoding using forced-boundary splitting.

If two bytes are never adjacent within any vocabulary token, no merge can join them, so the text can be split between
them before merging. The resulting fragments are encoded independently and concatenated. They are short, so thousands
of them can be merged at once as the rows of a matrix.

Results match the ``tokenizers`` library without added special tokens, truncation or padding: special tokens in the
text are encoded to their ids and preserved when decoding. No shuffle is required.
"""

import heapq
import json
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from webevents.llm.batches import (
    to_list_array,
    expand_distinct,
    flatten_to_bytes,
    flatten_list_array,
    map_texts,
    lengths_to_offsets,
)
from webevents.llm.pieces import find_pretoken_starts

# Longer fragments are merged one at a time with a heap, because matrix merging is quadratic in the fragment width.
MAX_MATRIX_WIDTH = 48

MERGED_SENTINEL = -1


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer, a few megabytes in total."""

    tokens: pa.BinaryArray
    special_ids: dict[str, int]
    byte_ids: np.ndarray
    joinable_bytes: np.ndarray
    pairs_by_rank: pd.Index
    merged_by_rank: np.ndarray

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, which only the driver needs. Reject unsupported tokenizer types."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            i: bytes(map(byte_decoder.get, token))
            for token, i in vocab.items()
            if token not in special_ids
        }
        joinable = np.zeros((256, 256), bool)
        for pair in {
            pair for token in id_to_bytes.values() for pair in pairwise(token)
        }:
            joinable[pair] = True
        id_to_bytes |= {i: token.encode() for token, i in special_ids.items()}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        return cls(
            tokens=pa.array(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
                pa.binary(),
            ),
            special_ids=special_ids,
            byte_ids=np.array(
                [vocab[char] for char in sorted(byte_decoder, key=byte_decoder.get)]
            ),
            joinable_bytes=joinable,
            pairs_by_rank=pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges],
                dtype=np.int64,
            ),
            merged_by_rank=np.array(
                [vocab[left + right] for left, right in merges], np.int64
            ),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return to_list_array(*expand_distinct(self._pieces(texts), self._encode_pieces))

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids, offsets = flatten_list_array(id_lists)
        in_vocab = (ids >= 0) & (ids < len(self.tokens))
        tokens = to_list_array(
            self.tokens.take(ids[in_vocab].astype(np.int64)),
            lengths_to_offsets(in_vocab)[offsets],
        )
        texts = [
            data.decode(errors="replace")
            for data in pc.binary_join(tokens, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())

    def fragment_starts(
        self, data: np.ndarray, pretoken_starts: np.ndarray
    ) -> np.ndarray:
        """Return the offsets in ``data`` where a pre-token starts or a boundary is forced."""
        is_start = np.ones(len(data), bool)
        is_start[1:] = ~self.joinable_bytes[data[:-1], data[1:]]
        is_start[pretoken_starts] = True
        return np.flatnonzero(is_start)

    def _pieces(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize each text. A special token is one pre-token; the text on either side is split independently."""
        data, offsets = flatten_to_bytes(texts)
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            "|".join(map(re.escape, special_tokens)).encode() or b"(?!)"
        )
        spans = [
            match.span()
            for bounds in pairwise(offsets)
            for match in special_pattern.finditer(data, *bounds)
        ]
        is_start = find_pretoken_starts(data, np.concatenate([offsets, *spans]))
        for start, stop in spans:
            is_start[start + 1 : stop] = False
        bounds = np.append(np.flatnonzero(is_start), len(data))
        pretokens = pa.Array.from_buffers(
            pa.large_binary(),
            len(bounds) - 1,
            [None, *map(pa.py_buffer, (bounds, data))],
        )
        return to_list_array(pretokens, np.searchsorted(bounds, offsets))

    def _encode_pieces(self, pretokens: pa.Array) -> pa.ListArray:
        data, offsets = flatten_to_bytes(pretokens)
        symbols = self.byte_ids[data]
        starts = self.fragment_starts(data, offsets[:-1])
        lengths = np.diff(starts, append=len(data))
        is_long = lengths > MAX_MATRIX_WIDTH
        self._merge_in_lockstep(symbols, starts[~is_long], lengths[~is_long])
        for start, length in zip(starts[is_long], lengths[is_long]):
            symbols[start : start + length] = self._merge_by_heap(
                symbols[start : start + length].tolist()
            )
        for token, special_id in self.special_ids.items():
            if (index := pretokens.index(token.encode()).as_py()) >= 0:
                symbols[offsets[index] : offsets[index + 1]] = MERGED_SENTINEL
                symbols[offsets[index]] = special_id
        keep_mask = symbols != MERGED_SENTINEL
        return to_list_array(
            symbols[keep_mask].astype(np.int32), lengths_to_offsets(keep_mask)[offsets]
        )

    def _merge_in_lockstep(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Batch fragments by width and apply each one's lowest-rank merge in place, moving it to the next batch."""
        active = starts[:0]
        for width in range(lengths.max(initial=0), 1, -1):
            active = np.concatenate([active, starts[lengths == width]])
            rows = symbols[active[:, None] + np.arange(width)]
            pairs = rows[:, :-1] << 32 | rows[:, 1:]
            # Pairs with no merge rule get rank -1, which sorts last when viewed as unsigned.
            ranks = self.pairs_by_rank.get_indexer(pairs.ravel()).reshape(pairs.shape)
            best_pos = ranks.view(np.uint64).argmin(axis=1, keepdims=True)
            rank = np.take_along_axis(ranks, best_pos, axis=1)
            active, rows, best_pos, rank = (
                values[rank[:, 0] >= 0] for values in (active, rows, best_pos, rank)
            )
            merged_rows = np.where(
                np.arange(width - 1) < best_pos, rows[:, :-1], rows[:, 1:]
            )
            np.put_along_axis(merged_rows, best_pos, self.merged_by_rank[rank], axis=1)
            symbols[active[:, None] + np.arange(width - 1)] = merged_rows
            symbols[active + width - 1] = MERGED_SENTINEL

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def push_candidate(left: int) -> None:
            if (
                left >= 0
                and next_pos[left] < end
                and (pair := get_pair_key(left)) in self.pairs_by_rank
            ):
                heapq.heappush(heap, (self.pairs_by_rank.get_loc(pair), left, pair))

        def get_pair_key(left: int) -> int:
            return symbols[left] << 32 | symbols[next_pos[left]]

        for position in range(end):
            push_candidate(position)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            if (right := next_pos[left]) < end and get_pair_key(left) == pair:
                symbols[left], symbols[right] = (
                    int(self.merged_by_rank[rank]),
                    MERGED_SENTINEL,
                )
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode ``text`` to token ids without truncation. Null or empty text produces an empty array."""
    return map_texts(vocabulary.encode, "array<int>", text)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ``ids`` to text. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
    return arrow_udf(lambda id_lists: vocabulary.decode(id_lists), "string")(ids)


def encode_for_training(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode ``text`` to a struct of its ``tokens`` and their ``decoded`` text, for round-trip validation.

    Token ids are packed as little-endian unsigned 32-bit integers, the format that data loaders memory-map.
    """

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        id_lists = vocabulary.encode(texts)
        ids, offsets = flatten_list_array(id_lists)
        packed = pa.array(
            [
                ids[start:stop].astype("<u4").tobytes()
                for start, stop in pairwise(offsets)
            ],
            pa.binary(),
        )
        return pa.StructArray.from_arrays(
            [packed, vocabulary.decode(id_lists)], ["tokens", "decoded"]
        )

    return map_texts(encode_and_decode, "tokens binary, decoded string", text)


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes keep their code point; the rest are numbered from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer, prefix space or word marks is supported"
        )
