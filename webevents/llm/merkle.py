"""Merkle tree document fingerprints, with paragraphs grouped into sections under a single root.

Equal roots mean equal texts. When roots differ, sections with equal digests are skipped and only the paragraphs of the
remaining sections are compared, which locates edits without reading either text. Requires no shuffle.

A paragraph is a line plus its trailing blank lines. A section ends before a Markdown heading, or after a paragraph
whose digest meets the boundary condition. Boundaries are content-defined, so an insertion does not move later ones.

Because an entire text may be one paragraph, each paragraph also stores a 64-bit checksum per phrase to locate edits
within the paragraphs that differ. These checksums do not contribute to the root hash.
"""

import hashlib
import re
import struct
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from webevents.llm.batches import map_texts

PARAGRAPH_PATTERN = re.compile(r"[^\n]*+\n(?:[^\S\n]*+\n)*+|[^\n]+")
HEADING_PATTERN = re.compile(r"#{1,6} ")
MEAN_SECTION_PARAGRAPHS = 8

# A phrase ends at the first punctuation after its 16th character, or else after its 64th.
PHRASE_PATTERN = re.compile(r".{1,16}+[^.,;:!?。，]{0,48}+[.,;:!?。，\s]*+", re.DOTALL)
PHRASE_STRUCT_FORMAT = "<QI"

# Domain separation: each level is hashed with its own prefix byte, so text cannot be mistaken for child digests.
PARAGRAPH_MARK = b"\0"
SECTION_MARK = b"\1"
ROOT_MARK = b"\2"

_PARAGRAPHS_TYPE = pa.list_(
    pa.struct({"digest": pa.binary(), "n_chars": pa.int64(), "phrases": pa.binary()})
)
_SECTIONS_TYPE = pa.list_(
    pa.struct({"digest": pa.binary(), "paragraphs": _PARAGRAPHS_TYPE})
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
TREE_TYPE = pa.struct({"root": pa.string(), "sections": _SECTIONS_TYPE})
DIFF_TYPE = pa.struct(
    {"likeness": pa.float64(), "removed": _SPANS_TYPE, "added": _SPANS_TYPE}
)

TREE_BATCH_SIZE = 256

# (digest, length in code points, children). Phrase nodes omit the children.
Node = tuple
Span = tuple[int, int]


def build_merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of the full ``text``, with ``root`` as its fingerprint. Null text is treated as empty."""
    return map_texts(
        lambda texts: pa.array(map(_build_tree, texts.to_pylist()), TREE_TYPE),
        from_arrow_type(TREE_TYPE),
        text,
    )


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Return a struct with the similarity (``likeness``) of two trees and their diff, or null if either is null.

    ``removed`` and ``added`` are half-open code point ranges in the old and new text. Everything outside them is
    unchanged, and a moved paragraph counts as both removed and added. ``likeness`` is the unchanged fraction of both
    texts: 1 only for identical texts, and 0 if they have no phrase in common.
    """

    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        batches = (
            slice(start, start + TREE_BATCH_SIZE)
            for start in range(0, len(old_trees), TREE_BATCH_SIZE)
        )
        pairs = (
            pair
            for batch in batches
            for pair in zip(old_trees[batch].to_pylist(), new_trees[batch].to_pylist())
        )
        return pa.array(
            [
                old_tree and new_tree and _diff_trees(old_tree, new_tree)
                for old_tree, new_tree in pairs
            ],
            DIFF_TYPE,
        )

    return arrow_udf(compare, from_arrow_type(DIFF_TYPE))(old, new)


def _build_tree(text: str) -> dict:
    chunks = [[]]
    for paragraph in PARAGRAPH_PATTERN.findall(text):
        if HEADING_PATTERN.match(paragraph):
            chunks.append([])
        digest = _digest(PARAGRAPH_MARK, paragraph.encode())
        chunks[-1].append(
            {
                "digest": digest,
                "n_chars": len(paragraph),
                "phrases": _pack_phrases(paragraph),
            }
        )
        if digest[0] % MEAN_SECTION_PARAGRAPHS == 0:
            chunks.append([])
    sections = [
        {"digest": _parent(SECTION_MARK, chunk), "paragraphs": chunk}
        for chunk in chunks
        if chunk
    ]
    return {"root": _parent(ROOT_MARK, sections).hex(), "sections": sections}


def _pack_phrases(paragraph: str) -> bytes:
    phrases = PHRASE_PATTERN.findall(paragraph)
    return b"".join(
        [
            struct.pack(
                PHRASE_STRUCT_FORMAT, xxh3_64_intdigest(phrase.encode()), len(phrase)
            )
            for phrase in phrases
        ]
    )


def _digest(prefix: bytes, data: bytes) -> bytes:
    return hashlib.sha256(prefix + data).digest()


def _parent(prefix: bytes, children: list[dict]) -> bytes:
    return _digest(prefix, b"".join(child["digest"] for child in children))


def _diff_trees(old: dict, new: dict) -> dict:
    if old["root"] == new["root"]:
        return {"likeness": 1.0, "removed": [], "added": []}
    sides = _get_section_nodes(old), _get_section_nodes(new)
    edits = list(
        _iter_edit_spans(sides, (0, 0), (_get_paragraph_nodes, _get_phrase_nodes))
    )
    removed, added = (
        [edit[side] for edit in edits if edit[side][0] < edit[side][1]]
        for side in (0, 1)
    )
    edited_chars = sum(end - start for start, end in removed + added)
    total_chars = sum(node[1] for side in sides for node in side)
    return {
        "likeness": 1 - edited_chars / total_chars,
        "removed": removed,
        "added": added,
    }


def _get_section_nodes(tree: dict) -> list[Node]:
    return [
        (
            section["digest"],
            sum(paragraph["n_chars"] for paragraph in section["paragraphs"]),
            section["paragraphs"],
        )
        for section in tree["sections"]
    ]


def _get_paragraph_nodes(sections: list[Node]) -> list[Node]:
    return [
        (child["digest"], child["n_chars"], child["phrases"])
        for _, _, children in sections
        for child in children
    ]


def _get_phrase_nodes(paragraphs: list[Node]) -> list[Node]:
    return list(
        struct.iter_unpack(
            PHRASE_STRUCT_FORMAT, b"".join(packed for _, _, packed in paragraphs)
        )
    )


def _iter_edit_spans(
    sides: Sequence[list[Node]],
    starts: Sequence[int],
    child_getters: Sequence[Callable[[list[Node]], list[Node]]],
) -> Iterator[list[Span]]:
    """Yield the old and new span of each edit between two node lists, recursing only into subtrees that differ."""
    offsets = [
        list(accumulate([node[1] for node in side], initial=start))
        for side, start in zip(sides, starts)
    ]
    for gaps in _iter_unmatched_ranges(*sides):
        spans = [
            (offset[gap.start], offset[gap.stop]) for offset, gap in zip(offsets, gaps)
        ]
        if child_getters and all(gaps):
            children = [
                child_getters[0](side[gap.start : gap.stop])
                for side, gap in zip(sides, gaps)
            ]
            yield from _iter_edit_spans(
                children, [start for start, _ in spans], child_getters[1:]
            )
        else:
            yield spans


def _iter_unmatched_ranges(
    old: list[Node], new: list[Node]
) -> Iterator[tuple[range, range]]:
    """Yield the old and new index ranges of unmatched nodes, in order."""
    old_start = new_start = 0
    for old_index, new_index in [*_match_nodes(old, new), (len(old), len(new))]:
        if old_index > old_start or new_index > new_start:
            yield range(old_start, old_index), range(new_start, new_index)
        old_start = old_index + 1
        new_start = new_index + 1


def _match_nodes(old: list[Node], new: list[Node]) -> list[tuple[int, int]]:
    """Pair equal digests in order of occurrence and return the longest increasing subsequence of index pairs."""
    indices_by_digest = defaultdict(deque)
    for new_index, node in enumerate(new):
        indices_by_digest[node[0]].append(new_index)
    tails, chains = [], [None]
    for old_index, node in enumerate(old):
        if indices := indices_by_digest.get(node[0]):
            new_index = indices.popleft()
            length = bisect_left(tails, new_index)
            tails[length : length + 1] = [new_index]
            chains[length + 1 : length + 2] = [(chains[length], old_index, new_index)]
    pairs, chain = [], chains[-1]
    while chain:
        chain, *pair = chain
        pairs.append(tuple(pair))
    return pairs[::-1]
