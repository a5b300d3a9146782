"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document has a segment tree. Its leaves are short runs of pre-token segments, and every node
stores the character and token counts of its subtree, so the root holds the totals. An edit looks up
the affected leaves by character offset, with one character of context on either side because it may
invalidate the boundary between two leaves. Only those leaves are re-encoded, and only their
ancestors' sums change. The count always matches encoding the edited text from scratch.

A tree is stored as two array columns in heap order: node 1 is the root and node i has children 2i
and 2i + 1. Store them alongside the text to apply any number of later edits.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
    iter_text_chunks,
    iter_text_slices,
)
from tickloom.llm.frames import make_batch_udf, sanitize_text, with_struct_fields
from tickloom.llm.pretokens import (
    CHUNK_BYTES,
    EncodedChunk,
    SegmentEncoder,
    read_tokenizer,
)

EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"
_TREE_SCHEMA = "n_tokens long, char_sums array<int>, token_sums array<int>"
_SEGMENTS_PER_LEAF = 16

Leaves = tuple[list[int], list[int]]
Edit = tuple[int, int, str]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build a binary sum tree in heap order, zero-padding the leaves to a power of two."""
    level = leaves + [0] * ((1 << max(len(leaves) - 1, 0).bit_length()) - len(leaves))
    nodes = level
    while len(level) > 1:
        level = [left + right for left, right in zip(level[::2], level[1::2])]
        nodes = level + nodes
    return [0, *nodes]


@dataclass
class _SumTree:
    chars: list[int]
    tokens: list[int]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf at or nearest a character position."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, first: int, last: int, leaves: Leaves) -> None:
        """Replace leaves ``first`` through ``last`` (zero-based, inclusive) and update the sums."""
        for sums, values in zip((self.chars, self.tokens), leaves):
            leaf_offset = len(sums) // 2
            padding = last + 1 - first - len(values)
            low = leaf_offset + first
            high = leaf_offset + last
            if padding < 0:
                # The new leaves do not fit, so rebuild the tree, reusing the other leaves' counts.
                sums[:] = _build_sum_tree(
                    [*sums[leaf_offset:low], *values, *filter(None, sums[high + 1 :])]
                )
                continue
            sums[low : high + 1] = values + [0] * padding
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


@dataclass
class _LeafRange:
    """Leaves ``first`` through ``last``, covering the character range ``[start, stop)``."""

    first: int
    last: int
    start: int
    stop: int
    edits: list[Edit]


def _build_leaves(
    chunk: EncodedChunk, capacity: np.ndarray | int = 0
) -> Iterator[Leaves]:
    """Yield the per-leaf character and token counts of each text.

    A text is packed into at most ``capacity`` leaves unless that would more than double their size.
    """
    segment_counts = np.diff(chunk.bounds)
    leaf_counts = -(-segment_counts // _SEGMENTS_PER_LEAF)
    leaf_counts = np.where(
        leaf_counts <= 2 * capacity, np.minimum(leaf_counts, capacity), leaf_counts
    )
    text_indices = np.repeat(np.arange(len(segment_counts)), leaf_counts)
    leaf_indices = concat_ranges(np.zeros_like(leaf_counts), leaf_counts)
    starts = (
        chunk.bounds[text_indices]
        + leaf_indices * segment_counts[text_indices] // leaf_counts[text_indices]
    )
    char_counts = np.add.reduceat(
        pc.utf8_length(chunk.segments).to_numpy(), starts
    ).tolist()
    token_counts = np.add.reduceat(chunk.lengths, starts).tolist()
    offsets = lengths_to_offsets(leaf_counts).tolist()
    return (
        (char_counts[low:high], token_counts[low:high])
        for low, high in zip(offsets, offsets[1:])
    )


def _tree_columns(trees: Sequence[_SumTree]) -> dict[str, pa.Array]:
    return {
        "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
        "char_sums": pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
        "token_sums": pa.array([tree.tokens for tree in trees], pa.list_(pa.int32())),
    }


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and a segment tree (``char_sums``, ``token_sums``) for each full ``text``.

    Null and empty texts have 0 tokens. Rows are processed independently, so there is no shuffle,
    and duplicate rows and null ids need no special handling. Existing columns with the same names
    are overwritten. Empty input returns an empty DataFrame.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in SegmentEncoder(tokenizer_json).encode(
            iter_text_chunks(batches, CHUNK_BYTES)
        ):
            trees = [
                _SumTree(_build_sum_tree(char_counts), _build_sum_tree(token_counts))
                for char_counts, token_counts in _build_leaves(chunk)
            ]
            yield to_struct_array(**_tree_columns(trees))

    return with_struct_fields(
        docs, make_batch_udf(_TREE_SCHEMA, build_trees)(sanitize_text("text"))
    )


def _normalize_edits(edits: list[dict | None] | None, text_length: int) -> list[Edit]:
    """Convert edits to sorted, non-overlapping ranges clipped to the text bounds."""
    valid_edits = [edit for edit in edits or () if edit and edit["start"] is not None]
    normalized, last_end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], last_end), text_length)
        last_end = min(max(edit["start"] + (edit["length"] or 0), start), text_length)
        normalized.append((start, last_end, edit["replacement"] or ""))
    return normalized


def _find_edited_ranges(tree: _SumTree, edits: Sequence[Edit]) -> list[_LeafRange]:
    ranges: list[_LeafRange] = []
    leaf_offset = len(tree.chars) // 2
    for edit in edits:
        (first, start), (last, last_start) = tree.leaf_at(edit[0] - 1), tree.leaf_at(
            edit[1]
        )
        if not ranges or first - leaf_offset > ranges[-1].last:
            ranges.append(
                _LeafRange(first - leaf_offset, first - leaf_offset, start, start, [])
            )
        ranges[-1].last, ranges[-1].stop = (
            last - leaf_offset,
            last_start + tree.chars[last],
        )
        ranges[-1].edits.append(edit)
    return ranges


def _apply_text_edits(text: str, start: int, stop: int, edits: Sequence[Edit]) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += text[start:edit_start], replacement
        start = edit_end
    return "".join([*parts, text[start:stop]])


def _edit_rows(rows: pa.StructArray, encoder: SegmentEncoder) -> pa.StructArray:
    sum_columns = (
        rows.field(name).to_numpy(False) for name in ("char_sums", "token_sums")
    )
    trees, texts, updates = [], [], []
    for text, edits, char_sums, token_sums in zip(
        rows.field("text").to_pylist(), rows.field("edits").to_pylist(), *sum_columns
    ):
        edits = _normalize_edits(edits, len(text))
        texts.append(_apply_text_edits(text, 0, len(text), edits))
        if char_sums is None or token_sums is None or char_sums[1] != len(text):
            tree = _SumTree(_build_sum_tree([]), _build_sum_tree([]))
            text = ""
            edits = [(0, 0, texts[-1])]
        else:
            tree = _SumTree(char_sums.tolist(), token_sums.tolist())
        # Process right to left so a range that grows does not shift the remaining ranges.
        for leaf_range in reversed(_find_edited_ranges(tree, edits)):
            new_text = _apply_text_edits(
                text, leaf_range.start, leaf_range.stop, leaf_range.edits
            )
            updates.append((len(trees), leaf_range, new_text))
        trees.append(tree)

    capacity = np.array(
        [leaf_range.last + 1 - leaf_range.first for _, leaf_range, _ in updates],
        np.int64,
    )
    (chunk,) = encoder.encode(
        [pa.array([new_text for *_, new_text in updates], pa.string())]
    )
    reencoded_chars = np.zeros(len(rows), np.int64)
    for (row_index, leaf_range, new_text), leaves in zip(
        updates, _build_leaves(chunk, capacity)
    ):
        trees[row_index].replace(leaf_range.first, leaf_range.last, leaves)
        reencoded_chars[row_index] += len(new_text)
    return to_struct_array(
        text=pa.array(texts), **_tree_columns(trees), reencoded_chars=reencoded_chars
    )


def apply_edits(
    docs: DataFrame, edits: Column, tokenizer_path: str | None = None
) -> DataFrame:
    """Edit ``count_tokens`` output: update ``text``, tree and count, and add ``reencoded_chars``.

    ``edits`` has type ``EDITS_SCHEMA``. Each edit replaces ``length`` code points at ``start``, a
    zero-based offset into the input text. Ranges are clipped to the text bounds and to the end of
    the previous edit; edits with the same start apply in the order given. A null list, edit or
    start is a no-op, a null length is treated as 0, and a null replacement or text as empty. Rows
    whose tree is null or does not match the text length are fully re-encoded. Use the same
    tokenizer that built the trees.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def edit_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = SegmentEncoder(tokenizer_json)
        for batch in batches:
            for row_slice in iter_text_slices(batch.field("text"), CHUNK_BYTES):
                yield _edit_rows(batch[row_slice], encoder)

    udf_input = F.struct(
        sanitize_text("text").alias("text"),
        edits.cast(EDITS_SCHEMA).alias("edits"),
        "char_sums",
        "token_sums",
    )
    schema = f"text string, {_TREE_SCHEMA}, reencoded_chars long"
    return with_struct_fields(docs, make_batch_udf(schema, edit_batches)(udf_input))
