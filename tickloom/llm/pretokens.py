"""Byte-level BPE encoding by segment, a span of text whose boundaries no token can cross.

The byte-level pre-tokenizer always splits where whitespace follows non-whitespace and where
punctuation follows a letter, and the two sides are tokenized independently. A text's token ids are
therefore the concatenation of its segments' ids, so each distinct segment only needs to be
tokenized once for many megabytes of text.
"""

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickloom.llm.arrays import batched, lengths_to_offsets, concat_ranges

# Texts are processed in chunks of about this many bytes. Several chunks share one dictionary.
CHUNK_BYTES = 2**20
_CHUNKS_PER_DICTIONARY = 24
_SEGMENTS_PER_CALL = 64

# Code points that a regex engine may treat as whitespace.
_WHITESPACE_CODE_POINTS = (
    *(
        0x09,
        0x0A,
        0x0B,
        0x0C,
        0x0D,
        0x1C,
        0x1D,
        0x1E,
        0x1F,
        0x20,
        0x85,
        0xA0,
        0x1680,
        0x180E,
    ),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
# Latin and Cyrillic characters that are letters in every Unicode version, and common punctuation.
_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ſЀ-џ]"
_PUNCTUATION = b'!"#$%&)*,.:;?'


def read_tokenizer(path: str | None = None) -> str:
    """Load a byte-level BPE tokenizer and return its JSON definition to ship to the executors.

    Defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``. Raises ``ValueError`` if the tokenizer
    could drop bytes or produce tokens that cross segment boundaries.
    """
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    pre_tokenizer = tokenizer.pre_tokenizer
    splits_words = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_all_bytes = tokenizer.get_vocab().keys() >= set(ByteLevel.alphabet())
    adds_only_tags = all(
        re.fullmatch(r"<[\w|/]+>", token.content) and not (token.lstrip or token.rstrip)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.normalizer is not None or not (
        splits_words and has_all_bytes and adds_only_tags
    ):
        raise ValueError(
            "the tokenizer must be byte-level, without normalizer or prefix space"
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def _build_boundary_table() -> np.ndarray:
    """Build a boundary lookup by byte class (1 whitespace, 2 punctuation) and two preceding bytes."""
    letters = re.findall(_LETTER_PATTERN, "".join(map(chr, range(0x800))))
    table = np.zeros((3, 256, 256), bool)
    table[1] = True
    for byte_class, characters, is_boundary in (
        (1, map(chr, _WHITESPACE_CODE_POINTS), False),
        (2, letters, True),
    ):
        for *prefix, last in map(str.encode, characters):
            table[byte_class, prefix[-1] if prefix else slice(None), last] = is_boundary
    return table


_BOUNDARY_TABLE = _build_boundary_table()
_BYTE_CLASSES = bytes(
    bytes([byte]).isspace() + 2 * (byte in _PUNCTUATION) for byte in range(256)
)


def _concat_texts(texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of each text."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return buffer[offsets[0] : offsets[-1]], offsets - offsets[0]


def _split_at_offsets(buffer: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), buffer
    )


def _boundary_mask(buffer: pa.Buffer) -> np.ndarray:
    """Return whether the pre-tokenizer is guaranteed to split at each position, including the end."""
    data = np.frombuffer(buffer, np.uint8)
    byte_classes = np.frombuffer(buffer.to_pybytes().translate(_BYTE_CLASSES), np.uint8)
    positions = np.flatnonzero(byte_classes > 0)
    preceding = data.take(positions - 2, mode="clip"), data.take(
        positions - 1, mode="clip"
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = _BOUNDARY_TABLE[byte_classes[positions], *preceding]
    return is_boundary


def segment(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts and return the segments and the offsets of each text's segments."""
    buffer, text_offsets = _concat_texts(texts)
    is_boundary = _boundary_mask(buffer)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _split_at_offsets(buffer, boundaries), np.searchsorted(
        boundaries, text_offsets
    )


@dataclass(frozen=True)
class EncodedChunk:
    """A chunk of texts split by ``segment``, with each segment's token id range in ``dictionary``."""

    segments: pa.Array
    bounds: np.ndarray
    dictionary: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        ids = self.dictionary[concat_ranges(self.starts, self.lengths)]
        return ids, lengths_to_offsets(self.lengths)[self.bounds]


class SegmentEncoder:
    """A per-task tokenizer that deduplicates segments before encoding them.

    With ``encode_special_tokens``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, encode_special_tokens: bool = False):
        # A task has one core, and the tokenizer's worker threads never release their memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = encode_special_tokens
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        # Printable bytes map to themselves, and the rest to code points starting at 256.
        printable = np.isin(np.arange(256), list(map(ord, ByteLevel.alphabet())))
        self._alphabet = np.where(
            printable, np.arange(256), 255 + np.cumsum(~printable)
        )

    def encode(self, text_chunks: Iterable[pa.Array]) -> Iterator[EncodedChunk]:
        """Encode chunks of non-null texts, preserving their order."""
        for group in batched(map(segment, text_chunks), _CHUNKS_PER_DICTIONARY):
            dict_encoded = pa.chunked_array(
                [segments for segments, _ in group]
            ).dictionary_encode()
            remaining = pa.chunked_array(
                [chunk.indices for chunk in dict_encoded.chunks], pa.int32()
            )
            distinct_segments = (
                dict_encoded.chunk(0).dictionary if dict_encoded else group[0][0]
            )
            ids, starts, lengths = self._encode_each(distinct_segments)
            for segments, offsets in group:
                indices = remaining[: len(segments)].to_numpy()
                remaining = remaining[len(segments) :]
                yield EncodedChunk(
                    segments, offsets, ids, starts[indices], lengths[indices]
                )

    def _encode_each(
        self, segments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of all segments, with each segment's start offset and token count."""
        is_word = pc.match_substring_regex(
            segments, f"^ ?{_LETTER_PATTERN}+$"
        ).to_numpy(False)
        words = segments.filter(is_word)
        non_words = segments.filter(~is_word)
        ids = np.fromiter(
            chain(self._word_ids(words), self._other_ids(non_words)), np.uint32
        )
        _, byte_offsets = _concat_texts(pa.concat_arrays([words, non_words]))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        indices = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        return ids, token_offsets[indices], np.diff(token_offsets)[indices]

    def _word_ids(self, words: pa.Array) -> Iterator[int]:
        """Encode plain words directly with the BPE model, since each is a single pre-token."""
        buffer, offsets = _concat_texts(words)
        code_points = self._alphabet.astype("<u2")[np.frombuffer(buffer, np.uint8)]
        mapped_text = code_points.tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        spans = pairwise(offsets.tolist())
        return (
            token.id
            for start, end in spans
            for token in tokenize(mapped_text[start:end])
        )

    def _other_ids(self, segments: pa.Array) -> Iterator[int]:
        """Encode non-word segments with the full tokenizer.

        Calls are expensive, so adjacent segments are merged where it will split them anyway.
        """
        buffer, offsets = _concat_texts(segments)
        can_merge = _boundary_mask(buffer)[offsets] & (
            np.arange(len(offsets)) % _SEGMENTS_PER_CALL > 0
        )
        for batch in batched(
            _split_at_offsets(buffer, offsets[~can_merge]).to_pylist(), 16
        ):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield from encoding.ids
