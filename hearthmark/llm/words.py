"""Vectorized tokenization of Arrow text batches inside tasks, avoiding a Python loop over words."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

GAP, WORD, SYMBOL = 0, 1, 2
# An odd multiplier with good bit mixing: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 20


def letters(char: str) -> int:
    """Classify letters and combining marks as word characters."""
    return WORD if unicodedata.category(char)[0] in "LM" else GAP


def letters_and_digits(char: str) -> int:
    """Classify letters, combining marks and digits as word characters."""
    return WORD if unicodedata.category(char)[0] in "LMN" else GAP


def words_and_symbols(char: str) -> int:
    """Classify characters so that runs of punctuation and symbols form separate tokens."""
    return GAP if char.isspace() else letters_and_digits(char) or SYMBOL


def non_blanks(char: str) -> int:
    """Classify everything except ASCII whitespace as a word character."""
    return GAP if char in " \t\n\v\f\r" else WORD


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about a megabyte of text each, to bound the size of intermediate arrays."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(lengths) - lengths) // _SLICE_BYTES
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts)
    ).view(np.int64)


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray | int) -> np.ndarray:
    """Return the updated hashes after appending one element to each sequence."""
    mixed = hashes.view(np.uint64) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    return mixed.view(np.int64) + next_values


def find_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[indices] == values, indices, -1)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded tokens of a batch of texts, in their original order.

    Token ``i`` is ``spellings[ids[i]]`` and spans characters ``starts[i]:ends[i]`` of text ``rows[i]``.
    Text ``t`` contains tokens ``offsets[t]:offsets[t + 1]``.
    """

    spellings: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, classify_char: Callable[[str], int]) -> TokenizedTexts:
        """Tokenize texts into runs of the same character class. Null texts produce no tokens."""
        strings = texts.fill_null("").to_pylist()
        joined = " ".join(strings) + " "
        codes = code_points(joined)
        char_classes = np.zeros(int(codes.max(initial=127)) + 1, np.int8)
        alphabet = [*range(128), *np.unique(codes[codes > 127]).tolist()]
        char_classes[alphabet] = [classify_char(chr(code)) for code in alphabet]
        char_classes = char_classes.take(codes)

        bounds = np.flatnonzero(
            np.diff(char_classes, prepend=np.int8(-1), append=np.int8(-1)) != 0
        )
        encoded = np.frombuffer(f"{joined} ".encode(), np.uint8)
        byte_bounds = np.flatnonzero(encoded & 0xC0 != 0x80)[bounds]
        runs = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(byte_bounds), pa.py_buffer(encoded)
        )
        token_idx = np.flatnonzero(char_classes[bounds[:-1]] != GAP)
        tokens = runs.take(token_idx).dictionary_encode()

        text_starts = np.cumsum([0, *(len(string) + 1 for string in strings)])
        offsets = np.searchsorted(bounds[token_idx], text_starts)
        rows = np.repeat(np.arange(len(strings)), np.diff(offsets))
        starts = bounds[token_idx] - text_starts[rows]
        ends = bounds[token_idx + 1] - text_starts[rows]
        return cls(
            tokens.dictionary.cast(pa.string()),
            tokens.indices.to_numpy(),
            rows,
            starts,
            ends,
            offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return hash_texts(self.spellings)[self.ids]

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return each text's distinct shingles of ``width`` tokens as sorted hashes.

        A shorter text produces a single shingle of all its tokens, and a text without tokens produces none.
        """
        hashes = self.hashes()
        tokens_left = self.offsets[1:][self.rows] - np.arange(len(hashes))
        shingles = hashes
        for step in range(1, width):
            shingles = np.where(
                tokens_left > step,
                extend_hashes(shingles, np.roll(hashes, -step)),
                shingles,
            )
        sets = []
        for start, end in pairwise(self.offsets.tolist()):
            sorted_hashes = np.sort(
                shingles[start : min(end, max(start + 1, end - width + 1))]
            )
            sets.append(
                np.concatenate(
                    [
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    ]
                )
            )
        return sets


def preaggregate_by_key(
    tables: Iterable[pa.Table], keys: list[str], held_rows: int = 500_000
) -> Iterator[pa.RecordBatch]:
    """Sum the non-key columns by ``keys`` across consecutive tables, to send fewer rows to Spark."""

    def sum_by_key(parts: list[pa.Table]) -> list[pa.RecordBatch]:
        value_columns = [name for name in parts[0].column_names if name not in keys]
        groups = pa.concat_tables(parts).group_by(keys, use_threads=False)
        sums = groups.aggregate([(name, "sum") for name in value_columns])
        return sums.rename_columns(
            {f"{name}_sum": name for name in value_columns}
        ).to_batches(50_000)

    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) >= held_rows:
            yield from sum_by_key(buffer)
            buffer = []
    if buffer:
        yield from sum_by_key(buffer)
