"""Incremental token counting that applies edits without re-encoding the whole text.

BPE merges never cross a pre-token boundary, so a text's count is the sum over chunks of whole
pre-tokens. Each document stores a segment tree of character and token sums over these chunks. An edit
locates its chunks by the character sums, re-encodes only those chunks, and updates their ancestors.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_sort, collect_set, struct

from hearthmark.llm.frames import map_texts
from hearthmark.operators.joins import LookupTable

# The standard byte-level BPE pre-tokeniser, with a separate case for trailing whitespace.
PRE_TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+$|\s+(?!\S)|\s+"""
# Its lookahead overflows the stack on a million spaces, so split long texts where it would stop: before
# the last character of a whitespace run. Unlike Python, it does not treat U+001C to U+001F as whitespace.
_LONG_TEXT_CHARS = 10_000
_BEFORE_LAST_WHITESPACE = re.compile(
    r"(?<=[^\S\x1c-\x1f])(?=[^\S\x1c-\x1f][\S\x1c-\x1f])"
)
# Pre-token boundaries that depend only on the two adjacent characters.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[,.;:/、。，])")
_TREE_COLUMNS = ("char_sums", "token_sums")
_COUNTED_SCHEMA = (
    "text string, n_tokens bigint, char_sums array<int>, token_sums array<int>"
)
_EDITED_SCHEMA = (
    f"{_COUNTED_SCHEMA}, tokens_before bigint, n_edits int, reencoded_chars bigint"
)


def _split_into_chunks(text: str, min_chars: int) -> list[str]:
    """Split text at pre-token boundaries; all chunks but the last have at least ``min_chars`` characters."""
    chunks, start = [], 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY.search(text, start + min_chars)
        end = boundary.start() if boundary else len(text)
        chunks.append(text[start:end])
        start = end
    return chunks


def _build_segment_tree(leaves: list[int]) -> list[int]:
    """Build a list-backed segment tree rooted at 1, where node ``i`` sums nodes ``2i`` and ``2i + 1``."""
    capacity = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * capacity + leaves + [0] * (capacity - len(leaves))
    for node in range(capacity - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


@dataclass
class TokenSegmentTree:
    """A text with segment trees over the character and token counts of its chunks."""

    text: str
    char_sums: list[int]
    token_sums: list[int]
    count: Callable[[str], int]
    run_chars: int

    @classmethod
    def of(
        cls, text: str, count: Callable[[str], int], chunk_size: int
    ) -> TokenSegmentTree:
        """Build a tree by encoding the whole text chunk by chunk."""
        chunks = _split_into_chunks(text, chunk_size)
        return cls(
            text,
            _build_segment_tree([*map(len, chunks)]),
            _build_segment_tree([*map(count, chunks)]),
            count,
            chunk_size,
        )

    @property
    def tokens(self) -> int:
        """The number of tokens in the text."""
        return self.token_sums[1]

    def edit(self, start: int, end: int, replacement: str) -> int:
        """Replace a range, clamped to the text, and return the number of re-encoded characters.

        The region includes one extra character on each side so that its outer boundaries remain safe.
        """
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        (first_leaf, first_offset), (last_leaf, last_offset) = self._leaf_at(
            start - 1
        ), self._leaf_at(end)
        region = (
            self.text[first_offset:start]
            + replacement
            + self.text[end : last_offset + self.char_sums[last_leaf]]
        )
        self.text = self.text[:start] + replacement + self.text[end:]

        num_leaves = last_leaf - first_leaf + 1
        chars_per_leaf = len(region) // num_leaves + 1
        chunks = _split_into_chunks(
            region,
            chars_per_leaf if chars_per_leaf <= 2 * self.run_chars else self.run_chars,
        )
        chunks += [""] * (num_leaves - len(chunks))
        self.char_sums = _replace_leaves(
            self.char_sums, first_leaf, last_leaf, [*map(len, chunks)]
        )
        self.token_sums = _replace_leaves(
            self.token_sums, first_leaf, last_leaf, [*map(self.count, chunks)]
        )
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position``, clamped to the text, and its chunk's start offset."""
        position = min(max(position, 0), len(self.text) - 1)
        node, start = 1, 0
        while 2 * node < len(self.char_sums):
            node *= 2
            if position >= start + self.char_sums[node]:
                node, start = node + 1, start + self.char_sums[node]
        return node, start


def _replace_leaves(
    sums: list[int], first: int, last: int, values: list[int]
) -> list[int]:
    """Replace a range of leaves and update their ancestors, rebuilding only if the values do not fit."""
    if len(values) > last - first + 1:
        leaves = sums[len(sums) // 2 : first] + values + sums[last + 1 :]
        return _build_segment_tree([leaf for leaf in leaves if leaf])
    sums[first : last + 1] = values
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using a byte-level BPE vocabulary. Special tokens are encoded as ordinary text."""

    rank_file: bytes
    run_chars: int = 256

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, chunk_size: int = 256
    ) -> TokenCounter:
        """Load a rank file from any Spark-readable path, by default the 50k vocabulary in ``$TOKENIZER_DIR``."""
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.tiktoken"
        )
        return cls(
            bytes(spark.read.format("binaryFile").load(path).first().content),
            chunk_size,
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        entries = map(bytes.split, self.rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "ranks", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        parts = (
            _BEFORE_LAST_WHITESPACE.split(text)
            if len(text) > _LONG_TEXT_CHARS
            else [text]
        )
        return sum(map(len, map(self._encoding.encode_ordinary, parts)))

    def index(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``text``, ``n_tokens`` and tree (``char_sums``, ``token_sums``).

        Null and empty texts have no tokens. Other columns are ignored.
        """
        unedited = docs.selectExpr(
            "doc_id", "text", "CAST(NULL AS array<int>) AS edits"
        )
        return self.apply_edits(unedited).select(
            "doc_id", "text", "n_tokens", *_TREE_COLUMNS
        )

    def apply_edits(self, docs: DataFrame) -> DataFrame:
        """Apply each row's ``edits``, an array of (start, end, replacement), in order.

        Segment trees from ``index`` or an earlier call are reused; missing trees are built first.
        The result has the columns of ``index`` for the edited text, plus ``tokens_before``, ``n_edits``
        and ``reencoded_chars``. Positions are zero-based character offsets into the text after the
        previous edit. A null start skips the edit, a null end makes it an insertion, and a null
        replacement makes it a deletion. A null text stays null.
        """
        has_tree = all(
            dict(docs.dtypes).get(name) == "array<int>" for name in _TREE_COLUMNS
        )
        tree_exprs = [
            name if has_tree else f"CAST(NULL AS array<int>) AS {name}"
            for name in _TREE_COLUMNS
        ]
        broadcast_counter = docs.sparkSession.sparkContext.broadcast(
            TokenCounter(self.rank_file, self.run_chars)
        )

        def edit_batch(batch: pa.RecordBatch) -> dict[str, list]:
            edited = [
                broadcast_counter.value._edit(**row)
                for row in batch.drop_columns("doc_id").to_pylist()
            ]
            return {name: [row[name] for row in edited] for name in edited[0]}

        return map_texts(
            docs.selectExpr("doc_id", "text", "edits", *tree_exprs),
            ["doc_id"],
            _EDITED_SCHEMA,
            edit_batch,
        )

    def _edit(
        self,
        text: str | None,
        edits: list | None,
        char_sums: list | None,
        token_sums: list | None,
    ) -> dict:
        if text and char_sums and token_sums:
            tree = TokenSegmentTree(
                text, char_sums, token_sums, self.count, self.run_chars
            )
        else:
            tree = TokenSegmentTree.of(text or "", self.count, self.run_chars)
        tokens_before = tree.tokens
        edits = [
            edit
            for edit in edits or []
            if text is not None and edit and edit["start"] is not None
        ]
        reencoded_chars = sum(
            tree.edit(edit["start"], edit["end"] or 0, edit["replacement"] or "")
            for edit in edits
        )
        return {
            "text": None if text is None else tree.text,
            "n_tokens": tree.tokens,
            "char_sums": tree.char_sums,
            "token_sums": tree.token_sums,
            "tokens_before": tokens_before,
            "n_edits": len(edits),
            "reencoded_chars": reencoded_chars,
        }


def with_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add a sorted ``edits`` array column from an edit log (doc_id, edit_no, start, end, replacement)."""
    sorted_edits = array_sort(
        collect_set(struct("edit_no", "start", "end", "replacement"))
    )
    return LookupTable.of(
        edits.groupBy("doc_id").agg(sorted_edits.alias("edits"))
    ).join(docs.drop("edits"), ["doc_id"], "left")
