"""Count tokens of documents that keep changing, without encoding them anew.

A text is split into pre-tokens, which a byte-pair tokenizer encodes one by one. Runs of
pre-tokens are the leaves of a binary tree whose nodes hold the characters and tokens
below them. An edit descends to the leaves it touches; these and just enough text around
them are split and encoded again, and the sums above them are updated. The tree travels
with its document as a column, so that counts go on from where the last edit left them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Split pattern of the byte-level rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPLIT = regex.compile(PATTERN)
# A pre-token depends on at most this many characters after its end.
LOOKAHEAD = 2
LEAF = 64
EDITS = "array<struct<start:int,end:int,text:string>>"


class PieceCounts(dict):
    """Tokens of each pre-token, remembered up to a bound."""

    def __init__(self, ranks: bytes) -> None:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})

    def __missing__(self, piece: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[piece] = n = len(self.encoding.encode_ordinary(piece))
        return n


class TokenTree:
    """Characters and tokens of a text, summed over a binary tree of its pre-token runs.

    Node i has the children 2i and 2i + 1; the leaves are the second half of the arrays.
    """

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens, self.size = chars, tokens, len(chars) // 2

    @classmethod
    def of(cls, text: str, counts: PieceCounts) -> TokenTree:
        pieces = SPLIT.findall(text)
        runs = [pieces[i : i + LEAF] for i in range(0, len(pieces), LEAF)]
        size = 1 << max(0, len(runs) - 1).bit_length()
        empty = [0] * (size - len(runs))
        chars = [0] * size + [sum(map(len, r)) for r in runs] + empty
        tokens = [0] * size + [sum(map(counts.__getitem__, r)) for r in runs] + empty
        for i in range(size - 1, 0, -1):
            chars[i], tokens[i] = chars[2 * i] + chars[2 * i + 1], tokens[2 * i] + tokens[2 * i + 1]
        return cls(chars, tokens)

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position``, and where the leaf begins."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def set_leaf(self, node: int, chars: int, tokens: int) -> None:
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def replace(self, text: str, start: int, end: int, new: str, counts: PieceCounts) -> tuple[str, int]:
        """Replace ``text[start:end]``; returns the new text and how many characters were encoded again."""
        first, begin = self.leaf_at(max(0, start - LOOKAHEAD))
        last, last_begin = self.leaf_at(end)
        border = last_begin + self.chars[last]  # in the old text
        changed, shift = text[:start] + new + text[end:], len(new) - (end - start)
        at, tokens = begin, 0
        for piece in SPLIT.finditer(changed, begin):
            # From a border on which old and new pre-tokens agree, all that follows is as before.
            while border + shift < at and last < 2 * self.size - 1:
                last += 1
                border += self.chars[last]
            if at == border + shift:
                break
            at = piece.end()
            tokens += counts[piece[0]]
        while border + shift < at and last < 2 * self.size - 1:
            last += 1
            border += self.chars[last]
        for leaf in range(first + 1, last + 1):
            self.set_leaf(leaf, 0, 0)
        self.set_leaf(first, at - begin, tokens)
        return changed, at - begin


def ranks_file(path: str | None) -> bytes:
    """A file of byte-pair ranks; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def _map_rows(docs: DataFrame, ranks: str | None, inputs: list[str], outputs: str, change) -> DataFrame:
    """``docs`` with the columns ``outputs`` set to ``change(counts, *inputs)``, row by row."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks_file(ranks))
    types = {name: kind for name, kind in (c.split(" ", 1) for c in outputs.split(", "))}
    typed = docs.select("*", *[F.lit(None).cast(t).alias(f"new {c}") for c, t in types.items()])
    rest = [c for c in docs.columns if c not in types]
    schema = typed.select(*[f"`{c}`" for c in rest], *[F.col(f"`new {c}`").alias(c) for c in types]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(shared.value)
        for batch in batches:
            made = [change(counts, *row) for row in zip(*(batch.column(c).to_pylist() for c in inputs), strict=True)]
            arrow = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
            new = [pa.array([m[i] for m in made], arrow[t]) for i, t in enumerate(types.values())]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], *new], [*rest, *types])

    return docs.mapInArrow(run, schema)


def count_tokens(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``docs`` plus ``n_tokens`` and the tree (``tree_chars``, ``tree_tokens``). A null text is empty."""
    def build(counts: PieceCounts, text: str | None) -> tuple:
        tree = TokenTree.of(text or "", counts)
        return tree.tokens[1], tree.chars, tree.tokens

    return _map_rows(docs, ranks, ["text"], "n_tokens long, tree_chars array<int>, tree_tokens array<int>", build)


def apply_edits(counted: DataFrame, ranks: str | None = None) -> DataFrame:
    """Apply the column ``edits`` to counted documents, in order, and bring their counts up to date.

    An edit replaces the characters ``start`` to ``end`` of the text as the edits before it
    left it; positions beyond the text mean its end, null ones its start, a null ``text``
    deletes. ``n_encoded`` tells how many characters had to be encoded again.
    """
    def change(counts: PieceCounts, text: str | None, chars: list[int], tokens: list[int], edits: list[dict] | None) -> tuple:
        text, tree, encoded = text or "", TokenTree(chars, tokens), 0
        for edit in edits or []:
            start = min(max(edit["start"] or 0, 0), len(text))
            end = min(max(edit["end"] or 0, start), len(text))
            text, n = tree.replace(text, start, end, edit["text"] or "", counts)
            encoded += n
        return text, tree.tokens[1], tree.chars, tree.tokens, encoded

    outputs = "text string, n_tokens long, tree_chars array<int>, tree_tokens array<int>, n_encoded long"
    return _map_rows(counted, ranks, ["text", "tree_chars", "tree_tokens", "edits"], outputs, change)
