"""Token counts that follow edits without encoding whole texts again.

A byte-pair tokenizer first splits a text into pre-tokens and encodes each by
itself.  So a text can be cut into pieces between two pre-tokens, and its
count is the sum over the pieces.  Each document keeps a segment tree over
its pieces: characters and tokens of every piece, and the token sums of all
subtrees.  An edit encodes the pieces that it touches, and as much of their
neighbours as it takes to reach a safe cut on either side, and updates the
sums on the path to the root.

Texts are cut before a single space between two letters, where the split
pattern of the tokenizer always starts a new pre-token.  A text without such
a place is one piece.  A null text has no tokens and stays null when edited.
Edits apply one after the other; positions beyond the text mean its end.
Rows are counted one by one, repeated rows alike; an empty table gives an
empty result.
"""

import base64
from collections.abc import Callable

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PIECE_CHARS = 128

_CUT = regex.compile(r"(?<=\p{L})(?= \p{L})")

TREE_TYPE = "struct<chars: array<int>, sums: array<long>>"


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """A tokenizer from the contents of a rank file (base64 token and rank on each line)."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def cut(text: str) -> list[str]:
    """Pieces of about ``PIECE_CHARS`` characters that are encoded independently."""
    pieces, start = [], 0
    while start < len(text):
        found = _CUT.search(text, start + PIECE_CHARS) if start + PIECE_CHARS < len(text) else None
        end = found.start() if found else len(text)
        pieces.append(text[start:end])
        start = end
    return pieces


class TokenTree:
    """Pieces of a text as the leaves of a binary tree; ``sums[1]`` counts all tokens."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.size = chars, max(1, 1 << (len(chars) - 1).bit_length() if chars else 1)
        self.sums = [0] * self.size + tokens + [0] * (self.size - len(tokens))
        for node in range(self.size - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    def update(self, leaf: int, tokens: int) -> None:
        change, node = tokens - self.sums[self.size + leaf], self.size + leaf
        while node:
            self.sums[node] += change
            node //= 2

    def replace(self, first: int, last: int, chars: list[int], tokens: list[int]) -> "TokenTree":
        """The tree with the leaves first to last - 1 replaced; rebuilt only if their number changes."""
        if len(chars) == last - first:
            self.chars[first:last] = chars
            for k, n in enumerate(tokens):
                self.update(first + k, n)
            return self
        leaves = self.sums[self.size:self.size + len(self.chars)]
        return TokenTree(self.chars[:first] + chars + self.chars[last:], leaves[:first] + tokens + leaves[last:])


def build_tree(text: str, count: Callable[[str], int]) -> TokenTree:
    pieces = cut(text)
    return TokenTree([len(p) for p in pieces], [count(p) for p in pieces])


def apply_edit(text: str, tree: TokenTree, start: int, end: int, new: str,
               count: Callable[[str], int]) -> tuple[str, TokenTree, int]:
    """The edited text, its tree, and how many characters were encoded."""
    start = min(max(0, start), len(text))
    end = min(max(start, end), len(text))
    edited = text[:start] + new + text[end:]
    first, begin = 0, 0
    while first < len(tree.chars) and begin + tree.chars[first] < start:
        begin += tree.chars[first]
        first += 1
    last, stop = first, begin
    while last < len(tree.chars) and (stop <= end or last == first):
        stop += tree.chars[last]
        last += 1
    shift = len(edited) - len(text)
    # Boundary context: go on until the new text can be cut on both sides.
    while first > 0 and not _CUT.match(edited, begin):
        first -= 1
        begin -= tree.chars[first]
    while last < len(tree.chars) and not _CUT.match(edited, stop + shift):
        stop += tree.chars[last]
        last += 1
    pieces = cut(edited[begin:stop + shift])
    return edited, tree.replace(first, last, [len(p) for p in pieces], [count(p) for p in pieces]), stop + shift - begin


def _counter(ranks) -> Callable[[str], int]:
    encoding = load_encoding(ranks.value)
    return lambda text: len(encoding.encode_ordinary(text))


def token_trees(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, text and ``tree`` of every document: the state that edits start from."""
    ranks = _ranks(docs.sparkSession, rank_file)

    def run(batches):
        count = _counter(ranks)
        for batch in batches:
            trees = [None if t is None else build_tree(t, count) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(
                [t and {"chars": t.chars, "sums": t.sums} for t in trees],
                pa.struct([("chars", pa.list_(pa.int32())), ("sums", pa.list_(pa.int64()))]))], ["doc_id", "text", "tree"])
    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text").mapInArrow(
        run, f"doc_id long, text string, tree {TREE_TYPE}")


def _ranks(spark: SparkSession, rank_file: str):
    with open(rank_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def count_edited(state: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, tokens before and after the edits, characters encoded for them, and characters of the edited text.

    ``state`` is the result of :func:`token_trees` with a column ``edits``, an
    array of structs (start, end, new): characters to replace, and by what.
    """
    ranks = _ranks(state.sparkSession, rank_file)
    names = ["doc_id", "n_tokens_before", "n_tokens", "n_chars_encoded", "n_chars"]

    def run(batches):
        count = _counter(ranks)
        for batch in batches:
            rows = []
            for doc_id, text, tree, edits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if text is None:
                    rows.append((doc_id, 0, 0, 0, 0))
                    continue
                leaves = len(tree["sums"]) // 2
                now = TokenTree(tree["chars"], tree["sums"][leaves:leaves + len(tree["chars"])])
                before, encoded = now.sums[1], 0
                for edit in edits or []:
                    text, now, n = apply_edit(text, now, edit["start"] or 0, edit["end"] or 0, edit["new"] or "", count)
                    encoded += n
                rows.append((doc_id, before, now.sums[1], encoded, len(text)))
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
    return state.select("doc_id", "text", "tree", "edits").mapInArrow(run, ", ".join(f"{n} long" for n in names))
