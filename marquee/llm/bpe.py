"""Byte-level BPE encoding and decoding of whole texts with a public tokenizer file.

A text is cut into words by the tokenizer's split pattern. Each word starts as
its bytes, and neighbouring symbols are merged in the order of the vocabulary's
merge ranks. The next merge comes from a segment tree over the ranks of all
neighbouring pairs: its root names the lowest rank and, among equals, the
leftmost pair, and a merge changes at most three leaves. A word of n bytes thus
takes n log n steps, so texts without any word break stay affordable.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from marquee.llm.words import text_chunks

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A space between two visible characters always begins a word.
_PIECE_BREAK = re.compile(r"(?<=\S)(?= \S)")
# Encoded pieces kept per Python worker, to bound its memory.
REMEMBERED_PIECES = 200_000
# Texts are encoded together up to this many bytes, which bounds the pieces held at a time.
ENCODED_BYTES = 1 << 20
# Words of up to this many bytes are merged together, this many at a time.
SHORT_WORD = 64
WORDS_AT_ONCE = 20_000
_NONE = 1 << 62


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Merge ranks, token bytes and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        self.tokens = {i: bytes(letters[c] for c in text) for text, i in ids.items()}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        self.merges = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            self.merges[ids[left], ids[right]] = (rank, ids[left + right])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: text.encode() for text, i in self.special.items()}


def merge_word(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge neighbouring symbols by rank, leftmost first among equals, until none can merge."""
    n = len(symbols)
    width = 1 << (n - 1).bit_length()
    tree = [_NONE] * (2 * width)

    def leaf(i: int, j: int) -> int:
        found = merges.get((symbols[i], symbols[j]))
        return _NONE if found is None else found[0] * n + i

    for i in range(n - 1):
        tree[width + i] = leaf(i, i + 1)
    for k in range(width - 1, 0, -1):
        a, b = tree[2 * k], tree[2 * k + 1]
        tree[k] = a if a < b else b

    def update(i: int, value: int) -> None:
        k = width + i
        tree[k] = value
        while k > 1:
            other = tree[k ^ 1]
            value = value if value < other else other
            k >>= 1
            if tree[k] == value:
                break
            tree[k] = value

    following, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while (root := tree[1]) != _NONE:
        i = root % n
        j = following[i]
        symbols[i] = merges[symbols[i], symbols[j]][1]
        symbols[j] = -1
        following[i] = after = following[j]
        update(j, _NONE)
        if after < n:
            before[after] = i
            update(i, leaf(i, after))
        else:
            update(i, _NONE)
        if (prior := before[i]) >= 0:
            update(prior, leaf(prior, i))
    return [s for s in symbols if s >= 0]


class PairRanks:
    """Merge ranks of many symbol pairs at once, for merging short words together."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        pairs = np.array([(left << 32 | right, *found) for (left, right), found in merges.items()])
        self.keys, self.ranks, _ = pairs[np.argsort(pairs[:, 0])].T.copy()
        self.merged = np.zeros(len(pairs), np.int64)
        self.merged[pairs[:, 1]] = pairs[:, 2]

    def of(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Rank and place in one number, so that the least is the leftmost lowest rank."""
        keys = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at] * width + place, _NONE)


def merge_words(words: list[bytes], byte_ids: np.ndarray, ranks: PairRanks, width: int) -> list[bytes]:
    """The same merges as ``merge_word`` for words of at most ``width`` (a power of two) bytes.

    Every word has its own row and its own segment tree; each step merges one
    pair in all words that still have one. Returns packed ids.
    """
    rows, levels = len(words), width.bit_length() - 1
    lengths = np.fromiter(map(len, words), np.int64, rows)
    symbols = np.full((rows, width + 1), -1, np.int64)
    symbols[:, :width][np.arange(width) < lengths[:, None]] = byte_ids[
        np.frombuffer(b"".join(words), np.uint8)
    ]
    tree = np.full((rows, 2 * width), _NONE, np.int64)
    tree[:, width:] = ranks.of(symbols[:, :-1], symbols[:, 1:], np.arange(width), width)
    for k in range(levels):
        low = width >> (k + 1)
        tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])
    following = np.tile(np.arange(1, width + 2), (rows, 1))
    before = np.tile(np.arange(-1, width), (rows, 1))
    live = np.arange(rows)
    while len(live := live[tree[live, 1] != _NONE]):
        root = tree[live, 1]
        i = root % width
        j = following[live, i]
        after = following[live, j]
        symbols[live, i] = merged = ranks.merged[root // width]
        symbols[live, j] = -1
        following[live, i] = after
        before[live, after] = i
        prior = before[live, i]
        tree[live, width + j] = _NONE
        tree[live, width + i] = ranks.of(merged, symbols[live, after], i, width)
        left = np.where(prior < 0, -1, symbols[live, prior])
        prior = np.where(prior < 0, i, prior)
        tree[live, width + prior] = np.where(
            left < 0, tree[live, width + i], ranks.of(left, merged, prior, width)
        )
        nodes = np.stack([i, j, prior]) + width
        for _ in range(levels):
            nodes >>= 1
            tree[live, nodes] = np.minimum(tree[live, 2 * nodes], tree[live, 2 * nodes + 1])
    kept = symbols >= 0
    packed = symbols[kept].astype("<u4").tobytes()
    ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
    return [packed[a:b] for a, b in zip([0, *ends], ends)]


class Codec:
    """Encodes and decodes texts, remembering the ids of the pieces and words seen before."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(SPLIT)
        self.special = re.compile("|".join(map(re.escape, vocabulary.special)) or r"(?!)")
        self.ranks = PairRanks(vocabulary.merges)
        self.byte_ids = np.array(vocabulary.byte_ids)
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.table = [vocabulary.tokens.get(i, b"") for i in range(max(vocabulary.tokens) + 1)]

    def _learn_words(self, words: set[str]) -> None:
        by_width: dict[int, list[str]] = {}
        for word in words:
            by_width.setdefault(1 << (len(word.encode()) - 1).bit_length(), []).append(word)
        for width, some in by_width.items():
            if width <= SHORT_WORD:
                coded = [w.encode() for w in some]
                for at in range(0, len(some), WORDS_AT_ONCE):
                    part = slice(at, at + WORDS_AT_ONCE)
                    packed = merge_words(coded[part], self.byte_ids, self.ranks, width)
                    self.words.update(zip(some[part], packed))
            else:
                for word in some:
                    ids = merge_word(self.byte_ids[list(word.encode())].tolist(), self.vocabulary.merges)
                    self.words[word] = np.array(ids, "<u4").tobytes()

    def _learn(self, pieces: set[str]) -> None:
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces.clear()
        if len(self.words) > REMEMBERED_PIECES:
            self.words.clear()
        split = {piece: self.split.findall(piece) for piece in pieces - self.pieces.keys()}
        self._learn_words({w for words in split.values() for w in words} - self.words.keys())
        for piece, words in split.items():
            self.pieces[piece] = b"".join(map(self.words.__getitem__, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids as little-endian unsigned 32-bit integers; special tokens are recognised."""
        cut = []
        for text in texts:
            parts, at = [], 0
            for found in self.special.finditer(text):
                parts += [_PIECE_BREAK.split(text[at : found.start()]), found[0]]
                at = found.end()
            cut.append([*parts, _PIECE_BREAK.split(text[at:] if at else text)])
        self._learn({piece for parts in cut for part in parts[::2] for piece in part})
        special = {text: np.array([i], "<u4").tobytes() for text, i in self.vocabulary.special.items()}
        return [
            b"".join(
                special[part] if k % 2 else b"".join(map(self.pieces.__getitem__, part))
                for k, part in enumerate(parts)
            )
            for parts in cut
        ]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that form no character become U+FFFD."""
        joined = b"".join(map(self.table.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return joined.decode("utf-8", "replace")


def encode_and_decode(documents: DataFrame, tokenizer: str, keep_ids: bool = False) -> DataFrame:
    """Encode the column ``text`` of every row and decode it again.

    ``tokenizer`` is the path of a byte-level BPE file, read by the calling
    process and shipped with the tasks. Returns ``doc_id, n_tokens, ids_sha256,
    decoded_sha256`` and, with ``keep_ids``, ``token_ids`` (array of integers);
    one row for each input row, repeated rows included. A null text counts as
    the empty text, which has no tokens. Other columns are ignored.
    """
    vocabulary = Vocabulary(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for batch in batches:
            texts = batch.column("text")
            # Results are passed on chunk by chunk, so that no task holds the ids of a whole batch.
            for start, stop in text_chunks(texts, ENCODED_BYTES):
                counts, ids_sha, text_sha, all_ids = [], [], [], []
                for ids in codec.encode([t or "" for t in texts[start:stop].to_pylist()]):
                    counts.append(len(ids) // 4)
                    ids_sha.append(hashlib.sha256(ids).hexdigest())
                    text_sha.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
                    if keep_ids:
                        all_ids.append(np.frombuffer(ids, "<i4"))
                columns = [batch.column("doc_id")[start:stop], pa.array(counts, pa.int64())]
                columns += [pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if keep_ids:
                    columns.append(pa.array(all_ids, pa.list_(pa.int32())))
                    names.append("token_ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    schema += ", token_ids array<int>" if keep_ids else ""
    return documents.select("doc_id", "text").mapInArrow(run, schema)
