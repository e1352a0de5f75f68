"""Byte-level BPE by a deterministic automaton that reads tokens.

The automaton accepts exactly the token sequences that the merges of a vocabulary
produce. It starts as one state with an arc for every byte. Each merge of two
tokens then adds a gadget: an arc for the new token wherever the left token had
one, and a state of its own after the left token, which lacks the arc of the right
token, as the two can no longer stand side by side. A word has one accepted path,
whose arc labels are its tokens. Encoding looks this path up in the table of arcs,
and decoding emits the labels.

Almost every state has almost every arc, so the table keeps the missing ones. Its
columns are ordered such that a missing arc and all arcs that later merges would
have derived from it are one range.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from macroseries.llm.byte_bpe import segments

# Unicode white space, as the pattern means it.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# How byte-level vocabularies of this family split a text into words.
_WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
                      rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# White space and what follows it up to the next; no word crosses such a place.
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# A worker forgets the chunks it has encoded when it holds so many.
REMEMBERED_CHUNKS = 500_000
# So many characters are worked through together.
BATCH_CHARS = 1_000_000
# So many texts or ids are handed back together, as a whole batch of long ones would
# fill a worker's memory several times over.
TEXTS_AT_ONCE = 250


def _table_columns(derived: list[list[int]], roots: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
    """Column of each token, and the end of the columns of those derived from it.

    ``derived`` has the tokens whose left part is a token, oldest first. They
    follow it newest first, so those after any moment come right behind it.
    """
    column, end = np.zeros(len(derived), dtype=np.int64), np.zeros(len(derived), dtype=np.int64)
    count = 0
    stack = [(token, False) for token in roots]
    while stack:
        token, done = stack.pop()
        if done:
            end[token] = count
            continue
        column[token] = count
        count += 1
        stack.append((token, True))
        stack += [(t, False) for t in derived[token]]
    return column, end


class Automaton:
    """Transition table compiled from ``merges``, rows (left, right, token) in order.

    ``labels`` has the bytes of each token id. Every merge must give a token that
    no other merge gives. State 0 is the start of a word.
    """

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[int, int, int]]) -> None:
        size = max(labels, default=-1) + 1
        merged = {token for _, _, token in merges}
        if len(merged) < len(merges):
            raise ValueError("two merges give the same token")
        derived: list[list[int]] = [[] for _ in range(size)]
        for left, _, token in merges:
            derived[left].append(token)
        self.column, end = _table_columns(derived, [t for t in labels if t not in merged])
        columns, ends_of = self.column.tolist(), end.tolist()
        after, made = [0] * size, [0] * size
        # The columns that each state lacks, as starts and ends of ranges.
        states: list[tuple[list[int], list[int]]] = [([], [])]
        for left, right, token in merges:
            later = derived[right][made[right]:made[right] + 1]
            first = columns[right]
            last = ends_of[later[0]] if later else first + 1
            made[left] += 1
            starts, ends = states[after[left]]
            low, high = bisect_right(starts, first - 1), bisect_right(starts, last - 1)
            after[token] = after[right]
            after[left] = len(states)
            states.append(([*starts[:low], first, *starts[high:]], [*ends[:low], last, *ends[high:]]))
        # Only states that a token still leads to are kept. A gap's place in the
        # table is its state's row times the number of columns, plus its column.
        kept, self.after = np.unique([0, *after], return_inverse=True)
        self.after = self.after[1:]
        self.width = size
        # Narrow numbers are found faster.
        kind = np.int32 if len(kept) * size < 2**31 else np.int64
        self.after, self.column = self.after.astype(kind), self.column.astype(kind)
        self.gaps = np.array([-1, *(i * size + c for i, k in enumerate(kept) for c in states[k][0])], dtype=kind)
        self.gap_ends = np.array([-1, *(i * size + c for i, k in enumerate(kept) for c in states[k][1])], dtype=kind)
        self._index(labels)

    def _index(self, labels: dict[int, bytes]) -> None:
        """A trie of the labels: its edges, by node and byte, and the token that ends at each node."""
        edges: dict[int, int] = {}
        self.size = np.zeros(self.width, dtype=np.int64)
        ends: dict[int, int] = {}
        for token, label in labels.items():
            node = 0
            for byte in label:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            ends[node] = token
            self.size[token] = len(label)
        kind = np.int32 if len(edges) < 2**23 else np.int64
        self.edges = np.array(sorted(edges), dtype=kind)
        self.child = np.array([edges[e] for e in self.edges.tolist()], dtype=kind)
        self.token = np.array([ends.get(node, -1) for node in range(len(edges) + 1)])

    def has_arc(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether each token may follow in the state beside it."""
        place = state * self.width + self.column[token]
        return self.gap_ends[np.searchsorted(self.gaps, place, side="right") - 1] <= place

    def _arcs(self, text: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and tokens of all labels that occur in ``text`` with enough ``room`` behind."""
        start = np.arange(len(text))
        text = text.astype(self.edges.dtype)
        node, depth, places, tokens = np.zeros_like(text), 0, [], []
        while len(start):
            edge = node << 8 | text[start + depth]
            at = np.searchsorted(self.edges, edge).clip(max=len(self.edges) - 1)
            depth += 1
            known = self.edges[at] == edge
            start, node = start[known], self.child[at[known]]
            ends = self.token[node] >= 0
            places.append(start[ends])
            tokens.append(self.token[node[ends]])
            more = room[start] > depth
            start, node = start[more], node[more]
        return np.concatenate(places or [start]), np.concatenate(tokens or [start])

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Packed labels of the accepted path that spells each word.

        All words move on together, byte by byte. The tokens up to any place of a
        word are the tokens of that part alone, so one path at most reaches it.
        """
        size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        stop = np.cumsum(size)
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        offset = np.arange(len(text)) - np.repeat(stop - size, size)
        place, token = self._arcs(text, np.repeat(size, size) - offset)
        order = np.argsort(offset[place], kind="stable")
        place, token = place[order], token[order]
        bounds = np.searchsorted(offset[place], np.arange(size.max(initial=0) + 1))
        # State before each byte (the start of a word is reached), and the token that ends there.
        state = np.where(offset == 0, 0, -1).astype(self.gaps.dtype)
        state, by = np.append(state, -1), np.full(len(text) + 1, -1)
        first = np.append(offset == 0, True)
        for low, high in zip(bounds[:-1], bounds[1:]):
            here, step = place[low:high], token[low:high]
            reached = state[here] >= 0
            here, step = here[reached], step[reached]
            found = self.has_arc(state[here], step)
            here, step = here[found], step[found]
            end = here + self.size[step]
            by[end] = step
            inside = ~first[end]
            state[end[inside]] = self.after[step[inside]]
        word, at = np.flatnonzero(size), stop[size > 0]
        owners, steps = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        while len(word):
            step = by[at]
            if (step < 0).any():
                raise ValueError("the vocabulary lacks a byte of the text")
            owners.append(word)
            steps.append(step)
            at = at - self.size[step]
            more = at > (stop - size)[word]
            word, at = word[more], at[more]
        owner, ids = np.concatenate(owners[::-1]), np.concatenate(steps[::-1])
        packed = ids[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        cuts = [0, *(4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()]
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]


class Codec:
    """Encodes and decodes whole texts by a tokenizers JSON file.

    Strings of the file's added tokens, which hold no white space, count as these
    tokens wherever they stand in a text.
    """

    def __init__(self, vocabulary: bytes) -> None:
        content = json.loads(vocabulary)
        model = content["model"]
        # A byte is spelt as one printable character: as itself, or as 256 and on.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.added = {t["content"]: t["id"] for t in content["added_tokens"]}
        ids = {text: i for text, i in model["vocab"].items() if text not in self.added}
        self.plain = {i: bytes(map(byte_of.__getitem__, text)) for text, i in ids.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.labels = self.plain | {i: text.encode() for text, i in self.added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.added else None
        self.added_ids = {text: i.to_bytes(4, "little") for text, i in self.added.items()}
        self.known = self.added_ids.copy()

    @cached_property
    def automaton(self) -> Automaton:
        """Compiled at the first text to encode, as decoding needs the labels alone."""
        return Automaton(self.plain, self.merges)

    def _words(self, chunk: str) -> list[str]:
        """Words of a chunk; an added token stands for itself."""
        parts = self.special.split(chunk) if self.special else [chunk]
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else _WORD.findall(part))]

    def _learn(self, chunks: set[str]) -> None:
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known = self.added_ids.copy()
        new = chunks.difference(self.known)
        # Letters after one space at most are a word, without asking the pattern.
        plain = {chunk for chunk in new if chunk[chunk[0] == " ":].isalpha()}
        split = {chunk: self._words(chunk) for chunk in new - plain}
        # A word has the same ids as the chunk that is this word alone, so most are known.
        words = sorted(plain.union(*split.values()).difference(self.known))
        self.known.update(zip(words, self.automaton.encode([word.encode() for word in words])))
        self.known.update([(chunk, b"".join(map(self.known.__getitem__, parts))) for chunk, parts in split.items()])

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Token ids of each text as packed little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        waiting: list[tuple[int, list[str]]] = []
        size = 0

        def finish() -> None:
            self._learn(set(chain.from_iterable(chunks for _, chunks in waiting)))
            for i, chunks in waiting:
                out[i] += b"".join(map(self.known.__getitem__, chunks))
            waiting.clear()

        for i, text in enumerate(texts):
            out.append(b"")
            for part in segments(text, BATCH_CHARS):
                waiting.append((i, _CHUNK.findall(part)))
                size += len(part)
                if size >= BATCH_CHARS:
                    finish()
                    size = 0
        finish()
        return out

    def decode(self, ids: bytes) -> str:
        """Text of packed ids; bytes that are no character become U+FFFD."""
        found = np.frombuffer(ids, dtype="<u4").tolist()
        return b"".join(map(self.labels.__getitem__, found)).decode(errors="replace")


@lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> Codec:
    """The codec of this Python process for a vocabulary file's content."""
    return Codec(vocabulary)


def _slices(batches: Iterator[pa.Array]) -> Iterator[list]:
    """Values of all batches in order, at most ``TEXTS_AT_ONCE`` together."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE).to_pylist()


def encode(text: Column, vocabulary: bytes) -> Column:
    """Packed token ids of a text column; a null text counts as empty, which has none."""
    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = codec(vocabulary)
        for texts in _slices(batches):
            yield pa.array(encoder.encode(texts), type=pa.binary())

    return packed(F.coalesce(text, F.lit("")))


def decode(ids: Column, vocabulary: bytes) -> Column:
    """Text that packed ids stand for; null ids give null, an unknown id an error.

    Spark doesn't chain a function over batches with the one that makes its input.
    Ids that are also a column of their own are therefore encoded once, not twice.
    """
    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = codec(vocabulary)
        for packed in _slices(batches):
            yield pa.array([None if p is None else decoder.decode(p) for p in packed], type=pa.string())

    return text(ids)
