"""Byte-level BPE ids of whole texts and back, words encoded along a trie of their prefixes.

A text is split into words as the ``tokenizers`` library splits it. The distinct words of
each task go into a trie. For every prefix on the way down, one token can be the last of its
encoding: the longest token that ends there and that no merge would join to the last token
of the prefix before it. So a prefix that many words share is encoded once, whatever follows
it, and a word's ids are read back from its end, token by token.

The rule needs a vocabulary in which each merged token has one merge, listed after those of
its two halves, as BPE training gives it.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import chain, filterfalse
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.tokens import _byte_of_char

#: Texts are split, and their new words encoded, in groups of about so many characters.
GROUP_CHARS = 1 << 20
#: Encoded words that a task remembers before it starts anew, keeping those that it meets again.
KEPT_WORDS = 800_000
#: Longer words stay out of the trie and are encoded on their own.
TRIE_BYTES = 1_000
#: Answers about pairs of tokens that a task remembers before it starts anew.
KEPT_PAIRS = 1_000_000

# ASCII, Latin letters and common punctuation, without raised digits and fractions. On these
# the standard library's patterns split texts as the vocabulary's own rule does.
_PLAIN = re.compile("[\t\n\r -~¡-±´-¸º»¿-ɏ‐-‧€]*")
_WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# No word reaches across a single blank between two visible characters.
_BREAK = re.compile(r"(?<=\S) (?=\S)")
_END = 256


class Vocabulary:
    """A BPE vocabulary with the tables to find the last token of any prefix."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        byte_of = _byte_of_char()
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()
                         if token not in added}
        self._pairs: dict[tuple[int, int], int] = {}
        self._merge_of: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            merged = ids[left + right]
            if merged in self._merge_of:
                raise ValueError(f"token {merged} has two merges")
            self._pairs[ids[left], ids[right]] = rank
            self._merge_of[merged] = ids[left], ids[right], rank
        self._edges = [functools.lru_cache(None)(functools.partial(self._edge, side=side))
                       for side in (0, 1)]
        self._fits: dict[int, bool] = {}
        self._build_matcher()

        self.bytes_of |= {i: content.encode() for content, i in added.items()}
        self._added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
                                 + ")") if added else None
        self._library = Tokenizer.from_file(path).pre_tokenizer
        self._added_words = {content: np.uint32(i).tobytes() for content, i in added.items()}
        self._known, self._old = dict(self._added_words), {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one edge (0: left, 1: right) while ``token`` is merged,
        with the rank of the merge that ends each."""
        found = [(token, inf)]
        while token in self._merge_of:
            *halves, rank = self._merge_of[token]
            token = halves[side]
            found.append((token, rank))
        return found[::-1]

    def _merge_across(self, a: int, b: int, below: float = inf) -> bool:
        """Whether merging the bytes of tokens ``a`` and ``b`` together would join them by a
        merge ranked under ``below``. At equal ranks the merge further left comes first."""
        at_end, at_start = iter(self._edges[1](a)), iter(self._edges[0](b))
        (x, x_until), (y, y_until) = next(at_end), next(at_start)
        while True:
            rank = self._pairs.get((x, y), inf)
            if rank < below and rank < x_until and rank <= y_until:
                return True
            if x_until == y_until == inf:
                return False
            if x_until <= y_until:
                x, x_until = next(at_end)
            else:
                y, y_until = next(at_start)

    def _build_matcher(self) -> None:
        """An automaton over the tokens' bytes that gives the longest token ending at a byte,
        and for each token the next shorter one that ends with it. Tokens that merging never
        gives are left out."""
        reached = {i for i in self.bytes_of if i not in self._merge_of}
        for token, (left, right, rank) in self._merge_of.items():
            if left in reached and right in reached and not self._merge_across(left, right, rank):
                reached.add(token)
        self._move: dict[int, int] = {}
        below = defaultdict(list)
        token_at = {}
        n = 1
        for token in reached:
            state = 0
            for byte in self.bytes_of[token]:
                key = state << 8 | byte
                if key not in self._move:
                    self._move[key] = n
                    below[state].append((byte, n))
                    n += 1
                state = self._move[key]
            token_at[state] = token
        self._fail, self._longest = [0] * n, [-1] * n
        self._shorter = {}
        queue = deque([0])
        while queue:
            state = queue.popleft()
            for byte, child in below[state]:
                if state:
                    self._fail[child] = self._step(self._fail[state], byte)
                shorter = self._longest[self._fail[child]]
                self._longest[child] = token_at.get(child, shorter)
                if child in token_at:
                    self._shorter[token_at[child]] = shorter
                queue.append(child)
        self._id_bytes = [i.to_bytes(4, "little") for i in range(max(self.bytes_of) + 1)]
        self._length = [len(self.bytes_of.get(i, b"")) for i in range(max(self.bytes_of) + 1)]

    def _step(self, state: int, byte: int) -> int:
        """The longest suffix of what was read that begins a token, after one more byte."""
        while state << 8 | byte not in self._move:
            if not state:
                return 0
            state = self._fail[state]
        return self._move[state << 8 | byte]

    def _follow(self, tail: bytes, start: int, states: list[int], last: list[int]) -> None:
        """Go on from the prefix of length ``start`` through the bytes of ``tail``; ``states``
        and ``last`` hold the matcher's state and the last token of every prefix passed."""
        del states[start + 1:], last[start + 1:]
        move, fits, length, longest = self._move, self._fits, self._length, self._longest
        state = states[start]
        for end, byte in enumerate(tail, start + 1):
            state = move.get(state << 8 | byte) or self._step(state, byte)
            token = longest[state]
            while end > length[token]:
                before = last[end - length[token]]
                pair = before << 32 | token
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = not self._merge_across(before, token)
                if fit:
                    break
                token = self._shorter[token]
            states.append(state)
            last.append(token)

    def _read_back(self, last: list[int]) -> bytes:
        """The ids of the longest prefix passed."""
        found, end = [], len(last) - 1
        while end:
            token = last[end]
            found.append(self._id_bytes[token])
            end -= self._length[token]
        return b"".join(found[::-1])

    def _encode_words(self, words: Iterable[str]) -> None:
        """Encode distinct words, depth first along their trie."""
        trie: dict = {}
        stack: list[tuple[dict | bytes, int, bytes]] = [(trie, 0, b"")]
        for word in map(str.encode, words):
            if len(word) > TRIE_BYTES:
                stack.append((word, 0, word))
            else:
                insert(trie, word)
        if len(self._fits) > KEPT_PAIRS:
            self._fits.clear()
        states, last = [0], [-1]
        while stack:
            node, start, tail = stack.pop()
            self._follow(tail, start, states, last)
            if isinstance(node, bytes):
                self._known[node.decode()] = self._read_back(last)
                continue
            depth = start + len(tail)
            for byte, below in node.items():
                stack.append((below, depth, below[depth:] if isinstance(below, bytes)
                              else bytes([byte])))

    def _words(self, text: str) -> list[str]:
        if _PLAIN.fullmatch(text):
            return _WORDS.findall(text)
        return [text[a:b] for _, (a, b) in self._library.pre_tokenize_str(text)]

    def _split_text(self, text: str) -> list[str]:
        if self._added is None or not self._added.search(text):
            return self._words(text)
        return [word for i, part in enumerate(self._added.split(text))
                for word in ([part] if i % 2 else self._words(part) if part else [])]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        found: list[list[bytes]] = []
        group: list[tuple[int, list[str]]] = []
        size = 0

        def close() -> None:
            if len(self._known) > KEPT_WORDS:
                self._old, self._known = self._known, dict(self._added_words)
            unseen = set(filterfalse(self._known.__contains__,
                                     chain.from_iterable(words for _, words in group)))
            again = unseen & self._old.keys()
            self._known.update((word, self._old[word]) for word in again)
            self._encode_words(unseen - again)
            for i, words in group:
                found[i].append(b"".join(map(self._known.__getitem__, words)))
            group.clear()

        for i, text in enumerate(texts):
            found.append([])
            for piece in pieces(text):
                group.append((i, self._split_text(piece)))
                size += len(piece)
                if size >= GROUP_CHARS:
                    close()
                    size = 0
        close()
        return [b"".join(parts) for parts in found]

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; ids outside the vocabulary are passed over."""
        tokens = map(self.bytes_of.get, np.frombuffer(ids, "<u4").tolist())
        return b"".join(filter(None, tokens)).decode("utf-8", "replace")


def insert(trie: dict, word: bytes) -> None:
    """Add a word to a trie that does not hold it. A branch that only one word takes is kept
    as that word."""
    node = trie
    for depth in range(len(word) + 1):
        byte = word[depth] if depth < len(word) else _END
        below = node.get(byte)
        if below is None:
            node[byte] = word
            return
        if isinstance(below, bytes):
            below = node[byte] = {below[depth + 1] if depth + 1 < len(below) else _END: below}
        node = below


def pieces(text: str) -> Iterator[str]:
    """Cut a long text where no word is cut."""
    start = 0
    while len(text) - start > GROUP_CHARS:
        found = _BREAK.search(text, start + GROUP_CHARS)
        if not found:
            break
        yield text[start:found.start()]
        start = found.start()
    yield text[start:]


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, built once per process."""
    return Vocabulary(path)


def encode_texts(path: str):
    """A column function from texts to their ids, as the bytes of little-endian unsigned
    32-bit integers. A null text has none; an added token's string is that token."""
    @F.arrow_udf(T.BinaryType())
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array(vocabulary(path).encode(t or "" for t in texts.to_pylist()), pa.binary())
    return encoded


def decode_ids(path: str):
    """A column function from ids, as :func:`encode_texts` gives them, back to texts."""
    @F.arrow_udf(T.StringType())
    def decoded(ids: pa.Array) -> pa.Array:
        return pa.array([vocabulary(path).decode(i or b"") for i in ids.to_pylist()], pa.string())
    return decoded
