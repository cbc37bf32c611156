"""Token ids of whole texts under a byte-level BPE vocabulary.

The vocabulary file is the one that the ``tokenizers`` library reads. Its merges are run by
``tiktoken``, which gives the same ids several times faster, for texts made of characters on
which the two libraries' splitting rules agree; other texts, and those that spell out an
added token such as ``<|endoftext|>``, go through ``tokenizers``.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np

# How the vocabulary's texts are split before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# ASCII, Latin letters and common punctuation; long blank runs are left to ``tokenizers``.
_PLAIN = re.compile("(?:[\t\n\r -~¡-ɏ‐-‧€]*)", re.ASCII)
_LONG_BLANK = re.compile(r"\s{1000}")


def _byte_of_char() -> dict[str, int]:
    """The vocabulary writes printable bytes as themselves and the others, in order, as the
    characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return ({chr(b): b for b in shown}
            | {chr(256 + i): b for i, b in enumerate(hidden)})


class Encoder:
    def __init__(self, path: str):
        import tiktoken

        self._path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._added = {t["content"] for t in spec.get("added_tokens", [])}
        to_byte = _byte_of_char()
        ranks = {bytes(to_byte[c] for c in token): rank
                 for token, rank in spec["model"]["vocab"].items() if token not in self._added}
        self._fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks,
                                       special_tokens={})

    @functools.cached_property
    def _exact(self):
        """The slower encoder, loaded only where a text needs it."""
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_file(self._path)

    def ids(self, text: str) -> np.ndarray:
        if (_PLAIN.fullmatch(text) and not _LONG_BLANK.search(text)
                and not any(token in text for token in self._added)):
            return np.array(self._fast.encode_ordinary(text), np.uint32)
        return np.array(self._exact.encode(text, add_special_tokens=False).ids, np.uint32)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, built once per process."""
    return Encoder(path)
