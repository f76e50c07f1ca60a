"""Byte-level BPE token ids of many short texts."""

from __future__ import annotations

import json
import re

import numpy as np

from dimstar.llm.units import gather

#: How the vocabulary file writes bytes: printable ones as themselves, the others as U+0100 and following.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

#: The pre-tokenizer's split: contractions, letters, digits, other signs, white space. White space that ends
#: the text comes first, in a form that needs no backtracking.
PATTERN = r"""\s++$|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: Inside a text, the pattern steps back through white space character by character: too far for longer runs.
_LONG_SPACE = re.compile(f"(?<!{_SPACE}){_SPACE}{{100000,}}")


class ByteBPE:
    """Encodes as the tokenizers library does with the same file, without added tokens at the ends.

    The file's merges must stand in the order of its vocabulary, as is usual for this kind: then the rank
    of a pair is the id of what it merges into.
    """

    def __init__(self, file: bytes) -> None:
        import tiktoken

        description = json.loads(file)
        special = {token["content"]: token["id"] for token in description["added_tokens"]}
        vocabulary = {text: i for text, i in description["model"]["vocab"].items() if text not in special}
        ranks = {bytes(_BYTE_OF[c] for c in text): i for text, i in vocabulary.items()}
        self.library = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = tuple(special)
        self.sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for text, i in [*ranks.items(), *((text.encode(), i) for text, i in special.items())]:
            self.sizes[i] = len(text)

    def encode(self, text: str) -> list[int]:
        """Ids of a text. Long white space is encoded on its own, without its last character if a word follows."""
        encode = lambda part: self.library.encode(part, allowed_special="all", disallowed_special=())
        ids, done = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text) and not text.startswith(self.special, run.end()))
            ids += encode(text[done : run.start()]) + encode(text[run.start() : end])
            done = end
        return ids + encode(text[done:])

    def encode_units(self, units: list[bytes], leads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of units, and their bounds. Units that follow a space are encoded as one long text."""
        following = [unit for unit, lead in zip(units, leads.tolist(), strict=True) if not lead]
        joined = np.array(self.encode((b" " + b" ".join(following)).decode()) if following else [], np.uint32)
        ends = np.cumsum(np.fromiter(map(len, following), np.int64, len(following)) + 1)
        alone = [self.encode(units[i].decode()) for i in np.flatnonzero(leads).tolist()]
        sizes = np.concatenate([np.diff(np.searchsorted(np.cumsum(self.sizes[joined]), ends, "right"), prepend=0), [len(ids) for ids in alone]])
        ids = np.concatenate([joined, *(np.array(ids, np.uint32) for ids in alone)])
        place = np.argsort(np.argsort(leads, kind="stable"), kind="stable")
        bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        return gather(ids, bounds, place), np.concatenate([[0], np.cumsum(np.diff(bounds)[place])])
