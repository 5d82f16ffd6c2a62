"""Fast byte-level BPE: the ids of a ``tokenizers`` JSON file, each distinct chunk encoded once.

A chunk is a run of white space with the word after it.  No token of a
byte-level tokenizer spans the end of a word, so a text's ids are the ids of
its chunks in order, and a chunk met before costs one dictionary lookup.  New
chunks run through ``tiktoken`` with the merges of the same file, which gives
the same ids several times faster; very long words, and texts that hold a
special token, go to ``tokenizers`` itself.
"""

from __future__ import annotations

import itertools
import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How a byte-level tokenizer splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode white space, as the pattern's \s sees it (Python's own \s has more).
SPACES = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
CHUNK = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
SPACE_AFTER_SPACE = [s + " " for s in SPACES]

LONG_WORD = 500
MOST_CHUNKS = 1_000_000


def byte_of_character() -> dict[str, int]:
    """The printable stand-in of every byte in a byte-level vocabulary: the
    byte's own character if it is visible, else the next one from 256 on."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Numbered(dict):
    """Gives every key met for the first time the next number of ``counter``."""

    def __init__(self, counter):
        self.counter, self.new = counter, []

    def __missing__(self, key: str) -> int:
        self[key] = number = next(self.counter)
        self.new.append((number, key))
        return number


class ByteBpe:
    """Encodes lists of texts; remembers about ``MOST_CHUNKS`` chunks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        if file["pre_tokenizer"]["type"] != "ByteLevel" or file["normalizer"]:
            raise ValueError(f"{path} does not hold a plain byte-level tokenizer")
        self.special = [t["content"] for t in file["added_tokens"]]
        to_byte = byte_of_character()
        ranks = {bytes(to_byte[c] for c in p): i for p, i in file["model"]["vocab"].items() if p not in self.special}
        self.n_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.n_bytes[list(ranks.values())] = list(map(len, ranks))
        self.fast = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.slow = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        counter = itertools.count()
        self.after_space = Numbered(counter)  # words, each met after one space
        self.whole = Numbered(counter)  # chunks as they are
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _chunks(self, text: str) -> np.ndarray:
        """The numbers of the text's chunks."""
        if any(s in text for s in self.special):
            return np.array([self.whole[text]])
        if not text or text[-1] in SPACES or any(s in text for s in SPACE_AFTER_SPACE):
            chunks = CHUNK.findall(text)
            return np.fromiter(map(self.whole.__getitem__, chunks), np.int64, len(chunks))
        first, *words = text.split(" ")
        numbers = np.fromiter(map(self.after_space.__getitem__, words), np.int64, len(words))
        return np.concatenate([[self.whole[first]], numbers]) if first else numbers

    def _learn(self) -> None:
        """Encode the new chunks.  Those after a space run as one text, whose
        ids fall to them by the bytes that each id stands for."""
        short = [(n, " " + w) for n, w in self.after_space.new if len(w) <= LONG_WORD]
        rest = self.whole.new + [(n, " " + w) for n, w in self.after_space.new if len(w) > LONG_WORD]
        ids = np.array(self.fast.encode_ordinary("".join(c for _, c in short)), np.uint32)
        ends = np.cumsum([len(c.encode()) for _, c in short])
        cuts = np.searchsorted(np.cumsum(self.n_bytes[ids]), ends, side="right")
        others = [self.slow.encode(c, add_special_tokens=False).ids for _, c in rest]
        numbers = np.array([n for n, _ in short + rest], np.int64)
        lengths = np.concatenate([np.diff(cuts, prepend=0), np.array([len(o) for o in others], np.int64)])
        flat = np.concatenate([ids, np.array([i for o in others for i in o], np.uint32)])
        order = np.argsort(numbers)
        self.ids = np.concatenate([self.ids, flat[spans(np.cumsum(lengths)[order] - lengths[order], lengths[order])]])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths[order])])
        self.after_space.new, self.whole.new = [], []

    def _chunks_of(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.ends) > MOST_CHUNKS:
            self.forget()
        chunks = [self._chunks(t or "") for t in texts]
        if self.after_space.new or self.whole.new:
            self._learn()
        return chunks

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each has."""
        chunks = self._chunks_of(texts)
        every = np.concatenate([np.empty(0, np.int64), *chunks])
        lengths = self.ends[every + 1] - self.ends[every]
        bounds = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *map(len, chunks)])]
        return self.ids[spans(self.ends[every], lengths)], np.diff(bounds)

    def count(self, texts: list[str | None]) -> np.ndarray:
        """How many ids each text has."""
        chunks = self._chunks_of(texts)
        lengths = np.diff(self.ends)
        return np.fromiter((lengths[c].sum() for c in chunks), np.int64, len(chunks))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all spans, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


_loaded: dict[str, ByteBpe] = {}


def byte_bpe(path: str) -> ByteBpe:
    """The encoder for ``path``, kept by a Python worker from task to task."""
    if path not in _loaded:
        _loaded[path] = ByteBpe(path)
    return _loaded[path]
