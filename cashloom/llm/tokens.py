"""Exact token ids of whole texts, with one merge run per distinct word.

A byte-pair tokenizer that splits at white space gives a word the same ids in
every text.  Each worker therefore cuts a block of texts into words at once,
keeps the ids of the words it has met and looks the others up.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from cashloom.llm.hashing import BLANKS, range_hashes, runs

KEPT_WORDS = 1_000_000
KEPT_BYTES = 64 << 20
WORD_TOKENIZER = "word_bpe_49k.json"

# Kinds of bytes.  HARD words hold an apostrophe, a special token's bracket or a character
# outside ASCII and the Latin-1 letters; the library handles those words whole.
SPACE, LETTER, DIGIT, SYMBOL, HARD = range(5)
KIND = np.full(256, SYMBOL, np.uint8)
KIND[list(BLANKS)] = SPACE
KIND[0x80:] = HARD
KIND[[ord("'"), ord("<")]] = HARD
KIND[ord("0") : ord("9") + 1] = DIGIT
KIND[ord("a") : ord("z") + 1] = KIND[ord("A") : ord("Z") + 1] = LETTER


def tokenizer_path(folder: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """Path of a tokenizer file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for their own byte, the rest for 256 and up in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


def pre_tokens(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cuts UTF-8 bytes into lower-cased pieces: (bytes, starts, ends, whether a piece is a hard word).

    A piece is a run of letters, one digit or a run of symbols, as the tokenizer splits them.
    """
    kind = KIND[data]
    latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)) if len(data) else []
    lower = data.copy()
    lower[(data >= ord("A")) & (data <= ord("Z"))] += 32
    if len(latin):
        kind[latin] = kind[latin + 1] = LETTER
        capitals = latin[data[latin + 1] <= 0x9E] + 1
        lower[capitals] += 32
    if (kind == HARD).any():
        starts, ends = runs(kind != SPACE)
        hard = np.logical_or.reduceat(kind == HARD, starts)
        for s, e in zip(starts[hard].tolist(), ends[hard].tolist()):
            kind[s:e] = HARD
            lower[s:e] = data[s:e]
    change = np.flatnonzero((kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)) + 1
    bounds = np.concatenate(([0], change, [len(data)])) if len(data) else np.zeros(1, np.int64)
    starts, ends = bounds[:-1], bounds[1:]
    full = kind[starts] != SPACE if len(starts) else np.zeros(0, bool)
    starts, ends = starts[full], ends[full]
    return lower, starts, ends, kind[starts] == HARD


def unequal_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, other: np.ndarray, at_once: int = 1 << 16) -> np.ndarray:
    """Numbers of the byte ranges that differ from the range numbered ``other``; ``at_once`` ranges are compared together."""
    found = [np.zeros(0, np.int64)]
    for begin in range(0, len(starts), at_once):
        part = np.arange(begin, min(begin + at_once, len(starts)))
        model, lengths = other[part], ends[part] - starts[part]
        uneven = lengths != ends[model] - starts[model]
        found.append(part[uneven])
        keep = ~uneven & (model != part)
        part, model, lengths = part[keep], model[keep], lengths[keep]
        before = np.cumsum(lengths) - lengths
        at = np.repeat(starts[part] - before, lengths) + np.arange(lengths.sum())
        differs = np.flatnonzero(data[at] != data[at + np.repeat(starts[model] - starts[part], lengths)])
        found.append(part[np.unique(np.searchsorted(before, differs, "right") - 1)])
    return np.concatenate(found)


class WordTokenizer:
    """Token ids as the tokenizers library gives them, without added special tokens.

    ``path`` names a lower-casing byte-pair vocabulary with fewer than 65,536 ids
    that drops white space.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.merge = self.library.model.tokenize
        self.characters = byte_characters()
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.kept = 0
        self.ids = np.zeros(1 << 16, np.uint16)
        self.first = np.zeros(1 << 16, np.int64)
        self.size = np.zeros(1 << 16, np.int32)
        self.used = 0

    def lookup(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For texts that lie end to end in ``data``: the known row of each piece, and each text's first piece."""
        if len(self.rows) > KEPT_WORDS or self.kept > KEPT_BYTES:
            self._forget()
        begin, end = int(offsets[0]), int(offsets[-1])
        # A blank after each text keeps words from running into the next text.
        lengths = np.diff(offsets)
        spaced = np.full(end - begin + len(lengths), ord(" "), np.uint8)
        shift = np.repeat(np.arange(len(lengths)), lengths)
        spaced[np.arange(end - begin) + shift] = data[begin:end]
        lower, starts, ends, hard = pre_tokens(spaced)
        hashes = range_hashes(lower, starts, ends) ^ hard.astype(np.uint64)
        _, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        rows = self._rows(lower, starts, ends, hard, first)[inverse]
        # Hashes only gather equal pieces; one that meets another's hash is looked up by itself.
        clashing = unequal_ranges(lower, starts, ends, first[inverse])
        rows[clashing] = self._rows(lower, starts, ends, hard, clashing)
        text_starts = offsets[:-1] - begin + np.arange(len(lengths))
        return rows, np.append(np.searchsorted(starts, text_starts), len(starts))

    def _rows(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hard: np.ndarray, which: np.ndarray) -> np.ndarray:
        """The known row of each piece numbered in ``which``; new pieces are learned."""
        text, rows = data.tobytes(), []
        for start, end, whole in zip(starts[which].tolist(), ends[which].tolist(), hard[which].tolist()):
            piece = text[start:end]
            row = self.rows.get(piece)
            rows.append(self._learn(piece, whole) if row is None else row)
        return np.array(rows, np.int64)

    def _learn(self, piece: bytes, hard: bool) -> int:
        if hard:
            ids = self.library.encode(piece.decode(), add_special_tokens=False).ids
        else:
            ids = [t.id for t in self.merge("".join([self.characters[b] for b in piece]))]
        row = self.rows[piece] = len(self.rows)
        self.kept += len(piece)
        if row == len(self.first):
            self.first, self.size = np.resize(self.first, 2 * row), np.resize(self.size, 2 * row)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.first[row], self.size[row] = self.used, len(ids)
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        return row

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of tokens of each text."""
        rows, firsts = self.lookup(data, offsets)
        sums = np.concatenate(([0], np.cumsum(self.size[rows], dtype=np.int64)))
        return np.diff(sums[firsts])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and where each text begins in them."""
        rows, firsts = self.lookup(data, offsets)
        size = self.size[rows].astype(np.int64)
        sums = np.concatenate(([0], np.cumsum(size)))
        at = np.repeat(self.first[rows] - sums[:-1], size) + np.arange(sums[-1])
        return self.ids[at], sums[firsts]


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for ``path``; its known words serve all tasks that the worker runs."""
    return WordTokenizer(path)
