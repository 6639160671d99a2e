"""An Aho-Corasick automaton that matches sliding word windows (n-grams) from many texts.

Indexing overlapping windows directly would store each word many times, at one node per character.
Instead, each word is hashed to one symbol, and texts are indexed as half-window pieces, spaced so
that every window contains a full piece. Candidate windows around each match are verified by digest.
"""

import zlib
from collections.abc import Iterable

import ahocorasick
import numpy as np
import xxhash

# A node's children are scanned linearly, so a small alphabet keeps the automaton fast.
N_SYMBOLS = 64
DIGEST_DTYPE = "S16"

# (index of the first word, number of words)
Window = tuple[int, int]


class WindowAutomaton:
    """Window index over tokenized texts. A text shorter than `window_words` is a single window."""

    def __init__(self, texts: Iterable[list[bytes]], window_words: int):
        self._window_words = window_words
        self._piece_words = (window_words + 1) // 2
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        digests, n_windows = bytearray(), []
        for words in texts:
            for piece in self._pieces(_hash_to_symbols(words)):
                self._automaton.add_word(piece)
            width = min(len(words), window_words)
            windows = [
                (start, width) for start in range(len(words) - width + 1) if width
            ]
            digests += _digests(words, windows)
            n_windows.append(len(windows))
        self._automaton.make_automaton()
        self._digests = np.frombuffer(digests, DIGEST_DTYPE)
        text_indices = np.arange(len(n_windows), dtype=np.int32).repeat(n_windows)
        self._owners = text_indices[self._digests.argsort()]
        self._digests.sort()

    def find(self, words: list[bytes]) -> tuple[list[Window], set[int]]:
        """Return the matching windows in `words`, sorted, and the indices of their source texts."""
        windows = sorted(self._around_pieces(words))
        if not windows:
            return [], set()
        digests = np.frombuffer(_digests(words, windows), DIGEST_DTYPE)
        lows, highs = (
            self._digests.searchsorted(digests, side) for side in ("left", "right")
        )
        spans = set(zip(lows.tolist(), highs.tolist(), strict=True))
        text_indices = set().union(
            *(self._owners[low:high].tolist() for low, high in spans)
        )
        return [windows[i] for i in np.flatnonzero(lows < highs)], text_indices

    def _pieces(self, symbols: str) -> list[str]:
        if len(symbols) < self._window_words:
            return [symbols] if symbols else []
        size = self._piece_words
        stride = self._window_words - self._piece_words + 1
        return [
            symbols[i : i + size] for i in range(0, len(symbols) - size + 1, stride)
        ]

    def _around_pieces(self, words: list[bytes]) -> set[Window]:
        windows, width = set(), self._window_words
        for last, size in (
            self._automaton.iter(_hash_to_symbols(words))
            if len(self._automaton)
            else ()
        ):
            first = last + 1 - size
            windows.add((first, size))
            if size == self._piece_words:
                starts = range(
                    max(last + 1 - width, 0), min(first, len(words) - width) + 1
                )
                windows.update((start, width) for start in starts)
        return windows


def _hash_to_symbols(words: list[bytes]) -> str:
    hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    return (hashes % N_SYMBOLS + 1).astype(np.uint8).tobytes().decode()


def _digests(words: list[bytes], windows: list[Window]) -> bytes:
    texts = (b" ".join(words[start : start + n_words]) for start, n_words in windows)
    return b"".join(map(xxhash.xxh3_128_digest, texts))
