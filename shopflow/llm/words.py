"""Hashes of words and of runs of words, alike in every process."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class _Words(dict):
    """64-bit hashes of words, remembered up to a limit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little", signed=True)
        return value


_words = _Words()


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space as UTF-8, with A-Z in lower case; none for a null text."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """One signed 64-bit hash for each word."""
    return np.fromiter(map(_words.__getitem__, words), dtype=np.int64, count=len(words))


def _powers(size: int) -> np.ndarray:
    """The first powers of the polynomial's base, and those of its inverse."""
    powers = np.full((2, size), [[_BASE], [_INVERSE]], dtype=np.uint64)
    powers[:, :1] = 1
    return np.cumprod(powers, axis=1, dtype=np.uint64)


_POWERS = _powers(1 << 14)


def _sums(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of a polynomial in the words' hashes, and what undoes its power at each word."""
    up, down = (_POWERS if len(hashes) <= _POWERS.shape[1] else _powers(len(hashes)))[:, :len(hashes)]
    return np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(hashes.view(np.uint64) * up, dtype=np.uint64))), down


def _mixed(runs: np.ndarray) -> np.ndarray:
    runs ^= runs >> np.uint64(31)
    runs *= _MIX
    return (runs ^ (runs >> np.uint64(29))).view(np.int64)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One signed 64-bit hash for every run of ``size`` words in a row; none if there are fewer.

    A run's hash is a polynomial in its words' hashes, taken from running sums, so that
    the cost does not depend on ``size``.
    """
    n = len(hashes)
    if n < size:
        return np.array([], dtype=np.int64)
    sums, down = _sums(hashes)
    return _mixed((sums[size:] - sums[:-size]) * down[:n - size + 1])


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs from ``starts`` to ``ends`` (exclusive), as in ``run_hashes``; 0 for empty ones."""
    sums, down = _sums(hashes)
    return _mixed((sums[ends] - sums[starts]) * down.take(starts, mode="clip"))
