"""Hashes of all words of many texts at once, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BREAKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
PIECE_BYTES = 1 << 20


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(FACTOR), exponent, 1 << 64))


def _hash_piece(piece: bytes) -> np.ndarray:
    data = np.frombuffer(piece, dtype=np.uint8)
    inside = ~_BREAKS[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.zeros(0, dtype=np.uint64)
    firsts = np.cumsum(lengths) - lengths
    letters = _LETTERS[data[inside]]
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), FACTOR), dtype=np.uint64)
    return mix_bits(np.add.reduceat(letters * powers[place], firsts) + lengths.astype(np.uint64))


def _pieces(text: bytes) -> Iterator[bytes]:
    """Cut a long text between words, so that memory does not follow its length."""
    while len(text) > PIECE_BYTES:
        cut = text.rfind(b" ", 0, PIECE_BYTES) + 1 or text.find(b" ") + 1 or len(text)
        yield text[:cut]
        text = text[cut:]
    yield text


def hash_words(texts: list[bytes | None]) -> list[np.ndarray]:
    """One array of 64-bit word hashes per UTF-8 text; empty for NULL.

    Words are runs of bytes other than ASCII white space. Short texts are hashed
    together.
    """
    out: list[np.ndarray | None] = [None] * len(texts)
    held: list[int] = []
    size = 0

    def flush():
        nonlocal held, size
        if held:
            # A word of one NUL byte marks the end of each text.
            joined = _hash_piece(b" \0 ".join([texts[i] or b"" for i in held] + [b""]))
            ends = np.flatnonzero(joined == _END)
            first = 0
            if len(ends) == len(held):
                for i, end in zip(held, ends.tolist(), strict=True):
                    out[i], first = joined[first:end], end + 1
            else:  # the mark also occurs as a word
                for i in held:
                    out[i] = _hash_piece(texts[i] or b"")
        held, size = [], 0

    for i, text in enumerate(texts):
        length = len(text or b"")
        if length > PIECE_BYTES:
            out[i] = np.concatenate([_hash_piece(p) for p in _pieces(text)])
            continue
        held.append(i)
        size += length
        if size > PIECE_BYTES:
            flush()
    flush()
    return out


_END = _hash_piece(b"\0")[0]
