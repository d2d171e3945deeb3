"""Vectorised hashing of the words of whole texts.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return, taken unchanged from the UTF-8 text. Words are
hashed with numpy over a block of texts at once, so no Python object is made
per word. Blocks are bounded in bytes whatever the length of one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 256 << 10
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        _POWERS["up"], _POWERS["down"] = _powers(BASE, size), _powers(BASE_INVERSE, size)
    return _POWERS["up"], _POWERS["down"]


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end byte of every word of a byte array."""
    solid = np.ones(len(raw) + 2, dtype=np.int8)
    solid[0] = solid[-1] = 0
    solid[1:-1][(raw == 32) | ((raw >= 9) & (raw <= 13))] = 0
    edge = np.diff(solid)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _hash_block(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word of one block."""
    starts, ends = word_spans(raw)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    up, down = _tables(len(raw) + 1)
    total = np.empty(len(raw) + 1, dtype=np.uint64)
    total[0] = 0
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), starts


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text in blocks that end between words."""
    at = 0
    while len(text) - at > BLOCK_BYTES:
        block = text[at : at + BLOCK_BYTES]
        cut = max(block.rfind(b" "), block.rfind(b"\n"))
        cut = cut + 1 if cut >= 0 else len(text) - at
        yield text[at : at + cut]
        at += cut
    yield text[at:]


def hash_words(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of many texts, in groups of consecutive texts.

    Yields (index of the first text, hashes, bounds): the words of text
    ``first + i`` are ``hashes[bounds[i]:bounds[i + 1]]``. A null text has no
    words.
    """
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(raw) > BLOCK_BYTES:
            yield (first, *_hash_group(held))
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield (first, *_hash_group(held))


def _hash_group(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    if len(group) == 1 and len(group[0]) > BLOCK_BYTES:
        hashes = np.concatenate([_hash_block(np.frombuffer(p, np.uint8))[0] for p in _pieces(group[0])])
        return hashes, np.array([0, len(hashes)])
    hashes, starts = _hash_block(np.frombuffer(b"\n".join(group), np.uint8))
    begins = np.cumsum([0] + [len(x) + 1 for x in group])
    return hashes, np.searchsorted(starts, begins)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words (empty if there are fewer)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    up, down = _tables(len(words) + 1)
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[: len(words)], out=total[1:])
    return mix((total[size:] - total[:n]) * down[:n])
