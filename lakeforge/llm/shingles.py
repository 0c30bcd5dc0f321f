"""Word shingles of whole texts as 64-bit hashes, in vectorised numpy.

Words are runs of other bytes than ASCII white space, with A-Z in lower case. A text with fewer
words than a shingle takes has one shingle, its whole sequence of words; a text without words
has none.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5
# Bytes hashed at a time; a longer word stays whole.
BLOCK = 1 << 18
BASE = 0xD1342543DE82EF95

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_VALUE = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_VALUE[65:91] = _VALUE[97:123]
_VALUE[_SPACE] = 0


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables = [_powers(BASE, BLOCK), _powers(pow(BASE, -1, 1 << 64), BLOCK)]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """One hash for each word, in order."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    out, at = [], 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data):  # cut at white space: the last one here, else the next one
            gaps = np.flatnonzero(_SPACE[data[at:end]])
            if not len(gaps):
                later = np.flatnonzero(_SPACE[data[end:]])
                gaps = [end - at + later[0] if len(later) else len(data) - at - 1]
            end = at + int(gaps[-1]) + 1
        part = data[at:end]
        while len(_tables[0]) < len(part):
            size = 2 * len(_tables[0])
            _tables[:] = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
        gap = _SPACE[part]
        starts = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
        if len(starts):
            sums = np.add.reduceat(_VALUE[part] * _tables[0][: len(part)], starts)
            out.append(mixed(sums * _tables[1][starts]))
        at = end
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The distinct shingles of a sequence of word hashes, in ascending order."""
    if not len(words):
        return words
    size = max(1, len(words) - width + 1)
    out = np.full(size, min(len(words), width), np.uint64)
    for k in range(min(len(words), width)):
        out = out * np.uint64(BASE) + words[k : k + size]
    out = np.sort(mixed(out))
    return out[np.concatenate(([True], out[1:] != out[:-1]))]


def shingles(text: str | None, width: int = WIDTH) -> np.ndarray:
    return shingle_hashes(word_hashes(text or ""), width)
