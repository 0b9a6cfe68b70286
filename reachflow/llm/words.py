"""Words of a text and their fingerprints, for use inside tasks.

Texts arrive as UTF-8 bytes.  Words lie between spaces and the control
characters 09 to 0D, and only A-Z are lower-cased, so they are the same on
every machine and in every locale.
"""

from __future__ import annotations

import numpy as np

def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


# A-Z as a-z, white space as a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
#: Each byte at each of 64 places in a word stands for a random number; a word for the sum of its bytes.
PLACES = 64
_NUMBERS = scramble(scramble(np.arange(1, PLACES * 256 + 1, dtype=np.uint64)) + np.uint64(PLACES))


def word_marks(text: bytes | None) -> np.ndarray:
    """64-bit fingerprint of every word of a text in its order, A-Z lower-cased; none for NULL."""
    data = np.frombuffer((text or b"").translate(_PLAIN), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    np.not_equal(data, 32, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    sizes = edges[1::2] - edges[::2]
    begins = np.cumsum(sizes) - sizes
    letters = data[inside[1:-1]]
    places = np.arange(len(letters)) - np.repeat(begins, sizes)
    numbers = _NUMBERS[(places % PLACES) << 8 | letters]
    if sizes.max() > PLACES:  # later places of long words differ by an odd factor
        numbers *= (places // PLACES * 2 + 1).astype(np.uint64)
    return scramble(np.add.reduceat(numbers, begins))


def word_runs(marks: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all runs of ``size`` words, in their order; of all words if there are fewer."""
    width = min(size, len(marks))
    runs = np.full(len(marks) - width + 1 if width else 0, width, np.uint64)
    weights = scramble(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for place, weight in enumerate(weights):
        runs += marks[place : place + len(runs)] * weight
    return scramble(runs)


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct fingerprints of all runs of ``size`` words.

    A text of fewer words, but at least one, is a single shingle; a text
    without words has none.
    """
    return np.unique(word_runs(word_marks(text), size))
