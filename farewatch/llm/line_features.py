"""Features of text lines, and of the lines around them, for models that label lines."""

from __future__ import annotations

import numpy as np

WIDTH = 12
# Characters that mark menus, markup and noise rather than prose.
SYMBOLS = frozenset(b"#*$%&|<>")
CLASSES = np.zeros((256, 4), np.float32)
CLASSES[[c for c in range(256) if chr(c).isascii() and chr(c).isupper()], 0] = 1
CLASSES[list(SYMBOLS), 1] = 1
CLASSES[list(b"0123456789"), 2] = 1
CLASSES[list(b"!?=_{}[]\\/~^"), 3] = 1
BYTES_AT_ONCE = 1 << 20


def _class_shares(raw: bytes) -> np.ndarray:
    total = np.zeros(4)
    for at in range(0, len(raw), BYTES_AT_ONCE):
        total += np.bincount(np.frombuffer(raw, np.uint8, min(BYTES_AT_ONCE, len(raw) - at), at), minlength=256) @ CLASSES
    return total / max(len(raw), 1)


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """For each line between newlines: its features with those of its neighbours (lines x 3 ``WIDTH``), and its length in characters.

    A null or empty text has one empty line.
    """
    lines = (text or "").split("\n")
    own, seen = np.zeros((len(lines), WIDTH), np.float32), set()
    for row, line in zip(own, lines):
        words = line.split()
        if not words:
            row[0] = 1
            continue
        n = len(words)
        upper, symbols, digits, marks = _class_shares(line.encode("utf-8", "replace"))
        repeated = 1 - len(set(words)) / n
        row[1] = n < 4
        row[2] = min(n, 50) / 50
        row[3] = min(upper * 3, 1)
        row[4] = min(symbols * 10, 1)
        row[5] = min(digits * 5, 1)
        row[6] = min(marks * 10, 1)
        row[7] = repeated
        row[8] = repeated > 0.5 and n > 5
        row[9] = line in seen
        row[10] = words[-1][-1] in ".!?\"'"
        row[11] = min(len(line) / n, 20) / 20
        seen.add(line)
    around = np.zeros((len(lines) + 2, WIDTH), np.float32)
    around[1:-1] = own
    return np.hstack((own, around[:-2], around[2:])), np.fromiter(map(len, lines), np.int64, len(lines))
