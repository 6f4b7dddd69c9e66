"""Spans found in texts: (kind, start, end) in characters, the end exclusive."""

from __future__ import annotations

import numpy as np

Span = tuple[str, int, int]


def characters_before(data: np.ndarray) -> np.ndarray:
    """For each byte place of UTF-8 ``data``, the characters that begin before it."""
    begins = (data & 0xC0) != 0x80
    return np.concatenate([[0], np.cumsum(begins, dtype=np.int64)])


def apart_from(spans: list[Span], taken: list[Span]) -> list[Span]:
    """Those of ``spans`` that overlap none of ``taken``."""
    return [s for s in spans if all(s[2] <= t[1] or s[1] >= t[2] for t in taken)]
