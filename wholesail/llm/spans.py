"""Spans of text that carry a kind: how they are written down, ordered and blanked out."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive, in code points) and what they hold."""
    start: int
    end: int
    kind: str


def in_order(spans: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """By start; equal starts in the order of ``kinds``."""
    return sorted(spans, key=lambda s: (s.start, kinds.index(s.kind), s.end))


def written(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def digest(spans: list[Span]) -> str:
    return hashlib.sha256(written(spans).encode()).hexdigest()


def apart(spans: list[Span], taken: list[Span]) -> list[Span]:
    """Those of ``spans`` that overlap none of ``taken``."""
    if not spans or not taken:
        return spans
    starts, ends = np.array([[t.start, t.end] for t in sorted(taken)], dtype=np.int64).T
    reach = np.maximum.accumulate(ends)
    before = np.searchsorted(starts, [s.end for s in spans])
    return [s for s, n in zip(spans, before, strict=True) if not n or reach[n - 1] <= s.start]


def blank_out(text: str, spans: list[Span]) -> str:
    """The text with every span (overlapping ones as one) replaced by its kind in angle brackets."""
    parts, at = [], 0
    for span in sorted(spans):
        if span.start >= at:
            parts += [text[at:span.start], f"<{span.kind}>"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])
