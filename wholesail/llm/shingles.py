"""Sets of word shingles and their min-max signatures."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from wholesail.llm.arrow_text import words

_ODD = np.random.default_rng(20).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the information of every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * _ODD[62]
    x = (x ^ (x >> np.uint64(29))) * _ODD[63]
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct runs of ``size`` words.

    A text with fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    firsts, codes, distinct = words(texts)
    if not len(codes):
        return [np.zeros(0, np.uint64)] * len(texts)
    hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)[codes]
    sums = sum(hashes[k:len(hashes) - size + 1 + k] * _ODD[k] for k in range(size)) if len(hashes) >= size else hashes[:0]
    runs = mixed(sums)
    sets = []
    for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if last - first >= size:
            own = np.sort(runs[first:last - size + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            own = hashes[first:last]
            sets.append(mixed((own * _ODD[:len(own)]).sum(dtype=np.uint64, keepdims=True) + _ODD[32 + len(own)])[:len(own)])
    return sets


def signature(shingles: np.ndarray, permutations: int) -> np.ndarray:
    """The smallest and the largest value of a set under each permutation, the smallest ones first.

    Two sets agree in each of these values with the probability of their
    Jaccard similarity, so one permutation serves two values.
    """
    factors = np.random.default_rng(9).integers(0, 2**63, permutations, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    low, high = np.full(permutations, 2**64 - 1, np.uint64), np.zeros(permutations, np.uint64)
    for start in range(0, len(shingles), 2048):
        values = shingles[start:start + 2048, None] * factors
        low, high = np.minimum(low, values.min(axis=0)), np.maximum(high, values.max(axis=0))
    return np.concatenate([low, high])
