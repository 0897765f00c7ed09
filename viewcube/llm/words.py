"""Hashed words and word shingles, computed batch by batch inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd

WORD = re.compile(r"\w+")
STEP = np.uint64(0x9E3779B97F4A7C15)
TOGETHER = 1000  # texts cut into words at once; their words take many times the room of the texts


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def portions(batches: Iterator[pd.DataFrame], size: int = TOGETHER) -> Iterator[pd.DataFrame]:
    """The same rows, at most ``size`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.iloc[start : start + size]


def word_hashes(texts: pd.Series) -> list[np.ndarray]:
    """One array of word hashes per text, case ignored; null texts are empty."""
    words = [WORD.findall(text.lower()) if text else [] for text in texts]
    counts = np.fromiter(map(len, words), int, len(words))
    flat = np.empty(int(counts.sum()), object)
    flat[:] = [w for ws in words for w in ws]
    codes, unique = pd.factorize(flat)
    hashes = pd.util.hash_array(unique, categorize=False) if len(unique) else np.zeros(0, np.uint64)
    return np.split(hashes[codes], np.cumsum(counts)[:-1]) if len(words) else []


def runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; none if the text is shorter."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = mix((total + STEP) ^ words[i : i + count])
    return total


def shingle_set(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Distinct shingles; a text shorter than ``width`` words is one shingle."""
    return np.unique(runs(words, min(width, len(words)))) if len(words) else np.zeros(0, np.uint64)
