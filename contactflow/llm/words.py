"""Columns of texts as distinct words and positions, so that work per word is done once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """Words of some texts in a row: word k is ``distinct[index[k]]``, and text i holds starts[i] to starts[i + 1]."""

    distinct: pa.Array
    index: np.ndarray
    starts: np.ndarray

    def per_text(self, of_words: np.ndarray) -> np.ndarray:
        """Sum values given by distinct word over the words of each text."""
        ends = np.concatenate([np.zeros((1, *of_words.shape[1:]), of_words.dtype),
                               np.cumsum(of_words[self.index], axis=0)])
        return ends[self.starts[1:]] - ends[self.starts[:-1]]


def word_tables(texts: pa.Array, size: int = 1 << 21) -> Iterator[Words]:
    """Split texts at ASCII white space; each table covers some ``size`` bytes of whole texts.

    A null text has no words.  Empty words can occur at a text's ends.
    """
    texts = pc.fill_null(texts, "")
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            words = pc.ascii_split_whitespace(texts.slice(low, high - low))
            coded = pc.dictionary_encode(words.flatten())
            starts = words.offsets.to_numpy().astype(np.int64)
            yield Words(coded.dictionary, coded.indices.to_numpy(), starts - starts[0])


class WordCache(dict):
    """Results by word, found by ``of`` when first asked for; starts anew when it is full."""

    def __init__(self, of, most: int = 500_000):
        super().__init__()
        self.of, self.most = of, most

    def __missing__(self, word: str):
        if len(self) >= self.most:
            self.clear()
        value = self[word] = self.of(word)
        return value
