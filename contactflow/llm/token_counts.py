"""Greedy word-piece counts by a linear longest-match automaton.

The vocabulary is a trie.  Where no vocabulary entry goes on, a failure link
leads to the state reached after cutting off the longest pieces so far, and a
stored number says how many pieces that cuts off.  A word's count is thus found
in one pass over its symbols, without going back and without building pieces.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from contactflow.llm.words import WordCache, word_tables


class PieceCounter:
    """Counts longest-match pieces; entries are sequences of symbols, and a symbol without one is a piece itself."""

    def __init__(self, entries):
        self.steps: list[dict] = [{}]
        ends = [False]
        for entry in entries:
            state = 0
            for symbol in entry:
                if symbol not in self.steps[state]:
                    self.steps[state][symbol] = len(self.steps)
                    self.steps.append({})
                    ends.append(False)
                state = self.steps[state][symbol]
            ends[state] = True
        for state in self.steps[0].values():
            ends[state] = True
        self.fail, self.popped = [0] * len(ends), [0] * len(ends)
        queue = [0]
        for state in queue:
            for symbol, below in self.steps[state].items():
                queue.append(below)
                if ends[below]:
                    self.popped[below] = 1
                else:
                    self.fail[below], self.popped[below] = self._step(self.fail[state], symbol, self.popped[state])

    def _step(self, state: int, symbol, count: int) -> tuple[int, int]:
        while symbol not in self.steps[state]:
            if not state:
                return 0, count + 1
            count += self.popped[state]
            state = self.fail[state]
        return self.steps[state][symbol], count

    def count(self, word) -> int:
        state = count = 0
        for symbol in word:
            state, count = self._step(state, symbol, count)
        while state:
            count += self.popped[state]
            state = self.fail[state]
        return count


def _symbols(word: str, end: str) -> list[str]:
    """The characters of a word, the last with the end mark."""
    return [*word[:-1], word[-1] + end] if word else []


@lru_cache(maxsize=2)
def chunk_counts(tokenizer: str) -> WordCache:
    """Piece counts of text between white space, by a tokenizers file whose entries mark word ends."""
    from tokenizers import Tokenizer

    with open(tokenizer, encoding="utf-8") as file:
        model = json.load(file)["model"]
    end = model["end_of_word_suffix"]
    counter = PieceCounter(_symbols(v.removesuffix(end), end) if v.endswith(end) else v for v in model["vocab"])
    reader = Tokenizer.from_file(tokenizer)

    def count(chunk: str) -> int:
        words = reader.pre_tokenizer.pre_tokenize_str(reader.normalizer.normalize_str(chunk)) if chunk else []
        return sum(counter.count(_symbols(word, end)) for word, _ in words)

    return WordCache(count)


def token_count(text: Column, tokenizer: str) -> Column:
    """The number of greedy longest-match pieces in each text; 0 for null and empty texts.

    ``tokenizer`` is a file of the tokenizers library, which executors read at
    that path.  Its normalisation and word splits hold, its vocabulary is the
    set of pieces; special tokens written in a text are ordinary text.
    """
    @F.arrow_udf("long")
    def pieces(texts: pa.Array) -> pa.Array:
        counts = chunk_counts(tokenizer)
        found = [t.per_text(np.array([counts[w] for w in t.distinct.to_pylist()], np.int64)) for t in word_tables(texts)]
        return pa.array(np.concatenate([*found, np.zeros(0, np.int64)]))

    return pieces(text)
