"""Licences that a text names: notice phrases, and licence expressions behind identifier tags.

One Aho-Corasick pass over the text's words finds phrases and tags.  What
follows a tag such as ``SPDX-License-Identifier:`` is read as an expression of
licence ids with AND, OR and WITH by a shunting-yard parser, and evaluated to
the licences it names and to whether permissive ones among them are enough.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from contactflow.llm.storage import send_fewer_rows

#: Phrases that always count, with their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Further notices in words of letters and digits, with their labels; inside a longer one they don't count.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "bsd license": "bsd", "isc license": "isc", "zlib license": "zlib", "boost software license": "bsl",
    "mozilla public license": "mpl", "eclipse public license": "epl", "artistic license": "artistic",
    "lesser general public license": "lgpl", "affero general public license": "agpl",
    "european union public licence": "eupl", "common development and distribution license": "cddl",
    "creative commons zero": "cc0", "cc0 1 0": "cc0", "cc by 3 0": "cc-by", "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa", "cc by nc nd": "cc-by-nc-nd",
}

#: Words before a licence expression; a colon or an equals sign follows them.
TAGS = ("spdx license identifier", "license expression", "license", "licence")

#: How licence ids begin, longest first where one begins another, and which of these licences are permissive.
FAMILIES = ("agpl", "lgpl", "gpl", "mit", "apache", "bsd", "isc", "zlib", "bsl", "mpl", "epl", "eupl", "cddl", "artistic",
            "unlicense", "cc0", "cc-by-nc-sa", "cc-by-nc-nd", "cc-by-nc", "cc-by-sa", "cc-by-nd", "cc-by")
PERMISSIVE = frozenset(("mit", "apache", "bsd", "isc", "zlib", "bsl", "unlicense", "cc0", "cc-by"))
#: Exceptions that let other code use a licence's work without taking over the licence.
LINKING = ("classpath-exception", "llvm-exception", "gcc-exception", "openjdk-assembly-exception")

#: How much each kind of finding says for a licence, from 0 to 1.
WEIGHTS = {"name": 0.6, "notice": 0.8, "expression": 0.95}

PRECEDENCE = {"or": 1, "and": 2, "with": 3}

#: Bytes as words of lower-case letters, digits and anything beyond ASCII, with spaces for the rest.
_FLAT = bytes(b if chr(b).isalnum() and b < 128 or b > 127 else 32 for b in range(256)).lower()
_SIGN = re.compile(rb"[\"']?[ \t]*[:=][ \t]*[\"']?")
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")


class Value(NamedTuple):
    """What an expression comes to: the licences it names, and whether permissive ones are enough."""

    labels: frozenset[str]
    permissive: bool


def family(name: str) -> str | None:
    """The licence of an id such as ``GPL-2.0-or-later``; null if it isn't known."""
    low = name.lower()
    return next((f for f in FAMILIES if low.startswith(f) and not low[len(f):len(f) + 1].isalpha()), None)


def parse(tokens: Iterator[str]) -> list[str]:
    """The longest expression that the tokens begin with, operators after what they apply to.

    Reading stops at the first token that doesn't fit.  An operator without a
    right side is left out, and open brackets close at the end.
    """
    output: list[str] = []
    waiting: list[str] = []
    complete = False
    for token in tokens:
        word = token.lower()
        if not complete:
            if word == "(" and waiting[-1:] != ["with"]:
                waiting.append(word)
                continue
            known = "exception" in word if waiting[-1:] == ["with"] else family(word)
            if not known:
                break
            output.append(word)
            complete = True
        elif word == ")" and "(" in waiting:
            while (operator := waiting.pop()) != "(":
                output.append(operator)
        elif word in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[word]:
                output.append(waiting.pop())
            waiting.append(word)
            complete = False
        else:
            break
    while waiting and not complete:
        complete = waiting.pop() != "("
    return output + [w for w in reversed(waiting) if w != "("] if output else []


def evaluate(expression: list[str]) -> Value:
    """The value of a parsed expression: OR offers a choice, AND asks for both sides, WITH loosens a licence."""
    held: list[Value] = []
    for word in expression:
        if word in ("and", "or"):
            right, left = held.pop(), held.pop()
            enough = left.permissive and right.permissive if word == "and" else left.permissive or right.permissive
            held.append(Value(left.labels | right.labels, enough))
        elif word == "with":
            exception, left = held.pop(), held.pop()
            held.append(Value(left.labels, left.permissive or exception.permissive))
        elif "exception" in word:
            held.append(Value(frozenset(), word.startswith(LINKING)))
        else:
            held.append(Value(frozenset((family(word),)), family(word) in PERMISSIVE))
    return held[0]


class Found(NamedTuple):
    """A text's words, the places of the phrases that always count, all labels, and the expressions' outcome."""

    n_words: int
    names: list[tuple[int, str]]
    labels: list[str]
    permissive: bool | None
    score: float


@lru_cache(maxsize=4)
def _automaton(names: tuple[tuple[str, str], ...]):
    machine, entries = ahocorasick.Automaton(), {}
    for kind, phrases in (("name", names), ("notice", NOTICES.items()), ("tag", [(t, "") for t in TAGS])):
        for phrase, label in phrases:
            entries.setdefault(f" {phrase} ", []).append((kind, len(phrase.split()), label))
    for phrase, meanings in entries.items():
        machine.add_word(phrase, meanings)
    machine.make_automaton()
    return machine


def _expressions(raw: bytes, flat: bytes, words: list[int]) -> list[Value]:
    """Values of the expressions behind the tags that end with these words."""
    spaces = np.frombuffer(flat + b" ", np.uint8) == 32
    ends = np.flatnonzero(~spaces[:-1] & spaces[1:]) + 1
    found = []
    for end in ends[words]:
        if sign := _SIGN.match(raw, int(end)):
            def tokens(at: int = sign.end()):
                while token := _TOKEN.match(raw, at):
                    yield token[1].decode()
                    at = token.end()

            if expression := parse(tokens()):
                found.append(evaluate(expression))
    return found


def scan_text(text: str, names: dict[str, str] = NAMES) -> Found:
    """Find the licences of one text."""
    raw = text.encode()
    flat = raw.translate(_FLAT)
    words = flat.split()
    line = f" {b' '.join(words).decode()} "
    places, notices, tags = [], [], []
    number = at = 0  # words that end before ``at``
    for end, meanings in _automaton(tuple(names.items())).iter(line):
        number += line.count(" ", at, end)
        at = end
        for kind, size, label in meanings:
            if kind == "name":
                places.append((number - size, label))
            elif kind == "tag":
                tags.append(number - 1)
            else:
                while notices and notices[-1][0] >= number - size:  # inside this one
                    notices.pop()
                if not notices or notices[-1][1] < number:
                    notices.append((number - size, number, label))
    values = _expressions(raw, flat, tags) if tags else []
    named = {label for _, label in places}
    noticed = {label for _, _, label in notices}
    stated = frozenset().union(*(v.labels for v in values))
    doubt = 1.0
    for kind, labels in (("name", named), ("notice", noticed), ("expression", stated)):
        doubt *= (1 - WEIGHTS[kind]) ** len(labels)
    return Found(len(words), sorted(places), sorted(named | noticed | stated),
                 all(v.permissive for v in values) if values else None, 1 - doubt)


def scan(spark: SparkSession, text: Column, names: dict[str, str] = NAMES) -> Column:
    """``struct<n_words, names: array<struct<word, label>>, labels, permissive, score>`` for each text.

    ``names`` gives each place where one of the phrases given stands, by its
    first word's number from 0; ``labels`` holds every licence found.
    ``permissive`` says whether permissive licences satisfy all expressions,
    and is null without one.  The score grows with the evidence from 0 to 1.
    Words are runs of ASCII letters, digits and characters beyond ASCII, and
    only ASCII letters are lower-cased.  A null text is empty: no word, label or score.
    """
    send_fewer_rows(spark)
    place = pa.struct([("word", pa.int64()), ("label", pa.string())])
    kinds = (pa.int64(), pa.list_(place), pa.list_(pa.string()), pa.bool_(), pa.float64())

    @F.arrow_udf("struct<n_words: long, names: array<struct<word: long, label: string>>, labels: array<string>, permissive: boolean, score: double>")
    def licences(texts: pa.Array) -> pa.Array:
        found = [scan_text(t.as_py() or "", names) for t in texts]
        columns = list(zip(*found)) or [()] * len(kinds)
        columns[1] = [[{"word": w, "label": label} for w, label in places] for places in columns[1]]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], list(Found._fields))

    return licences(text)
