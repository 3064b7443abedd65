"""Licence phrases against plain search over words, and expressions against all ways to read them."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from contactflow.llm import licenses
from tests.llm.test_operators import ODD, prose


def places(text: str | None) -> tuple[int, list]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [(i, label) for i in range(len(words)) for phrase, label in licenses.NAMES.items() if words[i:i + len(phrase.split())] == phrase.split()]


def test_phrases_stand_where_their_words_do(spark):
    draw = random.Random(1)
    pieces = ["mit", "MIT", "license", "License.", "licenseé", "apache", "general-public", "GENERAL", "public\n", "Ä", "x", "\x00", "—", "license:", "or", "("]
    texts = ODD + ["".join(draw.choice([" ", "", "-"]) + p for p in draw.choices(pieces, k=40)) for _ in range(400)] + ["MIT License " * 5000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = docs.select("doc_id", licenses.scan(spark, F.col("text")).alias("f")).select("doc_id", "f.*").collect()
    for r in found:
        count, expected = places(texts[r["doc_id"]])
        assert (r["n_words"], [tuple(p) for p in r["names"]]) == (count, expected), texts[r["doc_id"]]
        assert {label for _, label in expected} <= set(r["labels"]) and r["labels"] == sorted(set(r["labels"]))
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["labels"])
    assert sum(bool(r["names"]) for r in found) > 50


def test_notices_inside_longer_ones_do_not_count():
    assert licenses.scan_text("CC BY-NC-SA 4.0").labels == ["cc-by-nc-sa"]
    assert licenses.scan_text("Mozilla Public License; cc by nc and cc by 4.0").labels == ["cc-by", "cc-by-nc", "mpl"]
    assert licenses.scan_text("GNU Lesser General Public License").labels == ["gpl", "lgpl"]
    assert licenses.scan_text(prose(3, 500)).labels == []


def by_rules(words: list[str]) -> bool:
    """Whether permissive licences are enough, by splitting at the loosest operator outside brackets."""
    for operator, join in (("or", any), ("and", all)):
        depth, parts = 0, [[]]
        for w in words:
            depth += (w == "(") - (w == ")")
            if w == operator and not depth:
                parts.append([])
            else:
                parts[-1].append(w)
        if len(parts) > 1:
            return join([by_rules(p) for p in parts])
    return by_rules(words[1:-1]) if words[0] == "(" else words[0] == "mit" or words[-1].startswith("classpath")


def test_expressions_follow_precedence_and_brackets():
    draw = random.Random(2)

    def made(depth: int) -> list[str]:
        if depth == 0 or draw.random() < 0.3:
            return draw.choice([["mit"], ["gpl-2.0-only"], ["gpl-2.0", "with", "classpath-exception-2.0"], ["gpl-2.0", "with", "font-exception-2.0"]])
        both = [*made(depth - 1), draw.choice(["and", "or"]), *made(depth - 1)]
        return ["(", *both, ")"] if draw.random() < 0.5 else both

    for _ in range(500):
        words = made(4)
        found = licenses.scan_text(f"/* SPDX-License-Identifier: {' '.join(words)} */")
        assert found.permissive == by_rules(words), words
        assert found.labels == sorted({w[:3] for w in words if w[:3] in ("mit", "gpl")})


def test_broken_expressions_count_as_far_as_they_go():
    cases = {"License: MIT OR": (["mit"], True), "license = '(GPL-3.0 AND (MIT'": (["gpl", "mit"], False), "License: see below": ([], None),
             "license: (": ([], None), "License: or MIT": ([], None), "license: MIT) and GPL": (["mit"], True), "License MIT": ([], None),
             "License: GPL-2.0 WITH MIT": (["gpl"], False), "license: mitigated": ([], None)}
    assert {t: licenses.scan_text(t)[2:4] for t in cases} == cases
