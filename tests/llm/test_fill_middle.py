"""Rearranged texts against a plain version, and back to the text they came from."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from contactflow.llm import fill_middle
from tests.llm.test_operators import ODD, prose


def plain(doc_id, text: str | None):
    """Units, form and output of one text, unit by unit."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    texts = ODD + ["a <P> b", "x<S>", "<M>", "<", "a<b <c< <", "天气 很好 吗   🙂"] + [prose(i, i) + " " * (i % 3) for i in range(200)]
    rows = [(i if i != 30 else None, t, "clash") for i, t in enumerate(texts)] + [(0, "again", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = fill_middle.transform(docs).withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert Counter(tuple(r)[:-1] for r in found) == Counter((i, *plain(i, t)) for i, t, _ in rows)
    assert Counter((r["doc_id"], r["back"]) for r in found) == Counter((i, t or "") for i, t, _ in rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert fill_middle.transform(docs.limit(0)).count() == 0
