"""Finding personal data: fixed formats, plus looser candidates judged by boosted trees.

Addresses, IP numbers, payment cards and phone numbers in their usual formats
are always found.  Generators with high recall also propose looser, overlapping
spans, such as phone numbers without a country code or addresses written with
``(at)``.  Boosted trees judge them by format and context, and a span is taken
where its probability passes its kind's threshold, which is set on held-out
candidates so that nearly all taken ones are right.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.llm import boosting
from contactflow.llm.storage import send_fewer_rows

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Looser forms: an address around a written-out "at", runs of grouped digits, and IP numbers with disguised dots or colons.
AT = re.compile(r" ?[\[({] ?at ?[\])}] ?", re.I)
LOOSE_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:(?: ?[\[({] ?dot ?[\])}] ?|\.)[A-Za-z0-9-]++)++", re.I)
NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}+(?!\w)")
HIDDEN_IP = re.compile(r"(?<![\w.])[0-9]{1,3}(?: ?(?:\[\.\]|\(\.\)|[\[({] ?dot ?[\])}]) ?[0-9]{1,3}){3}(?![\w.])", re.I)
COLONS = re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])")
DATE = re.compile(r"(?:19|20)[0-9]{2}[-. ](?:0?[1-9]|1[0-2])[-. ]|(?:0?[1-9]|[12][0-9]|3[01])[-. ](?:0?[1-9]|1[0-2])[-. ](?:19|20)[0-9]{2}")
CUES = re.compile(r"\b(tel|phone|call|fax|mobile|card|visa|credit|ip|host|server|e?mail|contact)\b", re.I)

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the digits end in the check digit that card numbers carry."""
    total = sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Spans in the fixed formats, leftmost and non-overlapping within each kind, by start and kind."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if domain and start < at:
            free = domain.end()
            found.append(("email", start, free))
        else:
            free = at + 1
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _joined_cards(text: str) -> Iterator[Span]:
    """Every stretch of groups of three or more digits that is as long as a card number, in runs that aren't one card."""
    for run in CARD.finditer(text):
        groups = [m.span() for m in re.compile("[0-9]+").finditer(text, *run.span())]
        for i, (start, _) in enumerate(groups):
            size = 0
            for first, end in groups[i:i + 19]:
                size += end - first
                if size > 19 or end - first < 3:
                    break
                if size >= 12 and end - start < run.end() - run.start():
                    yield "card", start, end


def candidates(text: str) -> list[Span]:
    """Looser spans, proposed for every kind they might be."""
    found: list[Span] = [*_joined_cards(text)]
    found += [("ip", *m.span()) for pattern in (HIDDEN_IP, COLONS) for m in pattern.finditer(text)]
    for m in AT.finditer(text):
        start, domain = m.start(), LOOSE_DOMAIN.match(text, m.end())
        while start > 0 and text[start - 1] in LOCAL:
            start -= 1
        if domain and start < m.start():
            found.append(("email", start, domain.end()))
    for m in NUMBER.finditer(text):
        found += [(kind, *m.span()) for kind in ("card", "phone")]
    return found


def features(text: str, span: Span) -> list[float]:
    """Format and context of a span, as the trees see it."""
    kind, start, end = span
    body = text[start:end]
    groups = re.findall("[0-9]+", body)
    digits = "".join(groups)
    sizes = [len(g) for g in groups] or [0]
    around = text[max(0, start - 30):start]
    return [KINDS.index(kind), len(body), len(digits), len(groups), max(sizes), min(sizes), sizes[-1],
            luhn(digits) if digits else 0, len(set(digits)), body.count("-"), body.count(" "), body.count("."),
            body.count("("), body.count("["), body.count(":"), "::" in body, max(map(len, body.split(":"))), digits[:1] == "0", bool(CUES.search(around)), sum(c in "0123456789" for c in around),
            around[-1:].isspace() or not around, text[end:end + 1].isalnum(), text[end:end + 2][-1:].isdigit(),
            max((int(g) for g in groups if len(g) < 5), default=-1), around.rstrip()[-1:].isdigit(), bool(DATE.match(body)),
            sum(len(g) == 4 and g[:2] in ("19", "20") for g in groups)]


def _examples(text: str) -> list[tuple[list[float], int]]:
    """Spans of a text rewritten in looser forms (label 1), and look-alikes that name nobody (label 0)."""
    made: list[tuple[list[float], int]] = []
    taken = base_spans(text)

    def add(kind: str, start: int, end: int, body: str, label: int, ahead: str = "", behind: str = "") -> None:
        # Only the text near a span counts, so the rest is left out.
        before, after = text[max(0, start - 40):start] + ahead, behind + text[end:end + 5]
        made.append((features(before + body + after, (kind, len(before), len(before) + len(body))), label))

    for kind, start, end in taken:
        body = text[start:end]
        digits = re.sub("[^0-9]", "", body)
        if kind == "email":
            add(kind, start, end, body.replace("@", " (at) "), 1)
            add(kind, start, end, body.replace("@", "[at]").replace(".", "[dot]"), 1)
        elif kind == "phone" and len(digits) >= 10:
            area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
            for form in (f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}"):
                add(kind, start, end, form, 1)
                add("card", start, end, form, 0)
            for form in (digits, f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}", f"{digits[:3]}.{digits[3:]}", f"{digits[:7]} {digits[7:]}"):
                add(kind, start, end, form, 0)
            day = f"20{digits[-2:]}-{int(digits[-4:-2]) % 12 + 1:02}-{int(digits[-6:-4]) % 28 + 1:02}"
            add(kind, start, end, f"{day} {digits[-1]}2", 0, behind=":30:45")
            add(kind, start, end, f"{digits[-1]}5 {day}", 0, ahead="12:30:")
        elif kind == "card":
            add(kind, start, end, ".".join(digits[i:i + 4] for i in range(0, len(digits), 4)), 1)
            wrong = digits[:-1] + str((int(digits[-1]) + 1) % 10)
            for form in (wrong, ".".join(wrong[i:i + 4] for i in range(0, len(wrong), 4)), digits[:10], digits[:8]):
                add(kind, start, end, form, 0)
                add("phone", start, end, form, 0)
            first = next(y for y in range(1900 + int(digits[-2:]), 9999) if luhn("".join(map(str, range(y, y + 4)))))
            years = [" ".join(map(str, range(y, y + 4))) for y in (first - 4, first, first + 4)]
            add(kind, start, end, years[1], 0, ahead=f"{years[0]} ", behind=f" {years[2]}")
            for other in (kind, "phone"):  # numbers in a row, one digit each
                add(other, start, end, " ".join(digits), 0, ahead="7 3 ", behind=" 5 2")
                add(other, start, end, " ".join(digits), 0)
            spaced = " ".join(digits[i:i + 4] for i in range(0, len(digits), 4))
            for form, bad in ((digits, wrong), (spaced, " ".join(wrong[i:i + 4] for i in range(0, len(wrong), 4)))):
                for number, label in ((form, 1), (bad, 0)):  # beside another number
                    add(kind, start, end, number, label, ahead=f"{form} ")
                    add(kind, start, end, number, label, behind=f" {form}")
        elif kind == "ip":
            parts = body.split(".")
            for dot in ("[.]", "(.)", " [dot] ", "(dot)"):
                add(kind, start, end, dot.join(parts), 1)
                add(kind, start, end, dot.join([*parts[:3], "999"]), 0)
            a, b, c, d = (int(p or 0) for p in parts)
            for form in (f"2001:db8:{a:x}:{b:x}::{c:x}{d:02x}", f"fe80::{a:x}{b:02x}:{c:x}{d:02x}", f"2001:db8:0:{a:x}:{b:x}:{c:x}:{d:x}:1"):
                add(kind, start, end, form, 1)
            for form in (f"{a % 24:02}:{b % 60:02}:{c % 60:02}", f"{a:02x}:{b:02x}:{c:02x}:{d:02x}:{a:02x}:{b:02x}", f"{a}:{b}:{c}", f"{a % 10}::{b % 10}"):
                add(kind, start, end, form, 0)
    for span in candidates(text):
        # What has a card's check digit may well be one, so it teaches nothing.
        card = span[0] == "card" and luhn(re.sub("[^0-9]", "", text[span[1]:span[2]]))
        if not card and all(span[2] <= s or e <= span[1] for _, s, e in taken):
            add(span[0], span[1], span[2], text[span[1]:span[2]], 0)
    return made


class Detector(NamedTuple):
    """Boosted trees and each kind's threshold; without trees only the fixed formats are found."""

    trees: boosting.Trees | None
    thresholds: dict[str, float]


def fit(docs: DataFrame, text: str = "text", most_texts: int = 8_000, precision: float = 0.995) -> Detector:
    """Train on examples made from about ``most_texts`` texts that hold digits or ``@``, chosen by hash.

    One example in three is held out.  A kind's threshold is the lowest
    probability from which on at least ``precision`` of the held-out examples
    are right; a kind that never gets there adds no spans.
    """
    send_fewer_rows(docs.sparkSession)
    likely = docs.select(F.col(text).alias("text")).where(F.col("text").rlike(r"[0-9]{3}|[0-9]\.[0-9]|@"))
    share = min(1.0, most_texts / max(1, likely.count()))

    def examples(batches):
        for batch in batches:
            made = [x for t in batch.column("text").to_pylist() for x in _examples(t)]
            if made:
                rows, labels = zip(*made)
                yield pa.RecordBatch.from_pydict({"row": pa.array(rows, pa.list_(pa.float64())), "label": pa.array(labels, pa.int32())})

    chosen = likely.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    made = chosen.mapInArrow(examples, "row array<double>, label int").toPandas()
    if made["label"].nunique() < 2:
        return Detector(None, {})
    made = made.assign(order=made["row"].map(lambda r: hash(tuple(r)))).sort_values("order", kind="stable")
    rows, labels = np.stack(made["row"]).astype(float), made["label"].to_numpy()
    held = np.arange(len(rows)) % 3 == 0
    trees = boosting.fit(rows[~held], labels[~held], trees=60, depth=4)
    chance, thresholds = trees.predict(rows[held]), {}
    for k, kind in enumerate(KINDS):
        mine = rows[held][:, 0] == k
        order = np.argsort(-chance[mine], kind="stable")
        right = np.cumsum(labels[held][mine][order]) / np.arange(1, mine.sum() + 1)
        if (good := np.flatnonzero(right >= precision)).size:
            thresholds[kind] = max(0.5, float(chance[mine][order][good[-1]]))
    return Detector(trees, thresholds)


def find(text: str, detector: Detector) -> list[tuple[str, int, int, bool]]:
    """All spans of a text: the fixed formats, and candidates beside them that the trees accept, likeliest first."""
    base = base_spans(text)
    found = [(*s, True) for s in base]
    loose = [c for c in candidates(text) if c[0] in detector.thresholds and all(c[2] <= s or e <= c[1] for _, s, e in base)]
    if loose:
        chance = detector.trees.predict(np.array([features(text[max(0, s - 40):e + 5], (k, min(s, 40), min(s, 40) + e - s)) for k, s, e in loose], float))
        # Of about equally likely spans the leftmost goes first.
        for i in np.lexsort(([start for _, start, _ in loose], -chance.round(1))):
            kind, start, end = loose[i]
            if chance[i] >= detector.thresholds[kind] and all(end <= s or e <= start for _, s, e, _ in found):
                found.append((kind, start, end, False))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def personal_data(spark: SparkSession, detector: Detector, text: Column) -> Column:
    """The spans of personal data in each text, by start; positions count code points, end exclusive.

    ``base`` marks the fixed formats.  Null and empty texts have no spans.
    """
    sent = spark.sparkContext.broadcast(detector)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        found: list[list] = [[] for _ in range(len(texts))]
        likely = pc.fill_null(pc.match_substring_regex(texts, "[0-9@]|::|(?i:[(\\[{] ?at)"), False)
        for i in np.flatnonzero(likely.to_numpy(zero_copy_only=False)):
            found[i] = [dict(zip(("kind", "start", "end", "base"), s)) for s in find(texts[i].as_py(), sent.value)]
        return pa.array(found, kind)

    return spans(text)


def masked(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """The text with each span replaced by its kind in brackets, such as ``[EMAIL]``; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted(spark: SparkSession, detector: Detector, text: Column) -> Column:
    """Each text with its personal data masked; null stays null."""
    sent = spark.sparkContext.broadcast(detector)

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([t and masked(t, find(t, sent.value)) for t in texts.to_pylist()], pa.string())

    return clean(text)
