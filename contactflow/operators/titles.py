"""Seniority tests on job titles.

Two tests exist.  :func:`title_filter` keeps contacts whose title names a
senior role by whole words; it is the first stage of every contact run.
:func:`senior_narrow` is a stricter substring test used only when scoring
video evidence (a "Vice President" or "Director" passes the first and fails
the second).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.functions.text import col_or, is_blank, whole_words

#: Whole-word terms that make a title senior (matched ignoring case).
SENIOR_TERMS = (
    "CEO", "CMO", "CFO", "CTO", "COO", "Chief", "C-Suite", "CSuite", "VP",
    "Vice President", "SVP", "EVP", "President", "Director", "Managing Director",
    "Global Head", "Head of", "Head", "GM", "Founder",
)

#: Whole-word terms that reject a title, whatever else it says.
JUNIOR_TERMS = (
    "Assistant", "Assistant to", "Associate", "Junior", "Intern", "Analyst",
    "Consultant", "Advisor", "Lecturer", "Professor", "Former", "Retired",
)

#: Word starts that reject a title (``Ex-CEO``).
JUNIOR_PREFIXES = ("Ex-",)

#: Case-sensitive texts that mark a title as not given.
TITLE_PLACEHOLDERS = ("(Title not stated)", "(Title not specified)", "—")

#: Substrings that fail the narrow test, checked first.
NARROW_DENIED = ("manager", "director", "analyst", "consultant")

#: Substrings that pass the narrow test.
NARROW_ALLOWED = ("chief", "cmo", "cto", "cfo", "ceo", "vp", "svp", "evp",
                  "founder", "co-founder", "cofounder")


def _word_starts(prefixes) -> str:
    return r"(?iU)\b(?:" + "|".join(re.escape(p) for p in prefixes) + ")"


@dataclass(frozen=True)
class TitleRules:
    """Rule set of :func:`is_senior_title`; defaults are the workflow's lists."""

    senior_terms: tuple = SENIOR_TERMS
    junior_terms: tuple = JUNIOR_TERMS
    junior_prefixes: tuple = JUNIOR_PREFIXES
    placeholders: tuple = TITLE_PLACEHOLDERS

    def deny_pattern(self) -> str:
        parts = [whole_words(self.junior_terms)]
        if self.junior_prefixes:
            parts.append(_word_starts(self.junior_prefixes))
        return "|".join(f"(?:{p})" for p in parts)

    def allow_pattern(self) -> str:
        return whole_words(self.senior_terms)


DEFAULT_TITLE_RULES = TitleRules()


def is_senior_title(title, rules: TitleRules = DEFAULT_TITLE_RULES) -> Column:
    """True when the title is present, has no placeholder or junior term, and names a senior role."""
    t = col_or(title)
    placeholder = F.lit(False)
    for p in rules.placeholders:
        placeholder = placeholder | F.contains(t, F.lit(p))
    ok = (~is_blank(t)) & ~placeholder & ~t.rlike(rules.deny_pattern()) & t.rlike(rules.allow_pattern())
    return F.coalesce(ok, F.lit(False))


def title_filter(df: DataFrame, rules: TitleRules = DEFAULT_TITLE_RULES,
                 title_col: str = "title") -> DataFrame:
    """Keep rows, unchanged, whose title passes :func:`is_senior_title`.

    A pure filter: it fuses into the scan's code-generated stage and needs no
    shuffle.  Repeated rows are all kept.
    """
    return df.where(is_senior_title(F.col(title_col), rules))


def senior_narrow(title, denied=NARROW_DENIED, allowed=NARROW_ALLOWED) -> Column:
    """The narrow substring test: no denied substring, and an allowed one."""
    t = F.lower(F.coalesce(col_or(title), F.lit("")))
    deny = F.lit(False)
    for k in denied:
        deny = deny | F.contains(t, F.lit(k))
    allow = F.lit(False)
    for k in allowed:
        allow = allow | F.contains(t, F.lit(k))
    return ~deny & allow


def title_filter_narrow(df: DataFrame, title_col: str = "title") -> DataFrame:
    """Add ``senior_narrow``: whether the title passes the narrow substring test."""
    return df.withColumn("senior_narrow", senior_narrow(F.col(title_col)))
