"""Column expressions for text clean-up and match keys.

All functions take and return :class:`pyspark.sql.Column` objects built from
Spark's own SQL functions, so they run inside whole-stage code generation on
the executors and never call back into Python.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space as Python's ``str.split`` sees it: Unicode white space plus the
#: ASCII information separators U+001C..U+001F.
WS = r"[\s\x{1c}-\x{1f}]"
_WS_RUN = rf"(?U){WS}+"
_WS_EDGES = rf"(?U)^{WS}+|{WS}+$"

EM_DASH = "—"
EN_DASH = "–"


def col_or(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(col_or(c), _WS_EDGES, "")


def squeeze(c) -> Column:
    """Trim and collapse each white-space run to a single space."""
    return F.trim(F.regexp_replace(col_or(c), _WS_RUN, " "))


def whole_words(terms) -> str:
    """A pattern for any of ``terms`` between word boundaries, ignoring case."""
    return r"(?iU)\b(?:" + "|".join(map(re.escape, terms)) + r")\b"


def without_parentheses(c) -> Column:
    """Text without ``(...)`` groups."""
    return F.regexp_replace(col_or(c), r"\([^)]*\)", "")


def empty_to_null(c) -> Column:
    c = col_or(c)
    return F.when(c != "", c)


def is_blank(c) -> Column:
    """True for null, empty or white-space-only text."""
    c = col_or(c)
    return c.isNull() | (strip_ws(c) == "")


def worked_out_once(value: Column, use) -> Column:
    """``use`` of a value that is computed once per row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def filled(c) -> Column:
    """1 when the value is neither null nor the empty string, else 0."""
    c = col_or(c)
    return F.when(c.isNotNull() & (c != ""), F.lit(1)).otherwise(F.lit(0))


# --------------------------------------------------------------------------
# Deduplication keys
# --------------------------------------------------------------------------

#: Literals deleted from a lower-cased name before keying, in this order.
NAME_KEY_DROPPED = (" (jj)", "(jj)")


def name_key(c, dropped=NAME_KEY_DROPPED) -> Column:
    """Name match key: lower-case, no ASCII quotes, dropped literals removed, squeezed.

    Null or empty names give ``''`` so that missing matches missing.
    """
    k = F.translate(F.lower(strip_ws(col_or(c))), "\"'", "")
    for literal in dropped:
        k = F.replace(k, F.lit(literal), F.lit(""))
    return F.coalesce(squeeze(k), F.lit(""))


def company_key(c, separators=(EM_DASH, "-")) -> Column:
    """Company match key: the text before the first separator, lower-cased and squeezed.

    Each separator is cut in turn (first em dash, then first hyphen); an en
    dash does not cut.  Null or empty gives ``''``.
    """
    k = F.lower(strip_ws(col_or(c)))
    for sep in separators:
        k = F.substring_index(k, sep, 1)
    return F.coalesce(squeeze(k), F.lit(""))


# --------------------------------------------------------------------------
# Company names and slugs
# --------------------------------------------------------------------------

#: What parts a company text: any dash, or only one with white space on both sides.
ANY_DASH = f"[{EM_DASH}{EN_DASH}-]"
SPACED_DASH = f"(?U)(?<={WS}){ANY_DASH}(?={WS})"


def clean_company(c, separator: str = ANY_DASH) -> Column:
    """The last non-blank segment between separators, without ``(...)`` groups, squeezed.

    When every piece is blank the whole text is kept.  Null, blank and empty
    results are null.
    """
    c = col_or(c)
    nonblank = F.filter(F.split(c, separator), lambda p: F.regexp_replace(p, _WS_EDGES, "") != "")
    last = worked_out_once(nonblank, lambda found: F.when(F.size(found) > 0, F.element_at(found, -1)).otherwise(c))
    return F.when(~is_blank(c), worked_out_once(squeeze(without_parentheses(last)), empty_to_null))


def slug(c) -> Column:
    """Lower-cased text reduced to ``a-z0-9`` (accented letters are dropped)."""
    return F.regexp_replace(F.lower(col_or(c)), "[^a-z0-9]", "")


def tokens(c) -> Column:
    """Maximal runs of ``a-z0-9`` after lower-casing; null gives an empty array."""
    return F.coalesce(F.regexp_extract_all(F.lower(col_or(c)), F.lit("([a-z0-9]+)"), 1),
                      F.array().cast("array<string>"))


# --------------------------------------------------------------------------
# ASCII folding
# --------------------------------------------------------------------------

#: Letters without a Unicode decomposition and their ASCII spelling.
SPECIAL_LETTERS = {
    "Æ": "AE", "æ": "ae", "Ø": "O", "ø": "o", "ß": "ss",
    "Œ": "OE", "œ": "oe", "Þ": "Th", "þ": "th", "Ð": "D",
    "ð": "d", "Đ": "D", "đ": "d", "Ł": "L", "ł": "l",
    "Ħ": "H", "ħ": "h", "ı": "i", "Ĳ": "IJ", "ĳ": "ij",
    "ĸ": "q", "Ŀ": "L", "ŀ": "l", "Ŋ": "Ng", "ŋ": "ng",
    "Ŧ": "T", "ŧ": "t", "ſ": "s",
}

#: Punctuation and symbols with a close ASCII spelling (others are removed).
SYMBOLS = {
    "‘": "'", "’": "'", "‚": ",", "‛": "'",
    "“": '"', "”": '"', "„": ",,", "‟": '"',
    "′": "'", "″": '"', "‹": "<", "›": ">",
    "«": "<<", "»": ">>", "–": "-", "—": "--", "‒": "-",
    "‐": "-", "‑": "-", "―": "--", "•": "*", "·": "*",
    "…": "...", "©": "(c)", "®": "(r)", "™": "(tm)",
    "\u00a0": " ", "\u2002": " ", "\u2003": " ", "\u2009": " ", "\u200a": " ",
    "\u202f": " ", "\u3000": " ", "×": "x", "÷": "/", "°": "deg",
    "¿": "?", "¡": "!", "€": "EUR", "£": "PS",
}


def _decomposed_latin() -> dict[str, str]:
    """Latin letters that decompose to an ASCII base letter."""
    out = {}
    for cp in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = unicodedata.normalize("NFKD", ch)[:1]
        if base.isascii() and base.isalpha() and ch not in SPECIAL_LETTERS:
            out[ch] = base
    return out


def _fold_maps():
    single = _decomposed_latin()
    multi = {}
    for src, dst in {**SPECIAL_LETTERS, **SYMBOLS}.items():
        if len(dst) == 1:
            single[src] = dst
        else:
            multi[src] = dst
    return single, multi


_FOLD_SINGLE, _FOLD_MULTI = _fold_maps()
_FOLD_FROM = "".join(_FOLD_SINGLE)
_FOLD_TO = "".join(_FOLD_SINGLE[k] for k in _FOLD_FROM)


def fold_ascii(c) -> Column:
    """Fold text to ASCII: accents dropped, curly quotes straightened, symbols spelled.

    Latin letters and common symbols are mapped by a table, and any remaining
    non-ASCII character is removed, combining marks included.
    """
    c = col_or(c)
    s = F.translate(c, _FOLD_FROM, _FOLD_TO)
    for src, dst in _FOLD_MULTI.items():
        s = F.replace(s, F.lit(src), F.lit(dst))
    return F.regexp_replace(s, r"[^\x{00}-\x{7f}]", "")


# --------------------------------------------------------------------------
# Person names
# --------------------------------------------------------------------------

#: Words after a surname that tell generations apart.
GENERATIONS = ("Jr.", "Sr.", "II", "III", "IV")


def without_quoted(c) -> Column:
    """Text without what stands between two quote marks, straight ones of either kind, marks included.

    Marks pair up from the left; one left over stays, with the text after it.
    """
    def outside(text: Column) -> Column:
        parts = F.split(text, "[\"']")
        kept = F.array_join(F.filter(parts, lambda _, i: i % 2 == 0), "")
        rest = F.length(F.element_at(parts, -1))
        return F.when(F.size(parts) % 2 == 1, kept).otherwise(
            F.concat(kept, F.substring(text, F.length(text) - rest, rest + 1)))

    return worked_out_once(col_or(c), outside)


def name_tokens(c, generations=GENERATIONS) -> Column:
    """ASCII name tokens without quoted nicknames, generation words and parentheses.

    A generation word ends at a word boundary, so a dot at the very end keeps it.
    """
    c = col_or(c)
    # Most names are ASCII already, and folding is the dearest step.
    full = without_quoted(strip_ws(F.when(c.rlike(r"[^\x{00}-\x{7f}]"), fold_ascii(c)).otherwise(c)))
    bare = without_parentheses(F.regexp_replace(full, whole_words(generations), ""))
    return F.coalesce(F.filter(F.split(bare, _WS_RUN), lambda p: p != ""), F.array().cast("array<string>"))


def first_name(tokens_col: Column) -> Column:
    """Lower-cased first token, ``''`` when there is none."""
    return F.coalesce(F.lower(F.try_element_at(tokens_col, F.lit(1))), F.lit(""))


def last_name(tokens_col: Column) -> Column:
    """Lower-cased last token when there are two or more tokens, else ``''``."""
    return F.when(F.size(tokens_col) >= 2, F.lower(F.element_at(tokens_col, -1))).otherwise(F.lit(""))
