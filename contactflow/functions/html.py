"""Column expressions over raw HTML: visible text, meta tags, JSON-LD and anchors.

Pages are processed where they are scanned: every expression here is a
built-in regular expression or higher-order array function, so page bodies
never leave the JVM and never cross a shuffle before they are reduced to the
few short values a job needs.

These are regular-expression readings of HTML, not a parser: badly broken
markup can read differently from a browser's DOM.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from contactflow.functions.text import col_or, fold_ascii, squeeze, strip_ws

#: The standard named character references that end in a semicolon, those of common characters first, as Spark looks them up in this order.
NAMED_REFERENCES = {name[:-1]: char for name, char in sorted(html5.items(), key=lambda x: (len(x[1]), x[1])) if name.endswith(";")}

#: Elements whose content is not visible text, and comments.
_HIDDEN = r"(?is)<!--.*?(-->|$)|<script\b[^>]*>.*?(</script\s*>|$)|<style\b[^>]*>.*?(</style\s*>|$)"
_TAG = r"(?s)<[/!?]?[A-Za-z][^>]*>|<![^>]*>"


def _referenced(name: Column) -> Column:
    """The character that a reference such as ``eacute``, ``#233`` or ``#xE9`` stands for; null if none."""
    hexadecimal = F.lower(F.substring(name, 2, 1)) == "x"
    code = F.when(hexadecimal, F.conv(F.substring(name, F.lit(3), F.length(name)), 16, 10)).otherwise(F.substring(name, F.lit(2), F.length(name)))
    point = code.try_cast("long")
    valid = point.between(1, 0xD7FF) | point.between(0xE000, 0x10FFFF)
    numeric = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(point), 8, "0")), "UTF-32"))
    named = F.create_map(*[F.lit(x) for pair in NAMED_REFERENCES.items() for x in pair])
    return F.when(name.startswith("#"), numeric).otherwise(F.try_element_at(named, name))


def decode_entities(c) -> Column:
    """Decode all standard named and numeric character references; ``&amp;`` last, so text is decoded once."""
    s = col_or(c)
    names = F.array_distinct(F.regexp_extract_all(s, F.lit("&(#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);"), 1))
    # The fold is interpreted, so it only runs on text that has a reference.
    decoded = F.aggregate(F.filter(names, lambda n: n != "amp"), s, lambda text, name: F.replace(
        text, F.concat(F.lit("&"), name, F.lit(";")), F.coalesce(_referenced(name), F.concat(F.lit("&"), name, F.lit(";")))))
    return F.replace(F.when(F.contains(s, F.lit("&")), decoded).otherwise(s), F.lit("&amp;"), F.lit("&"))


def visible_text(c) -> Column:
    """Text nodes joined by spaces, without scripts, styles, comments or markup."""
    s = F.regexp_replace(col_or(c), _HIDDEN, " ")
    s = F.regexp_replace(s, _TAG, " ")
    return decode_entities(s)


def page_text(c) -> Column:
    """Lower-case ASCII visible text with white-space runs collapsed (for name matching)."""
    return F.lower(squeeze(fold_ascii(visible_text(c))))


def text_segments(c) -> Column:
    """The page's text nodes in document order, each as :func:`page_text` reads it; empty ones are left out."""
    nodes = F.regexp_replace(F.regexp_replace(F.replace(col_or(c), F.lit("\0"), F.lit(" ")), _HIDDEN, "\0"), _TAG, "\0")
    read = F.lower(squeeze(fold_ascii(decode_entities(nodes))))
    return F.filter(F.transform(F.split(read, "\0"), lambda t: F.trim(t)), lambda t: t != "")


#: A meta tag up to its end, which a ``>`` inside a quoted value isn't.
_META = r'(?i)<meta(?:[^>"]++|"[^"]*+")*+'


def _meta_value(html: Column, attr: str, value: str) -> Column:
    """``content`` of the first meta tag that names itself so before its content."""
    after_name = F.transform(F.regexp_extract_all(html, F.lit(_META), 0),
                             lambda tag: F.get(F.split(tag, f'(?i){attr}="{value}"', 2), F.lit(1)))
    contents = F.transform(after_name, lambda rest: F.regexp_extract(rest, '(?i)content="([^"]+)"', 1))
    return F.get(F.filter(contents, lambda found: found != ""), F.lit(0))


def meta_title(c) -> Column:
    """``content`` of the first ``<meta property="og:title" ...>`` tag, or null."""
    return _meta_value(col_or(c), "property", "og:title")


def meta_description(c) -> Column:
    """``content`` of the first ``<meta name="description" ...>`` tag, or null."""
    return _meta_value(col_or(c), "name", "description")


def meta_published(c) -> Column:
    """``content`` of the first ``<meta itemprop="datePublished" ...>`` tag, or null."""
    return _meta_value(col_or(c), "itemprop", "datePublished")


#: A script element, and the type of those that hold linked data.
_SCRIPT = r"(?is)<script\b.*?</script\s*+>"
_LINKED_DATA = r"""(?i)\stype\s*+=\s*+["']?application/ld\+json\b"""


def _linked_data(html: Column) -> Column:
    """The contents of a page's JSON-LD script elements, in document order."""
    elements = F.transform(F.regexp_extract_all(html, F.lit(_SCRIPT), 0), lambda e: F.split(e, ">", 2))
    return F.transform(F.filter(elements, lambda e: e[0].rlike(_LINKED_DATA)),
                       lambda e: F.regexp_replace(e[1], "</[^<]*+$", ""))


def jsonld_video_objects(c) -> Column:
    """JSON texts of the top-level ``VideoObject`` items of a page's JSON-LD blocks.

    A block holding one object counts alone; a list contributes its items.
    Unparsable blocks and non-object items are skipped.  Document order is kept.
    """
    blocks = _linked_data(col_or(c))
    as_list = F.transform(blocks, lambda b: F.from_json(
        F.when(F.ltrim(b).startswith("["), F.trim(b)).otherwise(F.concat(F.lit("["), F.trim(b), F.lit("]"))),
        "array<string>"))
    items = F.flatten(F.transform(as_list, lambda a: F.coalesce(a, F.array().cast("array<string>"))))
    return F.filter(items, lambda i: F.get_json_object(i, "$['@type']") == "VideoObject")


def first_json_field(objects: Column, field: str) -> Column:
    """The first non-empty value of ``field`` among JSON object texts, or null."""
    values = F.transform(objects, lambda o: F.get_json_object(o, f"$['{field}']"))
    present = F.filter(values, lambda v: v.isNotNull() & (v != ""))
    return F.try_element_at(present, F.lit(1))


#: An ``<a ...>`` element with an ``href`` attribute: href (three quoting forms) and inner HTML.
_ANCHOR = (r"(?is)<a\s(?:[^>]*?\s)?href\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))[^>]*>(.*?)"
           r"(?:</a\s*>|(?=<a\s)|$)")


def anchors(c) -> Column:
    """Array of ``struct(href, text)`` for each anchor with an href, in document order.

    ``href`` is trimmed; ``text`` is the element's visible text, trimmed and
    lower-cased.
    """
    html = col_or(c)
    dq = F.regexp_extract_all(html, F.lit(_ANCHOR), 1)
    sq = F.regexp_extract_all(html, F.lit(_ANCHOR), 2)
    bare = F.regexp_extract_all(html, F.lit(_ANCHOR), 3)
    inner = F.regexp_extract_all(html, F.lit(_ANCHOR), 4)
    return F.transform(
        F.arrays_zip(dq, sq, bare, inner),
        lambda z: F.struct(
            strip_ws(decode_entities(F.concat(z["0"], z["1"], z["2"]))).alias("href"),
            F.lower(strip_ws(visible_text(z["3"]))).alias("text"),
        ),
    )
