"""Column expressions for URLs: authority, origin, percent-encoding, resolution.

Spark's ``parse_url`` rejects URLs without a scheme or with a space in the
path, and its ``HOST`` part drops the port, so the parts are taken by regular
expressions here, following RFC 3986 appendix B.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contactflow.functions.text import col_or

#: RFC 3986 appendix B: scheme, authority, path, query, fragment.
_URI = r"^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$"


def scheme(c) -> Column:
    return F.regexp_extract(col_or(c), _URI, 2)


def authority(c) -> Column:
    """Host and port as written (``''`` when the URL has none)."""
    return F.regexp_extract(col_or(c), _URI, 4)


def has_authority(c) -> Column:
    return F.regexp_extract(col_or(c), _URI, 3) != ""


def path(c) -> Column:
    return F.regexp_extract(col_or(c), _URI, 5)


def has_query(c) -> Column:
    return F.regexp_extract(col_or(c), _URI, 6) != ""


def query(c) -> Column:
    return F.regexp_extract(col_or(c), _URI, 7)


def host_lower(c) -> Column:
    """Lower-cased host without user info and port."""
    auth = F.regexp_replace(authority(c), r"^.*@", "")
    host = F.regexp_replace(auth, r":[0-9]*$", "")
    return F.lower(host)


def with_scheme(c) -> Column:
    """Trimmed URL with ``https://`` prepended unless it starts with ``http``."""
    t = F.trim(col_or(c))
    return F.when(t.startswith("http"), t).otherwise(F.concat(F.lit("https://"), t))


def origin(c) -> Column:
    """``scheme://authority`` of a URL."""
    return F.concat(scheme(c), F.lit("://"), authority(c))


#: Characters kept as-is by :func:`percent_encode` besides letters and digits.
SAFE_URL_CHARS = "_.-~/"


def percent_encode(c) -> Column:
    """UTF-8 percent-encoding keeping ASCII letters, digits and ``_ . - ~ /``.

    Built on ``url_encode`` (form encoding), then adjusted: ``+`` (a space)
    becomes ``%20``, ``*`` is encoded, and ``~`` and ``/`` are kept.
    """
    e = F.url_encode(col_or(c))
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    e = F.replace(e, F.lit("%7E"), F.lit("~"))
    e = F.replace(e, F.lit("%2F"), F.lit("/"))
    return e


def _remove_dot_segments(p: Column) -> Column:
    """RFC 3986 section 5.2.4 on a path, as an array fold over its segments."""
    segs = F.split(p, "/")
    # The first element is '' for an absolute path; keep it as the root marker.
    rest = F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))
    folded = F.aggregate(
        rest,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .when(s == ".", acc)
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(segs, -1)
    trailing = F.when((F.size(segs) > 1) & last.isin(".", ".."), F.array(F.lit(""))) \
        .otherwise(F.array().cast("array<string>"))
    joined = F.array_join(F.concat(folded, trailing), "/")
    return F.when(p.startswith("/"), F.concat(F.lit("/"), joined)).otherwise(p)


def resolve(base, ref) -> Column:
    """Resolve reference ``ref`` against absolute URL ``base`` (RFC 3986 section 5.2).

    Handles absolute references, network-path (``//host``), absolute-path
    (``/x``), relative paths with ``.`` and ``..``, query-only and
    fragment-only references.
    """
    base, ref = col_or(base), col_or(ref)
    r_scheme = scheme(ref)
    r_has_auth = has_authority(ref)
    r_path = path(ref)
    r_has_query = has_query(ref)
    r_frag = F.regexp_extract(ref, _URI, 9)
    b_scheme = scheme(base)
    b_auth = authority(base)
    b_path = path(base)
    b_query_part = F.regexp_extract(base, _URI, 6)

    merged = F.when(has_authority(base) & (b_path == ""), F.concat(F.lit("/"), r_path)) \
        .otherwise(F.concat(F.regexp_extract(b_path, r"^(.*/)?[^/]*$", 1), r_path))
    target_path = F.when(r_path.startswith("/"), _remove_dot_segments(r_path)) \
        .otherwise(_remove_dot_segments(merged))
    ref_query_part = F.regexp_extract(ref, _URI, 6)

    same_doc = F.concat(b_scheme, F.lit("://"), b_auth, b_path,
                        F.when(r_has_query, ref_query_part).otherwise(b_query_part))
    by_path = F.concat(b_scheme, F.lit("://"), b_auth, target_path, ref_query_part)
    # With a host of its own the reference keeps that, and only its path is cleaned.
    own_host = F.concat(F.when(r_scheme != "", r_scheme).otherwise(b_scheme), F.lit("://"), authority(ref),
                        _remove_dot_segments(r_path), ref_query_part)

    resolved_no_frag = (
        F.when(r_has_auth, own_host)
        .when(r_scheme != "", F.regexp_replace(ref, r"#.*$", ""))
        .when(r_path == "", same_doc)
        .otherwise(by_path)
    )
    frag = F.when(F.contains(ref, F.lit("#")), F.concat(F.lit("#"), r_frag)).otherwise(F.lit(""))
    return F.concat(resolved_no_frag, frag)
