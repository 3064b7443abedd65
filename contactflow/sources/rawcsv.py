"""Raw CSV uploads: ragged lines to numbered contact rows.

An upload arrives as a table of lines (``line_no, line``).  Each line is
parsed as CSV with built-in regular expressions (comma separator, ``"``
quoting, ``""`` escapes), so splitting, counting and repairing fields runs
in the scan's code-generated stage.  Lines that are too wide are repaired by
folding their surplus field into the company and are also set aside with
their original text.  Row numbers follow the true file order, computed by
ranges of ``line_no``, whatever the file split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.functions.text import EM_DASH, strip_ws
from contactflow.operators.ordering import number_rows

#: Header fields of an upload, as our column names.
RAW_COLUMNS = ("name", "title", "company", "video_url")

#: One CSV field and the comma after it: quoted (with ``""`` escapes) or bare.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*),'

#: Joins the two company fragments of a wide row.
COMPANY_JOIN = f" {EM_DASH} "

#: Joins the two parts of a title with a stray comma.
TITLE_JOIN = ", "


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line, unquoted and unescaped."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines without the header (lowest ``line_no``) and without empty lines; ``\\r`` stripped."""
    # One number: the header's line number, pushed down to the scan as a filter.
    header_no = lines.agg(F.min("line_no")).first()[0]
    if header_no is None:
        return lines.withColumn("_text", F.col("line")).limit(0)
    body = (lines.where(F.col("line_no") > F.lit(header_no))
            .withColumn("_text", F.regexp_replace(F.col("line"), "\r$", "")))
    return body.where(F.col("_text") != "")


def _null_if_empty(c: Column) -> Column:
    return F.when(c != "", c)


def _fragment(c: Column) -> Column:
    t = strip_ws(c)
    return F.when((t != "") & (F.lower(t) != "nan"), t)


def parse_lines(lines: DataFrame, surplus: str = "company") -> DataFrame:
    """Add ``fields`` (count), ``wide`` and the four contact columns to each data line.

    ``surplus`` names the column that a wide line's extra field belongs to:
    ``company`` (fields 3 and 4) or ``title`` (fields 2 and 3).
    """
    if surplus not in ("company", "title"):
        raise ValueError(f"surplus is 'company' or 'title', not {surplus!r}")
    body = data_lines(lines).withColumn("_f", csv_fields(F.col("_text")))
    n = F.size("_f")
    at = lambda i: F.try_element_at(F.col("_f"), F.lit(i))
    wide = n > len(RAW_COLUMNS)
    if surplus == "company":
        wide_title, wide_company = at(2), F.concat_ws(COMPANY_JOIN, _fragment(at(3)), _fragment(at(4)))
    else:
        wide_title, wide_company = F.concat_ws(TITLE_JOIN, _fragment(at(2)), _fragment(at(3))), _fragment(at(4))
    return body.select(
        "line_no", "line", n.cast("int").alias("fields"), wide.alias("wide"),
        _null_if_empty(at(1)).alias("name"),
        _null_if_empty(F.when(wide, wide_title).otherwise(at(2))).alias("title"),
        _null_if_empty(F.when(wide, wide_company).otherwise(at(3))).alias("company"),
        _null_if_empty(F.when(wide, at(5)).otherwise(at(4))).alias("video_url"),
    )


def bad_rows(lines: DataFrame) -> DataFrame:
    """Lines wider than the header: ``line_no, line, fields``."""
    return parse_lines(lines).where("wide").select("line_no", "line", "fields")


def repaired_rows(lines: DataFrame) -> DataFrame:
    """Wide lines with the surplus field folded into the company."""
    return parse_lines(lines).where("wide").select("line_no", *RAW_COLUMNS)


def source_order_numbering(lines: DataFrame) -> DataFrame:
    """``line_no, source_order``: 0-based rank of each data line in file order."""
    return number_rows(data_lines(lines).select("line_no"), "line_no", "source_order")


def load_contacts(lines: DataFrame, surplus: str = "company") -> DataFrame:
    """Numbered contact rows from raw lines: ``source_order, line_no, name, title, company, video_url, wide``."""
    parsed = parse_lines(lines, surplus)
    numbered = number_rows(parsed, "line_no", "source_order")
    return numbered.select("source_order", "line_no", *RAW_COLUMNS, "wide")
