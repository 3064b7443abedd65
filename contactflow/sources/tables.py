"""Reading the workflow's input tables.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet``.  Reads select
only the columns a job needs so that Parquet column pruning and filter pushdown
reach the scan, and they fail early with a clear message when a table or a
required column is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

#: Columns each input table must carry, with their Spark SQL types.
TABLE_COLUMNS: dict[str, dict[str, str]] = {
    "appearances": {
        "source_order": "bigint", "name": "string", "title": "string",
        "company": "string", "video_url": "string",
    },
    "speaker_lines": {"line_no": "bigint", "line": "string"},
    "uploads": {"first_line": "bigint", "file_name": "string", "uploaded_at": "timestamp_ntz"},
    "page_snapshot": {
        "url": "string", "attempt": "int", "status": "int", "final_url": "string",
        "html": "string", "fetched_at": "timestamp",
    },
    "review_overrides": {
        "review_id": "bigint", "name": "string", "company": "string",
        "verified": "string", "verification_source": "string", "verified_at": "date",
    },
    "domain_rules": {"priority": "int", "keyword": "string", "domain": "string"},
    "email_preferences": {"domain": "string", "patterns": "array<string>"},
    "public_suffixes": {"suffix": "string"},
}


#: Keeps line breaks, backslashes and outer spaces in CSV sheets; an empty text reads as null.
SHEET_FORMAT = {"header": True, "quote": '"', "escape": '"',
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


class MissingInputError(ValueError):
    """An input table or one of its required columns is absent."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Raise :class:`MissingInputError` when ``df`` lacks any of ``columns``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingInputError(f"{what} is missing required column(s): {', '.join(missing)}")


def read_saved(spark: SparkSession, path: str, columns: list[str], what: str) -> DataFrame:
    """Some columns of a table that an earlier run saved; names the table when it is missing."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        raise MissingInputError(f"{what} not found") from exc
    require_columns(df, columns, what)
    return df.select(*columns)


def read_sheet(spark: SparkSession, path: str, columns=("name", "company", "verified")) -> DataFrame:
    """A CSV sheet with a header, all columns text, as :func:`~contactflow.sources.sinks.write_csv` writes it.

    Raises :class:`MissingInputError` when the sheet or one of ``columns`` is missing.
    """
    try:
        df = spark.read.options(**SHEET_FORMAT, multiLine=True).csv(path)
    except AnalysisException as exc:
        raise MissingInputError(f"sheet not found at {path}") from exc
    require_columns(df, columns, f"sheet {path}")
    return df


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one input table, checked against :data:`TABLE_COLUMNS`.

    ``columns`` restricts the projection (default: the table's declared
    columns), which keeps wide columns such as page bodies out of jobs that do
    not need them.
    """
    path = table_path(base_dir, name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        raise MissingInputError(f"input table {name!r} not found at {path}") from exc
    declared = TABLE_COLUMNS.get(name)
    wanted = columns if columns is not None else (list(declared) if declared else df.columns)
    require_columns(df, wanted, f"table {name!r}")
    out = df.select(*wanted)
    if declared:
        out = out.select(*[
            out[c].cast(declared[c]).alias(c) if c in declared else out[c] for c in wanted
        ])
    return out
