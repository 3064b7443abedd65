"""The full contact run, from raw upload lines to the shortlist and report.

``contact_shortlist`` builds one plan end to end.  ``stage_resume`` runs the
same stages one by one, saving each stage's table in a run folder on shared
storage; a stage whose table is already complete there is not run again, so
a run that stopped (a lost job, a failed stage) restarts where it stopped.
Each stage reads the previous stage's saved table, which also cuts the
lineage between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.operators import companies, dedup, emails, quality, review, sites, titles
from contactflow.plans import inputs
from contactflow.sources import rawcsv
from contactflow.sources.sinks import materialize, output_dir, write_table


def _stages(spark: SparkSession, base_dir: str, as_of, deep: bool):
    """The ordered stages: name and a function from the previous stage's table to this one's."""
    rules = lambda: inputs.domain_rules(spark, base_dir)
    snap = lambda html=True: inputs.snapshot(spark, base_dir, with_html=html)
    return [
        ("contacts", lambda _: rawcsv.load_contacts(inputs.speaker_lines(spark, base_dir))
         .drop("line_no", "wide")),
        ("senior", lambda df: dedup.dedup_best(titles.title_filter(df))),
        ("websites", lambda df: companies.resolve_website(df, rules(), snap(False))),
        ("overrides", lambda df: review.override_apply(df, inputs.overrides(spark, base_dir), as_of)),
        ("site_check", lambda df: sites.site_verification(df, snap(), as_of, deep)),
        ("emails", lambda df: emails.email_enrichment(df, inputs.suffixes(spark, base_dir),
                                                      inputs.preferences(spark, base_dir))),
    ]


def contact_shortlist(spark: SparkSession, base_dir: str, n: int = quality.DEFAULT_TARGET,
                      as_of=inputs.AS_OF, deep: bool = False, out_dir: str | None = None) -> DataFrame:
    """Raw lines to the tiered top ``n`` with e-mail guesses; the report is written beside it."""
    df = None
    for _, step in _stages(spark, base_dir, as_of, deep):
        df = step(df)
    target = output_dir(spark, out_dir, "contact_shortlist")
    if target:
        write_table(df, f"{target}/enriched")
        df = spark.read.parquet(f"{target}/enriched")
    else:
        df = materialize(df)
    top = quality.tiered_top_n(df, n)
    if target:
        write_table(top.orderBy("source_order"), f"{target}/shortlist")
        write_table(quality.quality_report(df, spark.read.parquet(f"{target}/shortlist"), n),
                    f"{target}/quality_report")
        top = spark.read.parquet(f"{target}/shortlist")
    return top.orderBy("source_order")


def _complete(spark: SparkSession, path: str) -> bool:
    """Whether a stage table at ``path`` was fully written (Spark's ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stage_resume(spark: SparkSession, base_dir: str, run_dir: str | None = None, n: int = quality.DEFAULT_TARGET,
                 as_of=inputs.AS_OF, deep: bool = False) -> DataFrame:
    """Run the workflow stage by stage in ``run_dir``, skipping stages already complete there.

    ``run_dir`` defaults to a new folder under the cluster's checkpoint folder
    (or the warehouse folder); pass the same folder again to resume a run.
    Returns the shortlist read back from the run folder.  A folder that holds a
    run with other parameters is refused.
    """
    target = output_dir(spark, run_dir, "stage_resume")
    asked, kept = [(base_dir.rstrip("/"), n, str(as_of), deep)], f"{target}/parameters"
    if not _complete(spark, kept):
        write_table(spark.createDataFrame(asked, "base_dir string, n int, as_of string, deep boolean"), kept)
    elif (before := tuple(spark.read.parquet(kept).first())) != asked[0]:
        raise ValueError(f"{target} holds a run with other parameters: {before}, not {asked[0]}")
    previous = None
    for name, step in _stages(spark, base_dir, as_of, deep):
        path = f"{target}/{name}"
        if not _complete(spark, path):
            write_table(step(previous), path)
        previous = spark.read.parquet(path)
    path = f"{target}/shortlist"
    if not _complete(spark, path):
        write_table(quality.tiered_top_n(previous, n).orderBy("source_order"), path)
    shortlist = spark.read.parquet(path)
    report = f"{target}/quality_report"
    if not _complete(spark, report):
        write_table(quality.quality_report(previous, shortlist, n), report)
    return shortlist.orderBy("source_order")
