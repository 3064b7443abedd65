"""Groups of rows that are linked directly or through other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.functions.text import clean_company, company_key, worked_out_once
from contactflow.operators.emails import add_name_parts
from contactflow.sources.sinks import materialize

#: Company texts that say nothing, lower-cased.
NO_COMPANY = ("(company not stated)", "nan")


def _towards_minimum(edges: DataFrame, near: DataFrame) -> DataFrame:
    """Link the nodes of ``near`` (u, v) to the smallest node next to u in ``edges``, u included."""
    least = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
    return near.join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """Give each linked node its component, named by the component's smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Each step is a grouped minimum and a join, so a node with very many links
    is never gathered in one place.  Returns ``node, component``; nodes without
    a link to another node are absent, links that hold null are ignored.
    """
    def oriented(df: DataFrame) -> DataFrame:
        return (df.where("u <> v")
                .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())

    edges = materialize(oriented(links.select(F.col(first).alias("u"), F.col(second).alias("v"))))
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v"), F.col("v")).distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        large = oriented(_towards_minimum(both, both.where("v > u")))
        small = _towards_minimum(large, large).union(
            large.groupBy("u").agg(F.min("v").alias("v")))
        edges = materialize(oriented(small))


def person_identities(contacts: DataFrame) -> DataFrame:
    """``source_order, person_id, appearances``: which appearances belong to one person.

    Rows with the same first and last name are linked when they share the
    company's match key, its cleaned name or the video link.  Each row meets
    the first row with that name and feature rather than every other one, so a
    common feature costs one link per row.  Only first rows are then linked
    with each other, where one row meets several; all others follow theirs.
    """
    def bare(part: str):
        return F.regexp_replace(part, "[^a-z0-9]", "")

    def firm(text):
        return worked_out_once(text, lambda c: F.when(c.rlike(r"[\p{L}\p{N}]") & ~F.lower(c).isin(*NO_COMPANY), c))

    features = F.array(
        F.struct(F.lit("key").alias("kind"), firm(company_key("company")).alias("value")),
        F.struct(F.lit("clean").alias("kind"), firm(F.lower(clean_company("company"))).alias("value")),
        F.struct(F.lit("video").alias("kind"), F.when(F.col("video_url").startswith("http"), F.col("video_url")).alias("value")))
    # Unfolded from an array of one: the filters then don't repeat the work that made the names and features.
    named = add_name_parts(contacts.select("source_order", "name", "company", "video_url")).select(
        "source_order", F.inline(F.array(F.struct(bare("first").alias("first"), bare("last").alias("last"), features.alias("features")))))
    held = (materialize(named.where("first <> '' and last <> ''")).select("source_order", "first", "last", F.inline("features"))
            .where("value is not null"))
    keys = ["first", "last", "kind", "value"]
    firsts = held.groupBy(*keys).agg(F.min("source_order").alias("root"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    met = materialize(held.join(firsts, keys).groupBy("source_order").agg(F.array_sort(F.collect_set("root")).alias("roots"))
                      .select("source_order", F.col("roots")[0].alias("root"), F.slice("roots", 2, len(keys)).alias("others")))
    joined = components(met.select("root", F.explode("others").alias("other")), "root", "other")
    groups = materialize(met.join(joined, F.col("root") == F.col("node"), "left")
                         .select("source_order", F.coalesce("component", "root").alias("component")))
    sizes = groups.groupBy("component").agg(F.count("*").alias("_n"))
    found = groups.join(sizes, "component")
    return (contacts.select("source_order").join(found, "source_order", "left")
            .select("source_order", F.coalesce("component", "source_order").alias("person_id"),
                    F.coalesce("_n", F.lit(1)).cast("bigint").alias("appearances")))
