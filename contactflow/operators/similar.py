"""Joins on nearly equal text: mistyped names, and company spellings that share most words.

Neither join compares all pairs.  Rows get keys that two near texts must have
in common, meet on those keys, and only then are compared exactly.  Common
names, firms and words don't gather rows: a key always says more than one of
them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactflow.functions.text import clean_company, name_key
from contactflow.operators.review import review_key
from contactflow.sources.sinks import materialize

#: Characters from the start of a text that its keys are made of.
KEYED = 12

#: Characters from the end of a person's name that its keys are made of.
NAME_END = 8

#: People of a firm up to which a wanted name is compared with each of them.  A person makes up to 37 keys, so a few
#: hundred comparisons cost less; the limit bounds them for each wanted name, and the rows that a firm gathers.
FEW_PEOPLE = 1000


def shortened(c: Column, edits: int) -> Column:
    """The start of a text with every choice of up to ``edits`` characters left out, as an array.

    Two texts that many edits apart have one of these in common, also where
    only their first :data:`KEYED` characters are looked at: what an edit moves
    across that border is made up for by leaving out as many characters.
    """
    found = F.array(F.substring(c, 1, KEYED))
    for _ in range(edits):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))))))
    return found


def _people(df: DataFrame) -> DataFrame:
    """Add the keys by which reviews and contacts are compared: ``_name`` and ``_firm``."""
    return df.withColumns({"_name": name_key("name"), "_firm": F.coalesce(F.lower(clean_company("company")), F.lit(""))})


def near_people(wanted: DataFrame, people: DataFrame, most: int) -> DataFrame:
    """Pairs of ``wanted`` and ``people`` (both distinct ``_name, _firm``) at most ``most`` edits apart.

    Near firms are found first, among the distinct ones.  A wanted name is then
    compared with all people of each near firm that has few.  In larger firms it
    is looked up by the end of the name, where people differ most, with the
    edits that the firm leaves.  Keys are many, so they are always sorted and
    merged, never held in memory as a whole.
    Returns ``_name, _firm`` of the wanted side, ``near_name, near_firm`` and
    ``distance``.
    """
    def by_firm(df: DataFrame, firm: str) -> DataFrame:
        return df.select(firm).distinct().select(firm, F.explode(F.transform(shortened(F.col(firm), most), lambda t: F.xxhash64(t))).alias("_key"))

    def by_name(df: DataFrame, name: str, edits: Column) -> DataFrame:
        ends = F.reverse(F.substring(F.col(name), -NAME_END, NAME_END))
        keys = F.lit(None)
        for n in range(most + 1):
            keys = F.when(edits == n, shortened(ends, n)).otherwise(keys)
        keys = F.when(F.col("_people") <= FEW_PEOPLE, F.array(F.lit(""))).otherwise(keys)
        return df.select("*", F.explode(F.transform(keys, lambda t: F.xxhash64("near_firm", t))).alias("_key"))

    near = people.select(F.col("_name").alias("near_name"), F.col("_firm").alias("near_firm"))
    firm_edits, name_edits = F.levenshtein("_firm", "near_firm", most), F.levenshtein("_name", "near_name", most)  # -1 if above
    firms = materialize(by_firm(wanted, "_firm").join(by_firm(near, "near_firm").hint("merge"), "_key")
                        .select("_firm", "near_firm", firm_edits.alias("_edits")).where("_edits >= 0").distinct())
    sizes = materialize(near.join(firms.select("near_firm").distinct(), "near_firm", "left_semi")
                        .groupBy("near_firm").agg(F.count("*").alias("_people")))
    asked = by_name(wanted.join(firms, "_firm").join(sizes, "near_firm"), "_name", F.lit(most) - F.col("_edits"))
    known = by_name(near.join(sizes, "near_firm"), "near_name", F.lit(most))
    return (asked.join(known.hint("merge"), ["_key", "near_firm"]).withColumn("_names", name_edits)
            .where((F.col("_names") >= 0) & (F.col("_names") + F.col("_edits") <= most))
            .select("_name", "_firm", "near_name", "near_firm", (F.col("_names") + F.col("_edits")).alias("distance")).distinct())


def review_suggestions(overrides: DataFrame, contacts: DataFrame, most: int = 2) -> DataFrame:
    """The closest contacts for every review that matches no contact.

    ``overrides`` has ``review_id, name, company``, ``contacts`` has
    ``source_order, name, company``.  Names and cleaned companies are compared;
    a contact is a distinct pair of them, shown by its earliest row.  All
    contacts at a review's smallest distance are suggested, if that is at most
    ``most`` edits.  A review without any such contact, or without a name,
    keeps one row with nulls.
    """
    def exact(df: DataFrame) -> DataFrame:
        return df.withColumns({"_kn": review_key(F.col("name")), "_kc": review_key(F.col("company"))})

    unmatched = materialize(_people(exact(overrides).join(exact(contacts).select("_kn", "_kc"), ["_kn", "_kc"], "left_anti"))
                            .select("review_id", "_name", "_firm"))
    people = materialize(_people(contacts.select("source_order", "name", "company")).where("_name <> ''")
                         .groupBy("_name", "_firm").agg(F.min(F.struct("source_order", "name", "company")).alias("first")))
    wanted = unmatched.select("_name", "_firm").where("_name <> ''").distinct()
    pairs = near_people(wanted, people.select("_name", "_firm"), most)
    nearest = F.min("distance").over(Window.partitionBy("_name", "_firm"))
    best = (pairs.withColumn("_least", nearest).where("distance = _least").join(
        people.select(F.col("_name").alias("near_name"), F.col("_firm").alias("near_firm"), "first"), ["near_name", "near_firm"])
        .select("_name", "_firm", "first", "distance"))
    return unmatched.join(best, ["_name", "_firm"], "left").select("review_id", "first.source_order", "first.name", "first.company", "distance")


def _shared_needed(size: Column, other: Column, least: float) -> Column:
    """Words that two sets of these sizes must share to reach the similarity ``least``."""
    return F.ceil((size + other) * F.lit(least / (1 + least)) - 1e-9).cast("int")


def alike_sets(sets: DataFrame, least: float) -> DataFrame:
    """Pairs of word sets that share at least ``least`` of all their words.

    ``sets`` holds distinct sorted arrays ``words``.  For each size that a
    partner may have, a set is keyed by its rarest words, as many as it takes
    for two partners to have at least two of them in common (one where a single
    word is enough); each two of these make a key.  Returns ``a, b,
    similarity`` with a before b.
    """
    each = sets.select("words", F.explode("words").alias("word"))
    counts = each.groupBy("word").agg(F.count("*").alias("n"))
    ranked = (each.join(counts, "word").groupBy("words").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("_r"))
              .select("words", F.transform("_r", lambda r: r["word"]).alias("rare"), F.size("_r").alias("size")))
    other = F.explode(F.sequence(F.ceil(F.col("size") * F.lit(least) - 1e-9).cast("int"), F.floor(F.col("size") / F.lit(least) + 1e-9).cast("int")))
    sized = (ranked.withColumn("other", other).withColumn("need", _shared_needed(F.col("size"), F.col("other"), least))
             .where(F.col("need") <= F.least("size", "other"))
             .withColumn("first", F.slice("rare", 1, F.col("size") - F.col("need") + F.least("need", F.lit(2)))))
    twos = F.flatten(F.transform("first", lambda w, i: F.transform(
        F.slice("first", i + 2, F.size("first")), lambda v: F.xxhash64(F.least(w, v), F.greatest(w, v)))))
    keyed = sized.select("words", "size", "other", F.explode(
        F.when(F.col("need") >= 2, twos).otherwise(F.transform("first", lambda w: F.xxhash64(w)))).alias("key"))
    partner = keyed.select(F.col("words").alias("b"), F.col("size").alias("other"), F.col("other").alias("size"), "key")
    met = keyed.withColumnRenamed("words", "a").join(partner, ["key", "size", "other"]).where("a < b").select("a", "b").distinct()
    shared = F.size(F.array_intersect("a", "b"))
    similarity = shared / (F.size("a") + F.size("b") - shared)
    return met.withColumn("similarity", similarity).where(F.col("similarity") >= least)


def company_aliases(contacts: DataFrame, least: float = 0.6) -> DataFrame:
    """Pairs of company spellings whose word sets share at least ``least`` of all their words.

    A spelling is a company text trimmed and lower-cased.  Order, repetition
    and punctuation of its words don't matter; a spelling without a letter or
    digit pairs with nothing.  Each pair appears once, with the contacts of
    both spellings.
    """
    words = F.array_sort(F.array_distinct(F.regexp_extract_all("spelling", F.lit(r"[\p{L}\p{Nd}]++"), 0)))
    spellings = materialize(contacts.where(F.col("company").isNotNull()).groupBy(review_key(F.col("company")).alias("spelling"))
                            .agg(F.count("*").alias("contacts")).withColumn("words", words).where(F.size("words") > 0))
    sets = materialize(spellings.select("words").distinct())
    same = sets.select(F.col("words").alias("a"), F.col("words").alias("b"), F.lit(1.0).alias("similarity"))
    sides = [spellings.select(F.col("words").alias(s), F.col("spelling").alias(f"company_{s}"), F.col("contacts").alias(f"contacts_{s}")) for s in "ab"]
    pairs = alike_sets(sets, least).unionByName(same).join(sides[0], "a").join(sides[1], "b")
    once = (F.col("a") != F.col("b")) | (F.col("company_a") < F.col("company_b"))
    swapped = F.col("company_a") > F.col("company_b")
    return pairs.where(once).select(
        F.least("company_a", "company_b").alias("company_a"), F.greatest("company_a", "company_b").alias("company_b"), "similarity",
        F.when(swapped, F.col("contacts_b")).otherwise(F.col("contacts_a")).alias("contacts_a"),
        F.when(swapped, F.col("contacts_a")).otherwise(F.col("contacts_b")).alias("contacts_b"))
