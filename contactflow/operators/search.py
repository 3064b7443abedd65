"""Finding the video pages that best fit a contact, by the rare words they share.

Pages are looked up by word.  A word that few pages have leads to all of them.
Of the many pages that have a common word, only the first few by url can be
best by that word alone; the others must share a second word, and are looked
up by both, then by three, until few are left.  So each lookup reads a short
list, however many pages there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactflow.functions.text import tokens
from contactflow.operators.evidence import add_evidence_score
from contactflow.sources.sinks import materialize

#: Pages that a lookup reads at most; where more have its words, it goes on with one word more.
SHORT_LIST = 30


def _total(terms):
    return F.aggregate(terms, F.lit(0.0), lambda total, t: total + t["weight"])


def _first(df: DataFrame, of: str, most: int, *order) -> DataFrame:
    """The rows with the ``most`` lowest distinct values of ``order`` for each ``of``, numbered by ``rank``."""
    return df.withColumn("rank", F.dense_rank().over(Window.partitionBy(of).orderBy(*order))).where(F.col("rank") <= most)


def promising_pages(terms: DataFrame, pages: DataFrame, most: int) -> DataFrame:
    """Pages among which are the ``most`` best ones of each query, with their relevance; rows can repeat.

    ``terms`` has ``query`` and its ``terms`` (n, word, weight), rare ones
    first; ``pages`` has ``url`` and the words ``on_page`` that any query has.
    A lookup is left out when all words it can still meet weigh less than words
    that enough pages are known to share.
    """
    short = max(SHORT_LIST, most)
    listed = pages.select(F.explode("on_page").alias("word"), "url", "on_page").withColumn("having", F.array("word")).drop("word")
    # How many pages have a single word is known from the terms; only those that have several are counted below.
    known = F.array_max(F.transform(F.filter("terms", lambda t: t["n"] >= most), lambda t: t["weight"]))
    lookups = terms.select("query", "terms", F.coalesce(known, F.lit(0.0)).alias("bound"), F.posexplode("terms").alias("at", "t")).select(
        "query", "terms", "bound", "at", F.array("t.word").alias("having"), F.col("t.weight").alias("weight"), F.col("t.n").alias("pages"))
    rest = F.slice("terms", F.col("at") + 2, F.size("terms"))
    shared = F.filter("terms", lambda t: F.array_contains("on_page", t["word"]))
    found = []
    while True:
        listed = materialize(listed)
        lists = materialize(_first(listed, "having", short + 1, "url"))
        if found:
            sizes = lists.groupBy("having").agg(F.max("rank").alias("pages"))
            known = F.max(F.when(F.col("pages") >= most, F.col("weight"))).over(Window.partitionBy("query"))
            lookups = lookups.join(sizes, "having").withColumn("bound", F.greatest("bound", known))
        # Relevance has six decimals, so nearly equal weights can tie.
        lookups = materialize(lookups.where(F.col("weight") + _total(rest) >= F.col("bound") - 1e-5))
        met = lookups.join(lists, "having").where((F.col("rank") <= most) | (F.col("pages") <= short))
        rated = met.select("query", "url", F.round(_total(shared), 6).alias("relevance"))
        # Filtered after ranking: a filter before it would work out the relevance twice.
        found.append(materialize(_first(rated, "query", most, F.col("relevance").desc(), "url").drop("rank").where("relevance > 0")))
        longer = lookups.where(F.col("pages") > short).select(
            "query", "terms", "bound", "having", "weight", "at", F.posexplode(rest).alias("skipped", "t"))
        if longer.isEmpty():
            return reduce(DataFrame.unionByName, found)
        lookups = longer.select("query", "terms", "bound", (F.col("at") + F.col("skipped") + 1).alias("at"),
                                F.concat("having", F.array("t.word")).alias("having"), (F.col("weight") + F.col("t.weight")).alias("weight"))
        listed = (listed.join(lists.where(F.col("rank") > short).select("having"), "having", "left_semi")
                  .select("url", "on_page", "having", F.explode("on_page").alias("word"))
                  .select("url", "on_page", F.concat("having", F.array("word")).alias("having"))
                  .join(lookups.select("having").distinct(), "having", "left_semi"))


def best_pages(queries: DataFrame, pages: DataFrame, most: int) -> DataFrame:
    """The ``most`` pages with the highest relevance for each distinct one of the ``queries`` (words).

    ``pages`` has distinct ``url`` and their distinct ``words``.  A word that n of N pages
    have weighs ln(N / n); relevance is the sum over the words shared, to six
    decimals.  Pages without relevance aren't found, and the lower url wins a
    tie.  Returns ``words, url, relevance, rank``.
    """
    count = pages.count()
    asked = queries.select("words").distinct().select("words", F.explode("words").alias("word"))
    postings = pages.select("url", F.explode("words").alias("word"))
    weights = materialize(postings.join(queries.select(F.explode("words").alias("word")).distinct(), "word", "left_semi")
                          .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") < count)
                          .withColumn("weight", F.log(F.lit(count) / F.col("n"))))
    terms = materialize(asked.join(weights, "word").groupBy("words").agg(F.array_sort(F.collect_list(F.struct("n", "word", "weight"))).alias("terms"))
                        .withColumn("query", F.monotonically_increasing_id()))
    on_page = postings.join(weights, "word", "left_semi").groupBy("url").agg(F.collect_list("word").alias("on_page"))
    found = promising_pages(terms.select("query", "terms"), on_page, most)
    best = _first(found, "query", most, F.col("relevance").desc(), "url").distinct()
    return best.join(terms.select("query", "words"), "query").select("words", "url", "relevance", "rank")


def evidence_search(contacts: DataFrame, pages: DataFrame, most: int = 3) -> DataFrame:
    """The ``most`` pages that best support each contact, with their evidence score and label.

    ``contacts`` has ``source_order, name, title, company``, ``pages`` has
    ``url, page_title, description``.  A contact is looked up by the words of
    its name and company.
    """
    def words(*columns: str):
        return F.array_sort(F.array_distinct(F.concat(*map(tokens, columns))))

    texts = materialize(pages.select("url", "page_title", "description", words("page_title", "description").alias("words"))
                        .where("page_title <> '' or description <> ''"))
    asked = materialize(contacts.select("source_order", "name", "title", "company", words("name", "company").alias("words")))
    found = best_pages(asked.select("words"), texts.select("url", "words"), most)
    pairs = asked.join(found, "words").join(texts.drop("words"), "url")
    return add_evidence_score(pairs).select("source_order", F.col("rank").cast("int").alias("rank"), "url", "relevance", "evidence_score", "evidence")
