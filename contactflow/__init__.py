"""contactflow: clean, enrich and rank contact tables with Spark.

The package turns a dirty list of people who spoke in online videos into a
ranked, checked contact list.  Every step is a ``DataFrame -> DataFrame``
operator built from Spark SQL expressions, joins, aggregates and windows, so
the same code runs on a laptop and on a cluster.

Layout:

* ``sources``   - reading the input tables and raw CSV uploads, writing stage tables
* ``functions`` - reusable Column expressions (text keys, ASCII folding, URLs, HTML)
* ``operators`` - the data operators (title filter, dedup, websites, e-mails, ...)
* ``plans``     - end-to-end jobs that read tables from a folder and chain operators
* ``llm``       - operators that prepare text corpora for language-model training
"""

__all__ = ["session"]
