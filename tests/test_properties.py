"""Properties: idempotence, independence of partitioning, row counts kept, and
brute-force equality for numbering and list merging on generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from contactflow.operators import dedup, lists, titles
from contactflow.operators.ordering import number_rows
from contactflow.plans import enrich, inputs

FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_dedup_is_idempotent_and_partition_independent(spark, sf_small):
    senior = titles.title_filter(inputs.appearances(spark, sf_small))
    once = dedup.dedup_best(senior)
    twice = dedup.dedup_best(once)
    spread = dedup.dedup_best(senior.repartition(5, "title"))
    cols = once.columns
    assert _rows(once, cols) == _rows(twice, cols) == _rows(spread, cols)


def test_enrichment_keeps_one_row_per_contact(spark, sf_small):
    contacts = enrich.senior(spark, sf_small)
    out = enrich.enrich(spark, sf_small, contacts)
    assert out.count() == contacts.count()
    assert out.select("source_order").distinct().count() == contacts.count()


@FAST
@given(keys=st.sets(st.integers(min_value=-10**12, max_value=10**12), max_size=60),
       width=st.sampled_from([1, 3, 1 << 20]), parts=st.integers(min_value=1, max_value=6))
def test_number_rows_equals_sorted_rank(spark, keys, width, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(parts)
    got = {r["k"]: r["n"] for r in number_rows(df, "k", "n", start=1, width=width).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


NAMES = st.sampled_from([None, "", "Ada", "ada", "Bo"])


@FAST
@given(first=st.lists(st.tuples(NAMES, NAMES), max_size=12),
       second=st.lists(st.tuples(NAMES, NAMES), max_size=12),
       n=st.integers(min_value=1, max_value=20))
def test_priority_merge_equals_loop(spark, first, second, n):
    schema = "source_order bigint, name string, company string, _order bigint"
    a = spark.createDataFrame([(i, nm, co, i) for i, (nm, co) in enumerate(first)], schema)
    b = spark.createDataFrame([(100 + i, nm, co, i + 1) for i, (nm, co) in enumerate(second)], schema)
    got = [(r["source_order"], r["position"]) for r in
           lists.priority_merge(a, b, n).orderBy("position").collect()]
    seen, want = set(), []
    for so, key in [(i, k) for i, k in enumerate(first)] + [(100 + i, k) for i, k in enumerate(second)]:
        if key not in seen:
            seen.add(key)
            want.append(so)
    assert got == [(so, pos) for pos, so in enumerate(want[:n], start=1)]
