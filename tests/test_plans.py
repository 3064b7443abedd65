"""Plan checks: the main jobs evaluate no Python and build no Cartesian product."""

from __future__ import annotations

import pytest

from contactflow.plans import enrich, evidence, sites, websites

JOBS = {
    "resolve_website": websites.resolve_website,
    "enriched_contacts": enrich.enriched_contacts,
    "verified_contacts": sites.verified_contacts,
    "video_evidence": evidence.video_evidence,
    "name_mention_join": sites.name_mention_join,
    "diverse_top_k": evidence.diverse_top_k,
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_and_no_cartesian_product(spark, sf_small, capsys, name):
    JOBS[name](spark, sf_small).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "Scan" in plan
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name} plan contains {found}"
