"""The whole contact workflow: one run, a resumed run, and a run with other parameters."""

from __future__ import annotations

import pytest

from contactflow.plans import workflow


def test_a_resumed_run_keeps_its_stages_and_parameters(spark, sf_small, tmp_path):
    run = str(tmp_path / "run")
    first = workflow.stage_resume(spark, sf_small, run, n=5).collect()
    assert len(first) == 5 and len({r.source_order for r in first}) == 5
    written = {p: p.stat().st_mtime_ns for p in (tmp_path / "run").rglob("*.parquet")}

    (tmp_path / "run" / "shortlist" / "_SUCCESS").unlink()  # as if the run had stopped while writing it
    assert workflow.stage_resume(spark, sf_small, run, n=5).collect() == first
    kept = {p for p in written if p.exists() and p.stat().st_mtime_ns == written[p]}
    assert {p for p in written if "/shortlist/" not in str(p)} <= kept

    with pytest.raises(ValueError, match="other parameters"):
        workflow.stage_resume(spark, sf_small, run, n=6)
    assert workflow.contact_shortlist(spark, sf_small, n=5, out_dir=str(tmp_path / "once")).collect() == first
