"""The daily refresh reruns a stage that failed and stops if it keeps failing."""

from __future__ import annotations

import os

import pytest

from churnflow.plans import layers
from churnflow.plans.pipeline import StageFailed, daily_refresh


def _failing(action, times: int, calls: list):
    """``action`` that stores its tables but then raises on its first ``times`` calls."""
    def run(*args, **kwargs):
        calls.append(1)
        result = action(*args, **kwargs)
        if len(calls) <= times:
            raise OSError("made up for the test: lost connection")
        return result
    return run


def test_failed_stage_is_rerun_whole(spark, data_root, scratch, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    want = {r.table_name: r.row_count for r in daily_refresh(spark, folder, scratch).collect()}
    calls = []
    monkeypatch.setattr(layers, "silver_stage", _failing(layers.silver_stage, 2, calls))
    got = {r.table_name: r.row_count for r in daily_refresh(spark, folder, scratch).collect()}
    assert got == want and len(calls) == 3


def test_later_stages_wait_for_a_stage_that_keeps_failing(spark, data_root, scratch, monkeypatch):
    silver, gold = [], []
    monkeypatch.setattr(layers, "silver_stage", _failing(layers.silver_stage, 9, silver))
    monkeypatch.setattr(layers, "gold_stage", _failing(layers.gold_stage, 0, gold))
    with pytest.raises(StageFailed, match="silver"):
        daily_refresh(spark, os.path.join(data_root, "sf0.001"), scratch, retries=1)
    assert len(silver) == 2 and not gold
