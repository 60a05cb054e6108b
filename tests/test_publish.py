"""Tests that reports are published sequentially, so the largest report bounds peak memory."""

import time

from cardrisk.jobs import publish
from cardrisk.sources.store import Store
from tests.support import collect_sorted, make_store


def test_reports_are_published_sequentially(spark, tmp_path, monkeypatch):
    running, concurrency_samples = set(), []

    def fake_publish_report(source, draft, name):
        running.add(name)
        time.sleep(0.05)
        concurrency_samples.append(len(running))
        running.remove(name)
        return spark.sql(f"SELECT '{name}' AS report")

    monkeypatch.setattr(publish, "_publish_report", fake_publish_report)
    source = make_store(spark, tmp_path / "source").snapshot()
    totals_df = publish.publish_report_pack(
        source, Store(spark, str(tmp_path / "pack"))
    )
    assert collect_sorted(totals_df) == sorted(publish.REPORTS)
    assert concurrency_samples == [1] * 8
