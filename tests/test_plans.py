"""Physical plans keep the intended shape: pruned scans, broadcast matching,
partial aggregation, per-group limits and no Python evaluation."""

from __future__ import annotations

import contextlib
import io

from chatstats.plans import counting, roster_jobs


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_plan(spark, sf001):
    text = _formatted(counting.emote_count_batch(spark, sf001))
    assert "BroadcastHashJoin LeftSemi" in text
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in text
    assert "PushedFilters: [IsNotNull(value)]" in text
    assert "partial_count" in text
    assert "SortAggregate" not in text.split("BroadcastExchange")[0]
    for python_eval in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_eval not in text


def test_roster_uses_group_limit(spark, sf001):
    text = _formatted(roster_jobs.top_channels(spark, sf001))
    assert "WindowGroupLimit" in text


def test_catalog_filters_reach_the_scan(spark, sf001):
    from chatstats.operators import catalog
    from chatstats.sources import tables

    text = _formatted(catalog.global_dictionary(tables.catalog_responses(spark, sf001)))
    assert "EqualTo(endpoint,emoticon_sets)" in text
    assert "EqualTo(http_status,200)" in text


def test_flagship_reads_the_stored_dictionary(spark, sf001):
    """Catalog bodies are parsed once, when the dictionary is built, not in the counting job."""
    text = _formatted(counting.emote_count_batch(spark, sf001))
    assert "catalog_responses" not in text
