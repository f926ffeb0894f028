"""Catalog flattening, dictionaries, rejects and version changes on made-up bodies."""

from __future__ import annotations

import pytest

from chatstats.operators import catalog
from tests.helpers import catalog_frame

BY_SETS = (
    '{"emoticon_sets": {"0": [{"id": 1, "code": "Kappa"}, {"code": "LUL"}, {"code": ":)"}], '
    '"7": [{"code": "Kappa"}, {"code": "Wave"}]}}'
)
FLAT = '{"emoticons": [{"id": 1, "code": "Kappa"}, {"code": "Wave"}, {"code": "Kappa"}]}'


def test_global_codes(spark):
    df = catalog.emote_catalog_global(catalog_frame(spark, [BY_SETS]))
    assert sorted(r.code for r in df.collect()) == [":)", "Kappa", "LUL"]


def test_requested_sets_keep_duplicates(spark):
    responses = catalog_frame(spark, [BY_SETS])
    rows = catalog.emote_catalog_by_sets(responses, ["0", "7"]).collect()
    assert len(rows) == 5
    by_sets_only = catalog.emote_dictionary(responses)
    assert by_sets_only.count() == 4


def test_flat_catalog(spark):
    responses = catalog_frame(spark, [FLAT], endpoint="emoticons")
    assert catalog.emote_catalog_all(responses).count() == 3
    assert catalog.emote_dictionary(responses).count() == 2


@pytest.mark.parametrize("body", ['{"emoticon_sets": {"9": [{"code": "X"}]}}', '{"error": "x"}', "{bad"])
def test_unusable_bodies_give_no_global_codes(spark, body):
    assert catalog.emote_catalog_global(catalog_frame(spark, [body])).count() == 0


def test_empty_dictionary_is_refused(spark):
    with pytest.raises(catalog.EmptyDictionaryError):
        catalog.load_dictionary(catalog_frame(spark, ['{"error": "x"}']))
    with pytest.raises(catalog.EmptyDictionaryError):
        catalog.load_dictionary(catalog_frame(spark, ['{"emoticon_sets": {"0": [{"id": 3}]}}']))


def test_latest_usable_response_wins(spark):
    bodies = [
        '{"emoticon_sets": {"0": [{"code": "Old"}]}}',
        '{"emoticon_sets": {"0": [{"code": "New"}, {"code": null}]}}',
        '{"emoticon_sets": {"0": [{"code": "Cut"}',
    ]
    d = catalog.load_dictionary(catalog_frame(spark, bodies))
    assert [r.emote for r in d.codes.collect()] == ["New"]
    assert d.size == 1 and d.broadcastable


def test_rejects_reasons(spark):
    ok = catalog_frame(spark, [BY_SETS, "{cut"])
    bad_status = catalog_frame(spark, ['{"error": "busy"}'], status=503)
    rows = catalog.catalog_rejects(ok.unionByName(bad_status)).collect()
    assert sorted((r.reason, r.endpoint) for r in rows) == [
        ("status", "emoticon_sets"),
        ("unparsable", "emoticon_sets"),
    ]


def test_entries_of_a_wrong_type_cost_only_themselves(spark):
    bodies = [
        '{"emoticon_sets": {"0": [{"code": "Kappa"}, 5, null, "LUL", [1], {"code": "Wave", "id": "x"}], "7": 3, "8": [{"code": "Far"}]}}'
    ]
    responses = catalog_frame(spark, bodies)
    assert sorted(r.code for r in catalog.emote_catalog_global(responses).collect()) == ["Kappa", "Wave"]
    assert catalog.emote_catalog_by_sets(responses).count() == 3
    assert catalog.load_dictionary(responses).size == 2
    assert catalog.catalog_rejects(responses).count() == 0
    flat = catalog_frame(
        spark, ['{"emoticons": [7, {"code": "Kappa", "emoticon_set": "none"}, {"code": "LUL", "emoticon_set": 4}]}'], endpoint="emoticons"
    )
    assert sorted(map(tuple, catalog.emote_catalog_all(flat).select("code", "emoticon_set").collect())) == [("Kappa", None), ("LUL", 4)]
    assert catalog.catalog_rejects(flat).count() == 0
