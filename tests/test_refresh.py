"""Staged input reconciles with the outcomes of a full refresh."""

from __future__ import annotations

from wasteflow.plans import normalize


def test_outcomes_reconcile_with_staged_input(spark, sf0001):
    audit = {r["check"]: r["value"] for r in normalize.warehouse_integrity_audit(spark, sf0001).collect()}
    assert audit["accepted"] + audit["rejected"] + audit["held"] == audit["staged"]
    for k in ("item_without_manifest", "manifest_without_site", "site_without_entity", "item_unknown_class_code", "item_unknown_unit_code"):
        assert audit[k] == 0, k
