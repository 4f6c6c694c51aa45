"""Reconciling requests with landed report files, and settling the requests."""

from __future__ import annotations

import datetime as dt

from tests.test_ingest import HEADER, xlsx
from wasteflow.operators import coverage as cov
from wasteflow.plans.collection import landed_files
from wasteflow.sources.tables import REPORT_REQUESTS

BASE = "https://example.invalid/api/mtr/report"


def test_states_and_settlement(spark):
    def url(site, s, e, v=5, tail="8/0/9/0"):
        return f"{BASE}/{site}/18/{v}/{s}/{e}/{tail}"

    reqs = spark.createDataFrame(
        [
            (url("1", "01-10-2025", "31-10-2025"), "1", "PENDING", "p", dt.datetime(2026, 7, 1), None),
            (url("2", "01-10-2025", "31-10-2025"), "2", "PENDING", "p", dt.datetime(2026, 7, 1), None),
            (url("3", "01-10-2025", "31-10-2025"), "3", "PENDING", "p", dt.datetime(2026, 7, 1), None),
            (url("4", "01-10-2025", "31-10-2025"), "4", "PENDING", "p", dt.datetime(2026, 7, 1), None),
            (url("5", "01-10-2025", "31-10-2025"), "5", "ERROR", "p", dt.datetime(2026, 7, 1), "timeout"),
        ],
        REPORT_REQUESTS,
    )
    # Made-up landed files: a report, a header-only report, corrupt bytes and an empty file.
    files = spark.createDataFrame(
        [
            ("landing/9/1/1_2025-10-01_2025-10-31_5.xlsx", xlsx([[HEADER, ["1"] * len(HEADER)]])),
            ("landing/9/2/2_2025-10-01_2025-10-31_5.xlsx", xlsx([[HEADER]])),
            ("landing/9/3/3_2025-10-01_2025-10-31_5.xlsx", b"PK broken"),
            ("landing/9/4/4_2025-10-01_2025-10-31_5.xlsx", b""),
        ],
        "path string, content binary",
    ).selectExpr("path", "CAST(length(content) AS BIGINT) AS length", "content")
    states = {r.url.split("/")[6]: (r.files, r.state) for r in cov.reconcile_downloads(reqs, landed_files(files)).collect()}
    assert states == {"1": (1, "present"), "2": (1, "present"), "3": (1, "unreadable"), "4": (1, "empty"), "5": (0, "missing")}
    settled = {r.url.split("/")[6]: (r.status, r.last_error) for r in cov.settle_requests(reqs, cov.reconcile_downloads(reqs, landed_files(files))).collect()}
    assert settled == {
        "3": ("ERROR", "unreadable report"),
        "4": ("ERROR", "unreadable report"),
        "5": ("ERROR", "timeout"),
    }
