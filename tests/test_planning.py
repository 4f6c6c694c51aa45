"""Coverage planning and request maintenance on small hand-made tables."""

from __future__ import annotations

import calendar
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wasteflow.operators import coverage as cov
from wasteflow.operators.merge import dedupe_by_order
from wasteflow.plans.collection import plan, planning_counts
from wasteflow.sources.tables import REPORT_REQUESTS, STAKEHOLDER_SITES

D = dt.date


def stakeholders(spark, rows):
    full = [(u, t, None, None, None, None, end, None, None, None, None) for u, t, end in rows]
    return spark.createDataFrame(full, STAKEHOLDER_SITES)


def test_windows_tile_the_range_by_calendar_month(spark):
    s = stakeholders(spark, [("1001", "111", D(2024, 1, 30)), ("1002", "222", D(2024, 3, 2))])
    w = cov.plan_windows(s, D(2024, 3, 3)).orderBy("unidade", "window_start").collect()
    assert [(r.unidade, r.window_start, r.window_end) for r in w] == [
        ("1001", D(2024, 1, 31), D(2024, 1, 31)),
        ("1001", D(2024, 2, 1), D(2024, 2, 29)),
        ("1001", D(2024, 3, 1), D(2024, 3, 2)),
    ]
    urls = cov.expand_requests(cov.plan_windows(s, D(2024, 3, 3)))
    assert urls.count() == 9
    assert "https://example.invalid/api/mtr/report/1001/18/8/31-01-2024/31-01-2024/5/0/9/0" in {
        r.url for r in urls.collect()
    }


def test_never_planned_starts_at_origin_and_windows_do_not_overlap(spark):
    s = stakeholders(spark, [("7", "1", None)])
    w = cov.plan_windows(s, D(2020, 12, 15)).orderBy("window_start").collect()
    assert w[0].window_start == D(2020, 1, 1) and w[-1].window_end == D(2020, 12, 14)
    for a, b in zip(w, w[1:]):
        assert b.window_start == a.window_end + dt.timedelta(days=1)


def test_advance_coverage_only_for_non_empty_ranges(spark):
    s = stakeholders(spark, [("1", "a", D(2024, 3, 2)), ("2", "b", None)])
    out = {r.unidade: r for r in cov.advance_coverage(s, D(2024, 3, 3), dt.datetime(2024, 3, 3)).collect()}
    assert out["1"].data_final == D(2024, 3, 2) and out["1"].last_modified_dt is None
    assert out["2"].data_inicial == D(2020, 1, 1) and out["2"].data_final == D(2024, 3, 2)


def requests(spark, rows):
    base = "https://example.invalid/api/mtr/report"
    full = [
        (f"{base}/{site}/18/5/{s}/{e}/8/0/9/0", site, status, "planner", dt.datetime(2026, 7, 1), None)
        for site, s, e, status in rows
    ]
    return spark.createDataFrame(full, REPORT_REQUESTS)


def test_split_failed_windows(spark):
    r = requests(
        spark,
        [
            ("1", "02-10-2025", "31-10-2025", "ERROR"),
            ("2", "01-10-2025", "10-10-2025", "ERROR"),
            ("3", "01-10-2025", "09-10-2025", "ERROR"),
            ("4", "20-10-2025", "05-11-2025", "ERROR"),
            ("5", "01-10-2025", "31-10-2025", "PENDING"),
        ],
    )
    out = cov.split_failed_windows(r, dt.datetime(2026, 7, 2))
    fields = cov.request_fields(out.select("url")).join(out, "url")
    got = sorted((x.site, x.start_date.day, x.end_date.day, x.status) for x in fields.collect())
    assert got == [
        ("1", 2, 10, "PENDING"), ("1", 11, 20, "PENDING"), ("1", 21, 31, "PENDING"),
        ("2", 1, 9, "PENDING"), ("2", 10, 10, "PENDING"),
        ("3", 1, 9, "ERROR"),
        ("4", 20, 5, "ERROR"),
        ("5", 1, 31, "PENDING"),
    ]
    # Replaying the split on its own output changes nothing.
    again = cov.split_failed_windows(out, dt.datetime(2026, 7, 2))
    assert sorted(map(tuple, again.select("url", "status").collect())) == sorted(map(tuple, out.select("url", "status").collect()))


def test_add_requests_keeps_existing_status(spark):
    r = requests(spark, [("1", "01-01-2024", "31-01-2024", "ERROR")])
    planned = r.select("url", "unidade").unionByName(
        spark.createDataFrame([("https://x/new", "1")], "url string, unidade string")
    )
    out = {x.url: x.status for x in cov.add_requests(r, planned, dt.datetime(2026, 7, 1)).collect()}
    assert len(out) == 2 and "ERROR" in out.values() and out["https://x/new"] == "PENDING"


def test_pending_backlog_and_oldest(spark):
    r = requests(spark, [("1", "01-01-2024", "31-01-2024", "PENDING"), ("1", "01-02-2024", "29-02-2024", "PENDING"), ("2", "01-01-2024", "31-01-2024", "ERROR")])
    assert [tuple(x) for x in cov.pending_backlog(r).collect()] == [("1", 2)]
    assert cov.oldest_pending(r, 1).count() == 1


def test_dedupe_by_order_keeps_last_and_ignores_copies(spark):
    rows = [(1, "a", 5), (2, "a", 7), (2, "a", 7), (3, "b", 1)]
    df = spark.createDataFrame(rows, "event_id long, k string, ts int")
    got = {r.k: r.event_id for r in dedupe_by_order(df, ["k"], ["ts", "event_id"], keep="last").collect()}
    assert got == {"a": 2, "b": 3}
    first = {r.k: r.event_id for r in dedupe_by_order(df, ["k"], ["ts", "event_id"], keep="first").collect()}
    assert first == {"a": 1, "b": 3}


def test_stale_stakeholders(spark):
    s = stakeholders(spark, [("1", "a", None), ("2", "b", D(2024, 1, 1)), ("3", "c", D(2026, 1, 1))])
    assert {r.unidade for r in cov.stale_stakeholders(s, D(2025, 1, 1)).collect()} == {"1", "2"}


def test_request_errors_json(spark):
    r = requests(spark, [("1", "01-01-2024", "31-01-2024", "ERROR")]).withColumn("last_error", F.lit("timeout"))
    e = cov.request_errors(r, dt.datetime(2026, 7, 1)).first()
    assert e.source == "report_download" and e.message == "timeout" and e.extra == '{"site":"1","created_by":"planner"}'



@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.one_of(st.none(), st.dates(D(2019, 6, 1), D(2026, 8, 1))), min_size=1, max_size=5),
    st.dates(D(2020, 1, 1), D(2026, 7, 31)),
)
def test_windows_tile_every_range(spark, ends, as_of):
    s = stakeholders(spark, [(str(i), "x", e) for i, e in enumerate(ends)])
    got = {}
    for r in cov.plan_windows(s, as_of).collect():
        got.setdefault(r.unidade, []).append((r.window_start, r.window_end))
    for i, e in enumerate(ends):
        start = e + dt.timedelta(days=1) if e else D(2020, 1, 1)
        end = as_of - dt.timedelta(days=1)
        w = sorted(got.get(str(i), []))
        if start > end:
            assert w == []
            continue
        assert w[0][0] == start and w[-1][1] == end
        for (a0, a1), (b0, b1) in zip(w, w[1:]):
            assert b0 == a1 + dt.timedelta(days=1)
        assert all(a0.month == a1.month and a0.year == a1.year and a0 <= a1 for a0, a1 in w)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dates(D(2024, 1, 1), D(2025, 12, 31)), st.integers(0, 30))
def test_split_pieces_cover_the_failed_range(spark, start, length):
    month_end = D(start.year, start.month, calendar.monthrange(start.year, start.month)[1])
    end = min(start + dt.timedelta(days=length), month_end)
    r = requests(spark, [("1", start.strftime("%d-%m-%Y"), end.strftime("%d-%m-%Y"), "ERROR")])
    out = cov.request_fields(cov.split_failed_windows(r, dt.datetime(2026, 7, 2)).select("url")).collect()
    days = sorted(x.start_date + dt.timedelta(days=k) for x in out for k in range((x.end_date - x.start_date).days + 1))
    assert days == [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]


def physical_plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_windows_of_one_site_differ_before_they_are_expanded(spark, capsys):
    ends = [None, D(2024, 1, 30), D(2024, 1, 31), D(2024, 1, 30), D(2024, 3, 2)]
    s = stakeholders(spark, [("1001", str(i), end) for i, end in enumerate(ends)] + [("1002", "9", D(2024, 2, 9))])
    planned = plan(s, D(2024, 3, 3), D(2024, 1, 10))
    rows = planned.collect()
    assert len({r.url for r in rows}) == len(rows)
    assert set(rows) == set(cov.expand_requests(cov.plan_windows(s, D(2024, 3, 3), D(2024, 1, 10))).collect())
    after_expansion = physical_plan(planned, capsys).split("Generate")[0]
    assert "Aggregate" not in after_expansion and "Exchange" not in after_expansion


def test_planning_counts_compare_no_urls(spark):
    s = stakeholders(spark, [("1001", "1", D(2024, 1, 31)), ("1002", "2", D(2024, 3, 2))])
    planned = plan(s, D(2024, 3, 3))
    known = cov.add_requests(spark.createDataFrame([], REPORT_REQUESTS), planned.limit(2), dt.datetime(2024, 3, 3))
    counts = planning_counts(s, planned, known, cov.add_requests(known, planned, dt.datetime(2024, 3, 3)), D(2024, 3, 3), cov.ORIGIN)
    assert {r.metric: r.value for r in counts.collect()} == {
        "stakeholders": 2, "stakeholders_planned": 1, "requests_planned": 6, "requests_added": 4,
    }


def test_planned_urls_are_looked_up_without_a_sort(spark, capsys):
    known = spark.createDataFrame([("u1", "1", "ERROR", None, None, "x")], REPORT_REQUESTS)
    merged = cov.add_requests(known, spark.createDataFrame([("u1", "1"), ("u2", "1")], "url string, unidade string"), dt.datetime(2024, 3, 3))
    assert sorted((r.url, r.status) for r in merged.collect()) == [("u1", "ERROR"), ("u2", "PENDING")]
    assert "Sort" not in physical_plan(merged, capsys)


def test_requests_are_settled_without_a_sort(spark, capsys):
    requests = spark.createDataFrame([(u, "1", "PENDING", None, None, None) for u in ("u1", "u2", "u3")], REPORT_REQUESTS)
    found = spark.createDataFrame([("u1", "present"), ("u2", "empty"), ("u3", "missing")], "url string, state string")
    settled = cov.settle_requests(requests, found)
    assert sorted((r.url, r.status) for r in settled.collect()) == [("u2", "ERROR"), ("u3", "PENDING")]
    assert "Sort" not in physical_plan(settled, capsys)
