"""Workbooks that are damaged, encrypted, empty or large, one file each.

All workbooks are made up here."""

from __future__ import annotations

import io
import random
import zipfile

from wasteflow.operators import coverage as cov

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows, sheets=("sheet1",), listed=None):
    out = io.BytesIO()
    cell = lambda v: f'<c t="inlineStr"><is><t>{v}</t></is></c>'
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        names = "".join(f'<sheet name="{s}" sheetId="{i}" r:id="r{i}"/>' for i, s in enumerate(listed or sheets, 1))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>{names}</sheets></workbook>')
        body = "".join(f'<row r="{i}">{"".join(map(cell, row))}</row>' for i, row in enumerate(rows, 1))
        for s in sheets:
            z.writestr(f"xl/worksheets/{s}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
    return out.getvalue()


def test_rowless_report_settles_its_request(spark, tmp_path):
    from wasteflow.plans.collection import landed_files

    name = "landing/1/10/10_2024-01-01_2024-01-31_8.xlsx"
    content = workbook([])
    files = spark.createDataFrame([(name, len(content), bytearray(content))], "path string, length long, content binary")
    url = "https://example.invalid/api/mtr/report/10/18/8/01-01-2024/31-01-2024/5/0/9/0"
    requests = spark.createDataFrame([(url, "10", "PENDING", "t", None, None)], "url string, unidade string, status string, created_by string, created_dt timestamp_ntz, last_error string")
    reconciled = cov.reconcile_downloads(requests, landed_files(files))
    assert [r["state"] for r in reconciled.collect()] == ["present"]
    assert cov.settle_requests(requests, reconciled).count() == 0


def test_short_url_has_no_fields_but_stays(spark):
    rows = cov.request_fields(spark.createDataFrame([("https://x/y",), ("",)], "url string")).collect()
    assert len(rows) == 2 and {r["site"] for r in rows} == {None} and {r["start_date"] for r in rows} == {None}


def test_gaps_are_the_planned_days_nothing_covers(spark):
    people = spark.createDataFrame(
        [("10", "1", "2020-01-31"), ("10", "2", "2020-01-10"), ("11", "3", None), ("12", "4", "2020-01-02")],
        "unidade string, cpf_cnpj string, data_final string",
    ).selectExpr("unidade", "cpf_cnpj", "CAST(data_final AS date) AS data_final")
    covered = spark.createDataFrame(
        [("10", 8, "2020-01-05", "2020-01-12"), ("10", 8, "2020-01-10", "2020-01-20"), ("10", 8, "2020-01-21", "2020-01-22"),
         ("10", 5, "2019-12-01", "2020-03-01"), ("10", 9, "2020-01-09", "2020-01-01")],
        "k_site string, k_variant int, k_start string, k_end string",
    ).selectExpr("k_site", "k_variant", "CAST(k_start AS date) AS k_start", "CAST(k_end AS date) AS k_end")
    got = {(r[0], r[1], r[2], r[3].day, r[4].day, r[5]) for r in cov.coverage_gaps(people, covered).collect()}
    assert got == {
        ("10", "1", 8, 1, 4, 4), ("10", "1", 8, 23, 31, 9), ("10", "1", 9, 1, 31, 31),
        ("10", "2", 8, 1, 4, 4), ("10", "2", 9, 1, 10, 10),
        ("12", "4", 5, 1, 2, 2), ("12", "4", 8, 1, 2, 2), ("12", "4", 9, 1, 2, 2),
    }
