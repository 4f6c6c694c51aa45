"""Workbook reading, layout inference and nesting on workbooks built here."""

from __future__ import annotations

import io
import re
import zipfile
from xml.sax.saxutils import escape

from wasteflow.operators import ingest as ing
from wasteflow.sources.tables import SHEET_ROWS

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def col_name(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def xlsx(sheets: list[list[list[object]]], shared: bool = False) -> bytes:
    """A minimal workbook: inline strings (or shared strings) and numbers."""
    strings: list[str] = []
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        sheet_tags = "".join(
            f'<sheet name="S{i}" sheetId="{i}" r:id="rId{i}"/>' for i in range(1, len(sheets) + 1)
        )
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="{REL}"><sheets>{sheet_tags}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" Type="ws"/>' for i in range(1, len(sheets) + 1)
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        for n, rows in enumerate(sheets, start=1):
            body = []
            for r, row in enumerate(rows, start=1):
                cells = []
                for c, v in enumerate(row):
                    ref = f"{col_name(c)}{r}"
                    if v is None:
                        continue
                    if isinstance(v, (int, float)):
                        cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                    elif shared:
                        strings.append(str(v))
                        cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                    else:
                        cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(v))}</t></is></c>')
                if cells:
                    body.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(f"xl/worksheets/sheet{n}.xml", f'<worksheet xmlns="{NS}"><sheetData>{"".join(body)}</sheetData></worksheet>')
        if shared:
            si = "".join(f"<si><t xml:space=\"preserve\">{escape(s)}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">{si}</sst>')
    return buf.getvalue()


HEADER = ["Nº MTR", "Situação", "Gerador (Unidade)", "Gerador (CNPJ/CPF)", "Gerador (Nome)", "Residuo_Descricao", "Unidade", "Quantidade Indicada"]


def sheet(spark, rows):
    return spark.createDataFrame(rows, SHEET_ROWS)


def test_layout_picks_largest_sheet_header_and_aliases(spark):
    f = "landing/1/1001/r.xlsx"
    rows = [
        (f, 1, 1, ["capa"]),
        (f, 2, 1, ["Relatório de manifestos"]),
        (f, 2, 2, ["Numero MTR", "situacao", "Gerador UF", "Gerador_CpfCnpj", "Descrição", "Residuo_Unidade", "QtdIndicada", "Tratamento", "Tratamento"]),
        (f, 2, 3, ["7", "Recebido", "1001", "1", "150101-Papel", "KG", "1,5", "Reciclagem", "x"]),
        (f, 2, 4, ["8", "Salvo", "1001", "1", "Grupo A - x", "TON", "abc", "", "y"]),
        (f, 2, 5, ["7", "Cancelado", "1001", "1", "130201(*)-Óleo", "KG", "2", "Outro", "z"]),
    ]
    df = sheet(spark, rows)
    h = ing.detect_header(df).first()
    assert (h.sheet_no, h.header_row) == (2, 2)
    matched = ing.resolve_columns(ing.header_cells(df, ing.detect_header(df)), ing.alias_table(spark))
    cols = {r["field"]: (r["position"], r["pass"]) for r in matched.collect()}
    assert cols["number"] == (0, 1)
    assert cols["status"] == (1, 1)
    assert cols["treatment"] == (7, 1)
    assert cols["unit"] == (5, 1)
    lines = ing.project_lines(df, ing.layout_plan(df, ing.alias_table(spark)))
    got = {r.row_no: r for r in lines.collect()}
    assert got[3].indicated_qty == 1.5 and got[4].indicated_qty == 0.0 and got[4].received_qty is None
    m = {r.number: r for r in ing.nest_manifests(lines).collect()}
    assert m["7"].status == "Recebido" and m["7"].item_count == 2 and m["8"].item_count == 1


def test_header_defaults_to_first_row_without_hints(spark):
    f = "landing/1/9/x.xlsx"
    df = sheet(spark, [(f, 1, 3, ["a", "b"]), (f, 1, 4, ["c", "d"])])
    h = ing.detect_header(df).first()
    assert (h.header_row, h.score) == (3, 0)


def test_harvest_leaves_out_the_report_site(spark):
    f = "landing/1/1001/r.xlsx"
    header = ["Nº MTR", "Gerador (Unidade)", "Gerador (CNPJ/CPF)", "Gerador (Nome)", "Transportador (Unidade)", "Transportador (CNPJ/CPF)", "Transportador (Nome)", "Destinador (Unidade)", "Destinador (CNPJ/CPF)", "Destinador (Nome)"]
    df = sheet(spark, [(f, 1, 1, header), (f, 1, 2, ["1", "2001", "11", "G", "3001", "22", "T", "1001", "33", "D"])])
    lines = ing.project_lines(df, ing.layout_plan(df, ing.alias_table(spark)))
    got = {(r.unidade, r.cpf_cnpj, r.nome) for r in ing.harvest_stakeholders(ing.nest_manifests(lines)).collect()}
    assert got == {("2001", "11", "G"), ("3001", "22", "T")}
    staged = ing.to_staging(ing.nest_manifests(lines)).first()
    assert staged.cpfs_cnpjs == "11|22|33" and staged.data_recebimento == "01/01/1900"


def test_sheet_rows_stay_with_their_file_until_nested(spark, capsys):
    f = "landing/1/1001/r.xlsx"
    df = sheet(spark, [(f, 1, 1, HEADER), (f, 1, 2, ["7", "Recebido", "1001", "1", "A", "150101-Papel", "KG", "1"])])
    ing.nest_manifests(ing.project_lines(df, ing.layout_plan(df, ing.alias_table(spark)))).explain()
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)
    assert any(k.startswith("file_name#") for k in keys)
    assert not any(k.startswith("file_name#") and "," in k for k in keys)  # one shuffle, by file alone


def test_rows_and_versions_travel_as_one_text_and_arrive_unchanged(spark, capsys):
    # Cells made up for this test: quotes, control characters, blanks and a missing cell.
    odd = ['"a\\b"', "line\nbreak\t\u0001", "", "  ", "😀 ção", "null", None]
    header = ["Numero", "Tipo", "Situacao", "Gerador Nome", "Quantidade Indicada", "Descricao", "Tratamento"]
    rows = [(f"r/{f}/s/{f}.xlsx", 1, 1, header) for f in "ab"]
    rows += [(f"r/{f}/s/{f}.xlsx", 1, n + 2, [str(n), x, f, x, "0,1", x, x]) for f in "ab" for n, x in enumerate(odd)]
    frame = sheet(spark, rows)
    lines = ing.project_lines(frame, ing.layout_plan(frame, ing.alias_table(spark)))
    got = {(r.file_name[2], r.number): (r.manifest_type, r.status, r.gen_name, r.description, r.treatment, r.indicated_qty) for r in lines.collect()}
    blank = lambda x: x if x and x.strip() else None
    assert got == {(f, str(n)): (x or "", f, x or "", blank(x), x or "", 0.1) for f in "ab" for n, x in enumerate(odd)}

    manifests = ing.nest_manifests(lines)
    latest = ing.latest_staged(manifests)
    plain = ing.latest_per_number(ing.to_staging(manifests))
    assert latest.schema.simpleString() == plain.schema.simpleString()
    assert sorted(latest.collect(), key=repr) == sorted(plain.collect(), key=repr)
    assert {r.situacao for r in latest.collect()} == {"b"}

    capsys.readouterr()
    lines.explain()
    latest.explain()
    plan = capsys.readouterr().out
    for key in ("file_name", "numero"):
        sent = plan[plan.index(f"Exchange hashpartitioning({key}#"):]
        assert re.search(r"json", sent[: sent.index("Scan")], re.IGNORECASE)
