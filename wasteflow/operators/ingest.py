"""Report ingestion: sheet rows to manifest lines, manifests and staging rows.

The layout of every report is inferred per file: the largest sheet, its
header row and the column of each of the 32 manifest fields.  That plan is
one small row per file and comes from grouped numbers, so whole sheet rows
are shuffled once, to join it, and stay with their file until the manifests
are nested.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.functions.columns import (
    blank_to_null,
    clean_text,
    digits_only,
    header_key,
    is_blank,
    join_values,
    parse_quantity,
    to_json_explicit,
)

# Report fields: (name, canonical header, aliases in priority order, optional).
# An optional field reads NULL when its cell is blank.
FIELDS = (
    ("number", "Nº MTR", ("Nº MTR", "N° MTR", "NumeroMtr", "Numero MTR", "Número MTR", "Numero do Manifesto", "Número do Manifesto", "Numero", "Número"), False),
    ("manifest_type", "Tipo Manifesto", ("TipoManifesto", "Tipo de Manifesto", "Tipo"), False),
    ("issuer", "Responsável Emissão", ("Responsável Emissão", "ResponsavelEmissao", "Responsavel Emissao", "Responsável pela Emissão"), False),
    ("has_complement", "Tem MTR Complementar", ("Tem MTR Complementar", "TemMtrComplementar"), True),
    ("provisional_number", "MTR Provisório Nº", ("MTR Provisório Nº", "NumeroMtrProvisorio", "Numero MTR Provisorio", "Número MTR Provisório"), True),
    ("issue_date", "Data de Emissão", ("DataEmissao", "Data de Emissao", "Data de Emissão"), False),
    ("receipt_date", "Data de Recebimento", ("DataRecebimento", "Data de Recebimento"), True),
    ("status", "Situação", ("Situacao", "Situação"), False),
    ("recipient", "Responsável Recebimento", ("Responsável Recebimento", "ResponsavelRecebimento", "Responsavel Recebimento", "Responsável pelo Recebimento"), True),
    ("justification", "Justificativa", ("Justificativa",), True),
    ("treatment", "Tratamento", ("Tratamento",), False),
    ("certificate_number", "CDF Nº", ("CDF Nº", "NumeroCdf", "Numero CDF", "Número CDF"), True),
    ("internal_code", "Cód Interno", ("Residuo_CodigoInterno", "CodigoInterno", "Codigo Interno", "Cód Interno"), True),
    ("description", "Resíduo Cód/Descrição", ("Resíduo Cód/Descrição", "Residuo_Descricao", "Descricao", "Descrição"), True),
    ("internal_description", "Descr. interna", ("Descr. interna", "Residuo_DescricaoInterna", "DescricaoInterna", "Descrição Interna"), True),
    ("class", "Classe", ("Residuo_Classe", "Classe"), True),
    ("unit", "Unidade", ("Residuo_Unidade", "Unidade"), False),
    ("indicated_qty", "Quantidade indicada", ("Residuo_QtdIndicada", "QtdIndicada", "Quantidade Indicada"), False),
    ("received_qty", "Quantidade recebida", ("Residuo_QtdRecebida", "QtdRecebida", "Quantidade Recebida"), True),
    ("gen_site", "Gerador (Unidade)", ("Gerador (Unidade)", "Gerador_Unidade", "Gerador_UnidadeFederativa", "Gerador UF", "Gerador Unidade"), False),
    ("gen_tax_id", "Gerador (CNPJ/CPF)", ("Gerador (CNPJ/CPF)", "Gerador_CpfCnpj", "Gerador_Cpf", "Gerador Cpf/Cnpj"), False),
    ("gen_name", "Gerador (Nome)", ("Gerador (Nome)", "Gerador_Nome", "Gerador Nome"), False),
    ("gen_note", "Observação Gerador", ("Observação Gerador", "Gerador_Obs", "Gerador Observacao", "Gerador Observação"), True),
    ("car_site", "Transportador (Unidade)", ("Transportador (Unidade)", "Transportador_Unidade", "Transportador UF", "Transportador Unidade"), False),
    ("car_tax_id", "Transportador (CNPJ/CPF)", ("Transportador (CNPJ/CPF)", "Transportador_CpfCnpj", "Transportador Cpf/Cnpj"), False),
    ("car_name", "Transportador (Nome)", ("Transportador (Nome)", "Transportador_Nome", "Transportador Nome"), False),
    ("car_driver", "Nome Motorista", ("Nome Motorista", "Transportador_Motorista", "Motorista"), True),
    ("car_plate", "Placa Veículo", ("Placa Veículo", "Transportador_Placa", "Placa"), True),
    ("rec_site", "Destinador (Unidade)", ("Destinador (Unidade)", "Destinador_Unidade", "Destinador UF", "Destinador Unidade"), False),
    ("rec_tax_id", "Destinador (CNPJ/CPF)", ("Destinador (CNPJ/CPF)", "Destinador_CpfCnpj", "Destinador Cpf/Cnpj"), False),
    ("rec_name", "Destinador (Nome)", ("Destinador (Nome)", "Destinador_Nome", "Destinador Nome"), False),
    ("rec_note", "Observação Destinador", ("Observação Destinador", "Destinador_Obs", "Destinador Observacao", "Destinador Observação"), True),
)
FIELD_NAMES = tuple(f[0] for f in FIELDS)
OPTIONAL = {f[0] for f in FIELDS if f[3]}

# Words whose normalised form marks a header cell.
HEADER_HINTS = ("numero", "mtr", "tipo", "emissao", "situacao", "gerador", "transportador", "destinador", "cpf", "cnpj", "residuo")
HEADER_SCAN_ROWS = 20

HEADER_FIELDS = (
    "manifest_type", "issuer", "has_complement", "provisional_number", "issue_date",
    "receipt_date", "status", "recipient", "justification", "treatment", "certificate_number",
)
ITEM_FIELDS = (
    "internal_code", "description", "internal_description", "class", "unit",
    "indicated_qty", "received_qty",
)
PARTY_FIELDS = {
    "gen": ("site", "tax_id", "name", "note"),
    "car": ("site", "tax_id", "name", "driver", "plate"),
    "rec": ("site", "tax_id", "name", "note"),
}
ROLE_ORDER = ("gen", "car", "rec")


# Header rows are among the first rows of a sheet; a row's position in the
# header-pick key packs (score, earlier row) into one number.
ROW_SLOTS = 1024
# Below a row's position, its layout (a 64-bit hash of the cells) is packed, so
# that the layout of the header row is a numeric minimum or maximum as well.
LAYOUT_SLOTS = Decimal(1 << 64)


def _with_layout(position: F.Column) -> F.Column:
    layout = F.pmod(F.xxhash64("cells").cast("decimal(20,0)"), F.lit(LAYOUT_SLOTS))
    return (position.cast("decimal(12,0)") * LAYOUT_SLOTS + layout).cast("decimal(38,0)")


def _layout_of(packed: str) -> F.Column:
    return (F.col(packed) % LAYOUT_SLOTS).cast("decimal(20,0)")


def header_score(cells: str = "cells") -> F.Column:
    """Number of cells whose header key contains a hint word.

    The key keeps letters and digits only, so a blank cell never scores."""
    pattern = "|".join(HEADER_HINTS)
    return F.size(F.filter(F.col(cells), lambda x: header_key(x).rlike(pattern)))


def sheet_profiles(rows: DataFrame) -> DataFrame:
    """One row per (file, sheet): used area, first row and best header candidate, with their layouts.

    A single grouped aggregation over numeric buffers, so Spark combines it
    map-side before the shuffle.  The best candidate among rows 1..20 is the
    highest score, the lower row on a tie, packed as score * 1024 + (1023 - row)."""
    in_scan = F.col("row_no").between(1, HEADER_SCAN_ROWS)
    pick = header_score().cast("bigint") * ROW_SLOTS + (ROW_SLOTS - 1 - F.col("row_no"))
    return (
        rows.groupBy("file_name", "sheet_no")
        .agg(
            F.max("row_no").alias("last_row"),
            F.max(F.size("cells")).alias("last_col"),
            F.min("row_no").alias("first_row"),
            F.max(F.when(in_scan, _with_layout(pick))).alias("_best"),
            F.min(_with_layout(F.col("row_no"))).alias("_first"),
        )
        .withColumn("_pick", ((F.col("_best") - _layout_of("_best")) / LAYOUT_SLOTS).cast("bigint"))
        .select(
            "file_name",
            "sheet_no",
            (F.col("last_row").cast("bigint") * F.col("last_col").cast("bigint")).alias("area"),
            "first_row",
            F.floor(F.col("_pick") / ROW_SLOTS).cast("int").alias("best_score"),
            (ROW_SLOTS - 1 - F.col("_pick") % ROW_SLOTS).cast("int").alias("best_row"),
            _layout_of("_best").alias("best_layout"),
            _layout_of("_first").alias("first_layout"),
        )
    )


def choose_sheets(profiles: DataFrame) -> DataFrame:
    """Per file, the sheet with the largest used area; ties go to the lower sheet.

    Works on the sheet profiles, one small row per sheet."""
    return (
        profiles.groupBy("file_name")
        .agg(F.max(F.struct("area", (-F.col("sheet_no")).alias("neg"))).alias("best"))
        .select("file_name", (-F.col("best.neg")).alias("sheet_no"))
    )


def _on_file(left: DataFrame, right: DataFrame, how: str, *also: str) -> DataFrame:
    """Join on the file name, with further equalities checked in the join;
    `right` has a row per file.

    The equalities are written as ranges, which are no join keys.  So the
    exchange is keyed on the file alone, the result stays partitioned by file,
    and grouping it by file and number adds no shuffle of sheet rows."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns])
    cond = [left["file_name"] == r["_r_file_name"]] + [left[c].between(r[f"_r_{c}"], r[f"_r_{c}"]) for c in also]
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"_r_{c}" for c in ("file_name", *also)]).select(
        *left.columns, *[F.col(f"_r_{c}").alias(c) for c in right.columns if c not in ("file_name", *also)]
    )


def pick_sheet(rows: DataFrame) -> DataFrame:
    """The rows of each file's largest sheet, unchanged."""
    return _on_file(rows, choose_sheets(sheet_profiles(rows)), "left_semi", "sheet_no")


def header_layouts(rows: DataFrame) -> DataFrame:
    """Header row of each file's picked sheet, with its score and layout.

    Among rows 1..20 the highest hint score wins, the earlier row on a tie;
    with no row scoring, the first row of the sheet.  Equal headers have
    equal layouts."""
    profiles = sheet_profiles(rows)
    picked = _on_file(profiles, choose_sheets(profiles), "left_semi", "sheet_no")
    scored = F.coalesce(F.col("best_score"), F.lit(0)) > 0
    return picked.select(
        "file_name",
        "sheet_no",
        F.when(scored, F.col("best_row")).otherwise(F.col("first_row")).alias("header_row"),
        F.coalesce(F.col("best_score"), F.lit(0)).alias("score"),
        F.when(scored, F.col("best_layout")).otherwise(F.col("first_layout")).alias("layout"),
    )


def detect_header(rows: DataFrame) -> DataFrame:
    """Header row of each file's picked sheet and its score (see header_layouts)."""
    return header_layouts(rows).drop("layout")


def header_cells(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """(file_name, sheet_no, header_row, header) with the header row's cells."""
    h = headers.select("file_name", "sheet_no", F.col("header_row").alias("row_no"), "header_row")
    return _on_file(rows, h, "inner", "sheet_no", "row_no").select(
        "file_name", "sheet_no", "header_row", F.col("cells").alias("header")
    )


def alias_table(spark) -> DataFrame:
    """One row per (field, alias) with its rank and both match keys (a fixed list)."""
    rows = [
        (name, rank, alias) for name, _, aliases, _ in FIELDS for rank, alias in enumerate(aliases)
    ]
    df = spark.createDataFrame(rows, "field string, alias_rank int, alias string")
    return df.select(
        "field", "alias_rank", "alias", F.lower("alias").alias("alias_lower"), header_key("alias").alias("alias_key")
    )


# Packing of a match's rank (pass, alias rank, case rank) above its column
# position, so that the best match is a plain numeric minimum.
POSITION_SLOTS = 1 << 24
ALIAS_SLOTS = 64


def keyed_layouts(cells: DataFrame) -> DataFrame:
    """`layout`, equal for equal headers, beside the header cells."""
    return cells.withColumn("layout", F.sha2(F.to_json("header"), 256))


def match_layouts(cells: DataFrame, aliases: DataFrame) -> DataFrame:
    """0-based column and match pass of each matched field, per distinct layout.

    Pass 1 tries each alias in order, exactly, then ignoring case; pass 2
    takes the leftmost header whose key contains the alias key.  Blank
    headers are skipped and a repeated header keeps its leftmost column.

    Reports of one system share their header, so far fewer layouts than files
    are matched.  Header texts repeat across layouts in turn: the aliases (a
    fixed list of about a hundred names, broadcast) are tested once per
    distinct text, and joined back to the layouts by text.  The join is left
    to AQE, which broadcasts a small side and splits skewed partitions."""
    header = (
        cells.select("layout", "header").distinct()
        .select("layout", F.posexplode("header").alias("position", "raw"))
        .withColumn("text", clean_text("raw"))
        .filter(F.col("text") != "")
        .groupBy("layout", "text")
        .agg(F.min("position").alias("position"))
        .checkpoint()
    )
    vocab = header.select("text").distinct().select(
        "text", F.lower("text").alias("text_lower"), header_key("text").alias("text_key")
    )
    a = F.broadcast(aliases)
    exact_pass = vocab.text_lower == a.alias_lower
    matches = vocab.join(
        a, exact_pass | ((a.alias_key != "") & F.contains(vocab.text_key, a.alias_key)), "inner"
    ).select(
        "text",
        "field",
        (
            (F.when(exact_pass, F.lit(1)).otherwise(F.lit(2)) * ALIAS_SLOTS + F.col("alias_rank")) * 2
            + F.when(exact_pass & (F.col("text") == F.col("alias")), F.lit(0)).otherwise(F.lit(1))
        ).cast("bigint").alias("rank"),
    )
    packed = F.col("rank") * POSITION_SLOTS + F.col("position")
    best = header.join(matches, "text", "inner").groupBy("layout", "field").agg(F.min(packed).alias("_best"))
    return best.select(
        "layout",
        "field",
        (F.col("_best") % POSITION_SLOTS).cast("int").alias("position"),
        F.floor(F.col("_best") / (POSITION_SLOTS * ALIAS_SLOTS * 2)).cast("int").alias("pass"),
    )


def resolve_columns(cells: DataFrame, aliases: DataFrame) -> DataFrame:
    """0-based column of each matched field per file, with its match pass (see match_layouts)."""
    keyed = keyed_layouts(cells).checkpoint()
    return keyed.join(match_layouts(keyed, aliases), "layout").select("file_name", "field", "position", "pass")


# Up to so many distinct headers are looked up without a shuffle of sheet rows.
FEW_LAYOUTS = 10_000


def layout_cells(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """(layout, header) with the cells of each distinct header, read from one file that has it."""
    seen = headers.groupBy("layout").agg(F.min(F.struct("file_name", "sheet_no", "header_row")).alias("at")).select(
        "layout", "at.file_name", "at.sheet_no", F.col("at.header_row").alias("row_no")
    )
    if seen.limit(FEW_LAYOUTS + 1).count() <= FEW_LAYOUTS:
        seen = F.broadcast(seen)
    return rows.join(seen, ["file_name", "sheet_no", "row_no"]).select("layout", F.col("cells").alias("header"))


def layout_plan(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per file: picked sheet, header row and a position per field.

    The header row of each file (one small row per file) is checkpointed, so
    the pass over the sheet rows that finds it runs once; column matching
    and the plan are derived from it."""
    headers = header_layouts(rows).drop("score").checkpoint()
    wide = match_layouts(layout_cells(rows, headers), aliases).groupBy("layout").agg(
        *[F.max(F.when(F.col("field") == f, F.col("position"))).alias(f"pos_{f}") for f in FIELD_NAMES]
    )
    return headers.join(wide, "layout", "left").drop("layout")


def project_lines(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Manifest lines below each file's header, fields taken by position.

    A missing column or cell reads ''; blank optional fields become NULL;
    text is not trimmed; rows with a blank number are dropped.

    The cells travel to their file's plan as one JSON text, which takes about
    half the room of an array of short strings in a shuffle."""
    sent = _on_file(rows.withColumn("cells", F.to_json("cells")), plan, "inner", "sheet_no").filter(F.col("row_no") > F.col("header_row"))
    joined = sent.withColumn("cells", F.from_json("cells", "array<string>"))
    fields = []
    for f in FIELD_NAMES:
        cell = F.coalesce(F.try_element_at(F.col("cells"), F.col(f"pos_{f}") + 1), F.lit(""))
        if f == "indicated_qty":
            fields.append(F.coalesce(parse_quantity(cell), F.lit(0.0)).alias(f))
        elif f == "received_qty":
            fields.append(parse_quantity(cell).alias(f))
        elif f in OPTIONAL:
            fields.append(blank_to_null(cell).alias(f))
        else:
            fields.append(cell.alias(f))
    return joined.select("file_name", "row_no", *fields).filter(~is_blank("number"))


def project_lines_fixed(rows: DataFrame) -> DataFrame:
    """Legacy profile: sheet 1, header on row 1, exact canonical headers.

    Values are trimmed and blank becomes NULL; a provisional number '0'
    becomes NULL.  Files whose row 1 lacks the number header give nothing."""
    sheet1 = rows.filter(F.col("sheet_no") == 1)
    header = sheet1.filter(F.col("row_no") == 1).select(
        "file_name", F.col("cells").alias("header_cells")
    )
    pos = {
        f: F.array_position(F.col("header_cells"), F.lit(canonical)) for f, canonical, _, _ in FIELDS
    }
    joined = (
        sheet1.filter(F.col("row_no") > 1)
        .join(header, "file_name", "inner")
        .filter(pos["number"] > 0)
    )
    fields = []
    for f in FIELD_NAMES:
        cell = F.when(pos[f] > 0, F.try_element_at(F.col("cells"), pos[f].cast("int")))
        value = clean_text(cell, blank_as_null=True)
        if f == "indicated_qty":
            fields.append(F.coalesce(parse_quantity(value), F.lit(0.0)).alias(f))
        elif f == "received_qty":
            fields.append(parse_quantity(value).alias(f))
        elif f == "provisional_number":
            fields.append(F.nullif(value, F.lit("0")).alias(f))
        else:
            fields.append(value.alias(f))
    return joined.select("file_name", "row_no", *fields).filter(F.col("number").isNotNull())


def _party(prefix: str) -> F.Column:
    return F.struct(*[F.col(f"{prefix}_{k}").alias(k) for k in PARTY_FIELDS[prefix]])


def nest_manifests(lines: DataFrame) -> DataFrame:
    """Group a file's lines by exact manifest number, adjacent or not.

    Header and parties come from the line with the lowest row; items keep
    row order with repeats.  Exact copies of one sheet row count once."""
    first = F.struct(
        F.col("row_no"),
        *[F.col(f) for f in HEADER_FIELDS],
        *[_party(p).alias(p) for p in ROLE_ORDER],
    )
    item = F.struct(F.col("row_no"), *[F.col(f) for f in ITEM_FIELDS])
    return (
        lines.groupBy("file_name", F.col("number"))
        .agg(F.min(first).alias("h"), F.array_sort(F.collect_set(item)).alias("items"))
        .select(
            "file_name",
            "number",
            F.col("h.row_no").alias("first_row"),
            *[F.col(f"h.{f}").alias(f) for f in HEADER_FIELDS],
            *[F.col(f"h.{p}").alias(p) for p in ROLE_ORDER],
            F.transform("items", lambda x: x.dropFields("row_no")).alias("items"),
        )
        .withColumn("item_count", F.size("items"))
    )


def report_site(file_name: str = "file_name") -> F.Column:
    """The site whose report a landed file is: the folder after the run folder."""
    return F.try_element_at(F.split(F.col(file_name), "/"), F.lit(3))


def unpivot_nested_parties(manifests: DataFrame) -> DataFrame:
    """(file, number, first_row, role rank, site, tax id, name) per party."""
    return manifests.select(
        "file_name",
        "number",
        "first_row",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("role"),
                        F.col(f"{p}.site").alias("unidade"),
                        F.col(f"{p}.tax_id").alias("cpf_cnpj"),
                        F.col(f"{p}.name").alias("nome"),
                    )
                    for i, p in enumerate(ROLE_ORDER)
                ]
            )
        ),
    )


def harvest_stakeholders(manifests: DataFrame) -> DataFrame:
    """Distinct (site, tax id) over all parties, leaving out the report's own
    site; the name of the first occurrence by (file, row, role)."""
    parties = unpivot_nested_parties(manifests).filter(
        ~F.col("unidade").eqNullSafe(report_site())
    )
    return (
        parties.groupBy("unidade", "cpf_cnpj")
        .agg(F.min(F.struct("file_name", "first_row", "role", "nome")).alias("f"))
        .select("unidade", "cpf_cnpj", F.col("f.nome").alias("nome"))
    )


STAGING_BUSINESS = (
    "tipo_manifesto", "responsavel_emissao", "tem_mtr_complementar", "numero_mtr_provisorio",
    "data_emissao", "data_recebimento", "situacao", "responsavel_recebimento", "justificativa",
    "tratamento", "numero_cdf", "residuos", "residuos_codigo", "residuos_classe", "gerador",
    "transportador", "destinador", "gerador_cpf_cnpj", "transportador_cpf_cnpj",
    "destinador_cpf_cnpj", "cpfs_cnpjs",
)

# Placeholder the collector stores for a manifest not yet received.
NOT_RECEIVED = "01/01/1900"


def to_staging(manifests: DataFrame) -> DataFrame:
    """Staging form of nested manifests: JSON parties and items, summaries."""
    items_json = F.transform(
        "items",
        lambda i: F.struct(
            i["internal_code"].alias("CodigoInterno"),
            i["description"].alias("Descricao"),
            i["internal_description"].alias("DescricaoInterna"),
            i["class"].alias("Classe"),
            i["unit"].alias("Unidade"),
            i["indicated_qty"].alias("QuantidadeIndicada"),
            i["received_qty"].alias("QuantidadeRecebida"),
        ),
    )

    def party_json(p: str, carrier: bool) -> F.Column:
        fields = [
            F.col(f"{p}.site").alias("Unidade"),
            F.col(f"{p}.tax_id").alias("CpfCnpj"),
            F.col(f"{p}.name").alias("Nome"),
        ]
        if carrier:
            fields += [
                F.lit(None).cast("string").alias("Observacao"),
                F.col(f"{p}.driver").alias("Motorista"),
                F.col(f"{p}.plate").alias("PlacaVeiculo"),
            ]
        else:
            fields.append(F.col(f"{p}.note").alias("Observacao"))
        return to_json_explicit(F.struct(*fields))

    return manifests.select(
        "file_name",
        "first_row",
        F.col("number").alias("numero"),
        F.col("manifest_type").alias("tipo_manifesto"),
        F.col("issuer").alias("responsavel_emissao"),
        F.col("has_complement").alias("tem_mtr_complementar"),
        F.col("provisional_number").alias("numero_mtr_provisorio"),
        F.col("issue_date").alias("data_emissao"),
        F.coalesce(F.col("receipt_date"), F.lit(NOT_RECEIVED)).alias("data_recebimento"),
        F.col("status").alias("situacao"),
        F.col("recipient").alias("responsavel_recebimento"),
        F.col("justification").alias("justificativa"),
        F.col("treatment").alias("tratamento"),
        F.col("certificate_number").alias("numero_cdf"),
        to_json_explicit(items_json).alias("residuos"),
        join_values(F.transform("items", lambda i: F.substring_index(i["description"], "-", 1)), "|").alias(
            "residuos_codigo"
        ),
        join_values(F.transform("items", lambda i: i["class"]), "|").alias("residuos_classe"),
        party_json("gen", False).alias("gerador"),
        party_json("car", True).alias("transportador"),
        party_json("rec", False).alias("destinador"),
        F.col("gen.tax_id").alias("gerador_cpf_cnpj"),
        F.col("car.tax_id").alias("transportador_cpf_cnpj"),
        F.col("rec.tax_id").alias("destinador_cpf_cnpj"),
        join_values(F.array("gen.tax_id", "car.tax_id", "rec.tax_id"), "|").alias("cpfs_cnpjs"),
    )


def latest_per_number(staged: DataFrame) -> DataFrame:
    """Among staged rows of one number, the one from the greatest file
    name, then the last row, wins."""
    rest = [c for c in staged.columns if c not in ("numero", "file_name", "first_row")]
    return (
        staged.groupBy("numero")
        .agg(F.max(F.struct("file_name", "first_row", *rest)).alias("last"))
        .select("numero", *[F.col(f"last.{c}").alias(c) for c in rest])
    )


def latest_staged(manifests: DataFrame) -> DataFrame:
    """Staging form of the latest version of each number (see latest_per_number).

    Every version travels as one JSON text.  The staging form, which repeats tax
    ids, codes and classes, is made only of those that win."""
    rest = [c for c in manifests.columns if c not in ("number", "file_name", "first_row")]
    packed = manifests.select(
        F.col("number").alias("numero"), "file_name", "first_row", F.to_json(F.struct(*rest)).alias("manifest")
    )
    latest = latest_per_number(packed).select(
        F.col("numero").alias("number"), F.from_json("manifest", manifests.select(*rest).schema).alias("m")
    )
    unplaced = [F.lit(None).cast(manifests.schema[c].dataType).alias(c) for c in ("file_name", "first_row")]
    return to_staging(latest.select("number", "m.*", *unplaced)).drop("file_name", "first_row")


def version_conflicts(manifests: DataFrame) -> DataFrame:
    """Manifest numbers whose header fields differ between the files carrying them."""
    compared = {
        "status": F.col("status"),
        "issue_date": F.col("issue_date"),
        "receipt_date": F.col("receipt_date"),
        "treatment": F.col("treatment"),
        "gen_tax_id": digits_only("gen.tax_id"),
        "car_tax_id": digits_only("car.tax_id"),
        "rec_tax_id": digits_only("rec.tax_id"),
    }
    per_number = manifests.groupBy(F.col("number").alias("numero")).agg(
        F.count_distinct("file_name").alias("files"),
        *[F.size(F.collect_set(F.struct(v.alias("v")))).alias(f"n_{k}") for k, v in compared.items()],
    )
    names = sorted(compared)
    fields = F.filter(
        F.array(*[F.when(F.col(f"n_{k}") > 1, F.lit(k)) for k in names]), lambda x: x.isNotNull()
    )
    return (
        per_number.filter(F.col("files") >= 2)
        .withColumn("fields", fields)
        .filter(F.size("fields") > 0)
        .select("numero", "files", "fields")
    )
