"""Collection planning: uncovered date ranges, month windows and requests.

Planning is row-local: a stakeholder's range depends only on its own row,
so windows and request urls are generated with `sequence`/`explode` and a
literal array of templates, without any join until the merge into the
requests table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wasteflow.functions.columns import parse_url_date

ORIGIN = dt.date(2020, 1, 1)
BASE_URL = "https://example.invalid/api/mtr/report"
REPORT_KIND = "18"

# Report variants and the url tail each one is requested with, in order.
TEMPLATES = ((8, "5/0/9/0"), (5, "8/0/9/0"), (9, "8/0/5/0"))

PENDING = "PENDING"
ERROR = "ERROR"


def _date(d) -> Column:
    return F.lit(d).cast("date") if not isinstance(d, Column) else d


def stale_stakeholders(stakeholders: DataFrame, cutoff) -> DataFrame:
    """Rows never planned, or planned only to a day before the cutoff."""
    return stakeholders.filter(F.col("data_final").isNull() | (F.col("data_final") < _date(cutoff)))


def uncovered_range(as_of, origin=ORIGIN) -> tuple[Column, Column]:
    """Start and end of the range still to plan for a stakeholder row."""
    start = F.coalesce(F.date_add(F.col("data_final"), 1), _date(origin))
    end = F.date_sub(_date(as_of), 1)
    return start, end


def plan_windows(stakeholders: DataFrame, as_of, origin=ORIGIN, by_site: bool = False) -> DataFrame:
    """Cut each uncovered range into calendar months, clipped at both ends.

    `by_site` gives each window of a site once, without tax ids.  Rows of one
    site end on the same day, so all months after the earliest start are
    shared, and another row adds only the month it starts in.  So repeats
    go before the months are made, and sites are spread by their number."""
    start, end = uncovered_range(as_of, origin)
    ranges = stakeholders.select("unidade", "cpf_cnpj", start.alias("range_start"), end.alias("range_end")).filter(
        F.col("range_start") <= F.col("range_end")
    )
    window = lambda first, month: F.struct(
        F.greatest(first, month).alias("window_start"), F.least("range_end", F.last_day(month)).alias("window_end")
    )
    months = F.transform(
        F.sequence(F.trunc("range_start", "MM"), F.col("range_end"), F.expr("INTERVAL 1 MONTH")),
        lambda month: window(F.col("range_start"), month),
    )
    if not by_site:
        return ranges.select("unidade", "cpf_cnpj", F.inline(months))
    sites = ranges.groupBy("unidade", "range_end").agg(
        F.min("range_start").alias("range_start"), F.collect_set("range_start").alias("starts")
    )
    partitions = int(stakeholders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sites.repartition(partitions, "unidade").select(
        "unidade", F.inline(F.array_union(months, F.transform("starts", lambda first: window(first, first))))
    )


def request_url(base: str, site: Column, variant: Column, start: Column, end: Column, tail: Column) -> Column:
    return F.concat_ws(
        "/",
        F.lit(base.rstrip("/")),
        site,
        F.lit(REPORT_KIND),
        variant.cast("string"),
        F.date_format(start, "dd-MM-yyyy"),
        F.date_format(end, "dd-MM-yyyy"),
        tail,
    )


def expand_requests(windows: DataFrame, base: str = BASE_URL, *carried: str, repeated: bool = True) -> DataFrame:
    """Three report requests per window, with its `carried` columns; repeated urls collapse to one.

    Urls repeat only where windows do, so the windows are compared.  With
    `repeated=False` they are known to differ."""
    templates = F.array(
        *[F.struct(F.lit(v).alias("variant"), F.lit(t).alias("tail")) for v, t in TEMPLATES]
    )
    windows = windows.select("unidade", "window_start", "window_end", *carried)
    return (windows.distinct() if repeated else windows).select("*", F.inline(templates)).select(
        request_url(base, F.col("unidade"), F.col("variant"), F.col("window_start"), F.col("window_end"), F.col("tail")).alias("url"),
        "unidade",
        "variant",
        "window_start",
        "window_end",
        *carried,
    )


def recollection_windows(open_manifests: DataFrame, as_of) -> DataFrame:
    """Per site and month with open manifests (numero, unidade, issued): the
    month up to the day before as_of, and their number.

    Months that start on or after as_of, and manifests without a site or an
    issue date, ask for nothing."""
    return (
        open_manifests.withColumn("window_start", F.trunc("issued", "MM"))
        .filter(F.col("unidade").isNotNull() & (F.col("window_start") < _date(as_of)))
        .groupBy("unidade", "window_start")
        .agg(F.count_distinct("numero").alias("open_manifests"))
        .withColumn("window_end", F.least(F.last_day("window_start"), F.date_sub(_date(as_of), 1)))
    )


def new_requests(planned: DataFrame, known_urls: DataFrame, run_ts, created_by: str = "planner") -> DataFrame:
    """PENDING request rows for planned urls that are not among the known ones.

    Planned urls are those of `expand_requests`, each once.  Known ones are
    looked up by hash, so the planned ones need no sort."""
    return planned.join(known_urls.select("url").hint("shuffle_hash"), "url", "left_anti").select(
        "url",
        "unidade",
        F.lit(PENDING).alias("status"),
        F.lit(created_by).alias("created_by"),
        F.lit(run_ts).cast("timestamp_ntz").alias("created_dt"),
        F.lit(None).cast("string").alias("last_error"),
    )


def add_requests(requests: DataFrame, planned: DataFrame, run_ts, created_by: str = "planner") -> DataFrame:
    """Insert planned urls not yet present as PENDING; existing rows are kept."""
    new = new_requests(planned, requests, run_ts, created_by)
    return requests.select(new.columns).unionByName(new)


def advance_coverage(stakeholders: DataFrame, as_of, run_ts, origin=ORIGIN, modified_by: str = "planner") -> DataFrame:
    """Record the range just planned: both dates are set to it (the start is
    overwritten) and the row is stamped; rows with an empty range are unchanged."""
    start, end = uncovered_range(as_of, origin)
    planned = start <= end
    out = stakeholders.withColumn("_s", start).withColumn("_e", end).withColumn("_p", planned)
    replace = {
        "data_inicial": F.when(F.col("_p"), F.col("_s")).otherwise(F.col("data_inicial")),
        "data_final": F.when(F.col("_p"), F.col("_e")).otherwise(F.col("data_final")),
        "last_modified_dt": F.when(F.col("_p"), F.lit(run_ts).cast("timestamp_ntz")).otherwise(
            F.col("last_modified_dt")
        ),
        "last_modified_by": F.when(F.col("_p"), F.lit(modified_by)).otherwise(F.col("last_modified_by")),
    }
    return out.select(*[replace.get(c, F.col(c)).alias(c) for c in stakeholders.columns])


def request_fields(requests: DataFrame, *carried: str) -> DataFrame:
    """Site, variant, dates, prefix and tail parsed out of each request url,
    with the `carried` columns of the request."""
    parts = F.split(F.col("url"), "/")
    start_text = F.try_element_at(parts, F.lit(-6))
    end_text = F.try_element_at(parts, F.lit(-5))
    return requests.select(
        "url",
        F.try_element_at(parts, F.lit(-9)).alias("site"),
        F.try_element_at(parts, F.lit(-7)).try_cast("int").alias("variant"),
        parse_url_date(start_text).alias("start_date"),
        parse_url_date(end_text).alias("end_date"),
        F.call_function("substring_index", F.col("url"), F.concat(F.lit("/"), start_text, F.lit("/")), F.lit(1)).alias("prefix"),
        F.call_function("substring_index", F.col("url"), F.concat(F.lit("/"), end_text, F.lit("/")), F.lit(-1)).alias("tail"),
        *carried,
    )


# Day offsets of the three pieces a failed month request is cut into.
SPLIT_FIRST_LAST = 8
SPLIT_SECOND_LAST = 18
SPLIT_MIN_DAYS = 10


def split_failed_windows(requests: DataFrame, run_ts) -> DataFrame:
    """Replace failed single-month requests of 10 days or more by three
    pieces [s, s+8], [s+9, s+18], [s+19, e], clipped to e.

    Pieces are PENDING and inherit site and creator; a piece already present
    is not added again; the parent is removed.  Shorter failed requests and
    those crossing a month end stay as they are."""
    parents = (
        request_fields(requests.filter(F.col("status") == ERROR), "unidade", "created_by")
        .filter(F.trunc("start_date", "MM") == F.trunc("end_date", "MM"))
        .filter(F.datediff("end_date", "start_date") + 1 >= SPLIT_MIN_DAYS)
    )
    s, e = F.col("start_date"), F.col("end_date")
    first_end = F.least(e, F.date_add(s, SPLIT_FIRST_LAST))
    second_end = F.least(e, F.date_add(s, SPLIT_SECOND_LAST))
    pieces = F.array(
        F.struct(s.alias("ps"), first_end.alias("pe")),
        F.struct(F.date_add(first_end, 1).alias("ps"), second_end.alias("pe")),
        F.struct(F.date_add(second_end, 1).alias("ps"), e.alias("pe")),
    )
    children = (
        parents.select("url", "unidade", "created_by", "prefix", "tail", F.inline(pieces))
        .filter(F.col("ps") <= F.col("pe"))
        .select(
            F.concat_ws(
                "/", "prefix", F.date_format("ps", "dd-MM-yyyy"), F.date_format("pe", "dd-MM-yyyy"), "tail"
            ).alias("url"),
            "unidade",
            F.lit(PENDING).alias("status"),
            "created_by",
            F.lit(run_ts).cast("timestamp_ntz").alias("created_dt"),
            F.lit(None).cast("string").alias("last_error"),
        )
    )
    kept = requests.join(parents.select("url"), "url", "left_anti")
    new = (
        children.join(kept.select("url"), "url", "left_anti")
        .groupBy("url")
        .agg(F.min(F.struct("unidade", "status", "created_by", "created_dt", "last_error")).alias("c"))
        .select("url", "c.*")
    )
    return kept.select(new.columns).unionByName(new)


def pending_backlog(requests: DataFrame) -> DataFrame:
    """PENDING requests per site, largest count first."""
    return (
        requests.filter(F.col("status") == PENDING)
        .groupBy("unidade")
        .agg(F.count(F.lit(1)).alias("qty"))
        .orderBy(F.desc("qty"), F.asc("unidade"))
    )


def oldest_pending(requests: DataFrame, n: int = 1000) -> DataFrame:
    """The first n PENDING requests by creation time, then url."""
    return (
        requests.filter(F.col("status") == PENDING)
        .orderBy(F.asc_nulls_last("created_dt"), F.asc("url"))
        .limit(n)
        .select("url", "created_dt")
    )


def archive_names(requests: DataFrame) -> DataFrame:
    """Archive name `{site}/{site}_{start}_{end}_{variant}.xlsx` and month of
    each request with valid dates."""
    f = request_fields(requests.select("url"))
    return f.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()).select(
        "url",
        F.format_string(
            "%s/%s_%s_%s_%s.xlsx",
            F.col("site"),
            F.col("site"),
            F.date_format("start_date", "yyyy-MM-dd"),
            F.date_format("end_date", "yyyy-MM-dd"),
            F.col("variant").cast("string"),
        ).alias("name"),
        F.trunc("start_date", "MM").alias("month"),
    )


def file_report_key(files: DataFrame, path: str = "path") -> DataFrame:
    """Report key (site, first day, last day, variant) from a landed file name."""
    base = F.element_at(F.split(F.col(path), "/"), -1)
    m = F.regexp_extract
    pattern = r"^([^_/]+)_(\d{4}-\d{2}-\d{2})_(\d{4}-\d{2}-\d{2})_(\d+)\.xlsx$"
    return files.select(
        "*",
        F.nullif(m(base, pattern, 1), F.lit("")).alias("k_site"),
        F.try_to_timestamp(m(base, pattern, 2), F.lit("yyyy-MM-dd")).cast("date").alias("k_start"),
        F.try_to_timestamp(m(base, pattern, 3), F.lit("yyyy-MM-dd")).cast("date").alias("k_end"),
        F.nullif(m(base, pattern, 4), F.lit("")).try_cast("int").alias("k_variant"),
    )


def request_report_key(requests: DataFrame) -> DataFrame:
    f = request_fields(requests.select("url"))
    return f.select(
        "url",
        F.col("site").alias("k_site"),
        F.col("start_date").alias("k_start"),
        F.col("end_date").alias("k_end"),
        F.col("variant").alias("k_variant"),
    )


def reconcile_downloads(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Per request: how many landed files carry its key, and their state.

    `files` holds (path, length, readable).  State is 'missing' with no
    file, 'empty' when all have length 0, 'unreadable' when none parses,
    else 'present'."""
    keys = ["k_site", "k_start", "k_end", "k_variant"]
    per_key = (
        file_report_key(files)
        .filter(F.col("k_site").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.bool_and(F.col("length") == 0).alias("all_empty"),
            F.bool_or(F.col("readable")).alias("any_readable"),
        )
    )
    return (
        request_report_key(requests)
        .join(per_key, keys, "left")
        .select(
            "url",
            F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
            F.when(F.col("files").isNull(), F.lit("missing"))
            .when(F.col("all_empty"), F.lit("empty"))
            .when(~F.col("any_readable"), F.lit("unreadable"))
            .otherwise(F.lit("present"))
            .alias("state"),
        )
    )


def uncovered_periods(covered: DataFrame) -> DataFrame:
    """Periods between the ranges of each (k_site, k_variant), the open ones before and after them included.

    Only distinct ranges are compared, so a site's share is bounded by the calendar."""
    ranges = covered.where("k_start <= k_end").select("k_site", "k_variant", "k_start", "k_end").distinct()
    order = Window.partitionBy("k_site", "k_variant").orderBy("k_start", "k_end")
    reach = F.max("k_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    before = ranges.select("k_site", "k_variant", F.date_add(reach, 1).alias("free_from"), F.date_sub("k_start", 1).alias("free_to"))
    after = ranges.groupBy("k_site", "k_variant").agg(F.date_add(F.max("k_end"), 1).alias("free_from")).withColumn(
        "free_to", F.lit(None).cast("date")
    )
    return before.unionByName(after).where("free_from IS NULL OR free_to IS NULL OR free_from <= free_to")


def coverage_gaps(stakeholders: DataFrame, covered: DataFrame, origin=ORIGIN) -> DataFrame:
    """Planned days of each stakeholder that nothing covers, per report variant.

    `covered` holds the site, variant and days (k_site, k_variant, k_start,
    k_end) of requests and ingested reports.  Each row is one unbroken run of
    days from the origin to the last planned day."""
    variants = F.explode(F.array(*[F.lit(v) for v, _ in sorted(TEMPLATES)])).alias("variant")
    planned = stakeholders.where(F.col("data_final") >= _date(origin)).groupBy("unidade", "cpf_cnpj").agg(F.max("data_final").alias("data_final"))
    free = uncovered_periods(covered)
    # Without any range the whole planned period is free: the left join's NULL bounds say so.
    joined = planned.select("unidade", "cpf_cnpj", "data_final", variants).join(
        free, (F.col("unidade") == F.col("k_site")) & (F.col("variant") == F.col("k_variant")), "left"
    )
    return (
        joined.select(
            "unidade", "cpf_cnpj", "variant",
            F.greatest(_date(origin), "free_from").alias("gap_start"),
            F.least("data_final", "free_to").alias("gap_end"),
        )
        .where("gap_start <= gap_end")
        .withColumn("days", F.datediff("gap_end", "gap_start") + 1)
    )


UNREADABLE_MESSAGE = "unreadable report"


def settle_requests(requests: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Remove succeeded requests; mark those whose files are all unreadable
    or empty as ERROR; requests with no file are unchanged.

    Only requests with a file are looked up, by hash: most have none yet."""
    landed = reconciled.filter("state <> 'missing'").select("url", "state")
    r = requests.join(landed.hint("shuffle_hash"), "url", "left")
    failed = F.col("state").isin("empty", "unreadable")
    return r.filter(~F.coalesce(F.col("state") == "present", F.lit(False))).select(
        "url",
        "unidade",
        F.when(failed, F.lit(ERROR)).otherwise(F.col("status")).alias("status"),
        "created_by",
        "created_dt",
        F.when(failed, F.lit(UNREADABLE_MESSAGE)).otherwise(F.col("last_error")).alias("last_error"),
    )


def request_errors(requests: DataFrame, run_ts, source: str = "report_download") -> DataFrame:
    """One error row per ERROR request, with its site and creator as JSON."""
    return requests.filter(F.col("status") == ERROR).select(
        F.lit(source).alias("source"),
        F.col("url").alias("reference"),
        F.col("last_error").alias("message"),
        F.to_json(F.struct(F.col("unidade").alias("site"), "created_by"), {"ignoreNullFields": "false"}).alias(
            "extra"
        ),
        F.lit(run_ts).cast("timestamp_ntz").alias("logged_at"),
    )
