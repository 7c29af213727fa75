"""Jobs over the coded event table and the study cases.

Each job takes a session and the folder holding the tables and returns a
DataFrame; jobs that produce a series also write it as a table and print a
short summary. Every job reads the whole event table: the only filters are
the cases' own periods and countries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrisk.functions.codes import code_kind, is_valid_code, month_start, normalize_code, parse_day
from eventrisk.operators import counts as C
from eventrisk.operators import shares as SH
from eventrisk.operators.cases import assign_cases, conflict_cases, named_case, original_study_cases
from eventrisk.operators.labels import lead_window
from eventrisk.operators.versions import latest_versions
from eventrisk.plans import series as SE
from eventrisk.schema import COUNTRY_COLUMNS, NEWS_EVENTS, QUAD_CLASSES, ROOT_CODES, STUDY_CASES
from eventrisk.sources import tables as TB
from eventrisk.sources.sinks import write_and_reload
from eventrisk.sources.warehouse import declared, in_case_months, read_source

# Case whose series the basic run builds when no case is named.
DEFAULT_CASE = "east_pass"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.news_events(spark, data_dir)


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.study_cases(spark, data_dir)


def _print_labels(name: str, df: DataFrame, date_col: str = "date") -> None:
    """Print rows, date range and label counts of a stored series."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(date_col).alias("first"),
        F.max(date_col).alias("last"),
        F.count_if(F.col("is_anomaly") == 1).alias("positives"),
        F.count_if(F.col("is_anomaly") == 0).alias("negatives"),
        *([F.count_distinct("case_id").alias("cases")] if "case_id" in df.columns else []),
    ).first()
    print(f"{name}: " + ", ".join(f"{k}={row[k]}" for k in row.asDict()))


# ---------------------------------------------------------------- series


def single_case_series(spark: SparkSession, data_dir: str, case_id: str = DEFAULT_CASE) -> DataFrame:
    """Labeled daily share series of one named study case: the basic run.

    Conflict cases stop the day before onset and mark the lead window;
    control cases keep their period, all 0. An unknown name fails the job.
    """
    case = named_case(_cases(spark, data_dir), case_id)
    series = SE.labeled_series(_events(spark, data_dir), case).drop("case_id")
    stored = write_and_reload(spark, series, f"labeled_{case_id}")
    _print_labels(f"labeled {case_id}", stored)
    return stored


def conflict_labeled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled daily root-code shares of every conflict case, before onset."""
    series = SE.conflict_series(_events(spark, data_dir), _cases(spark, data_dir))
    return write_and_reload(spark, series, "conflict_labeled_series")


def control_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily root-code shares of every calm control case, all labeled 0."""
    series = SE.control_series(_events(spark, data_dir), _cases(spark, data_dir))
    return write_and_reload(spark, series, "control_series")


def _stored_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labeled series of all cases, stored so that numbering its rows doesn't scan the events again."""
    return write_and_reload(spark, SE.labeled_series(_events(spark, data_dir), _cases(spark, data_dir)), "labeled_series")


def unified_labeled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conflict and control series in one table, ``pos`` by case then date."""
    unified = SE.unified_series(_stored_series(spark, data_dir))
    stored = write_and_reload(spark, unified, "unified_labeled_series")
    _print_labels("unified", stored)
    return stored


def pooled_unified_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified rows without a case column, ``pos`` by date then case."""
    pooled = SE.pooled_series(_stored_series(spark, data_dir))
    return write_and_reload(spark, pooled, "pooled_unified_series")


def series_from_warehouse(
    spark: SparkSession, events: str, cases: str | None = None, fmt: str = "parquet", name: str = "warehouse_labeled_series"
) -> DataFrame:
    """Labeled series of the cases in one stored table from the events in another.

    ``events`` and ``cases`` are catalog tables, or folders of ``fmt`` files.
    Without ``cases`` the series are those of the original study's cases. The
    result is also written as the table ``name``.
    """
    study = original_study_cases(spark) if cases is None else declared(read_source(spark, cases, fmt), STUDY_CASES, STUDY_CASES.fieldNames())
    needed = declared(read_source(spark, events, fmt), NEWS_EVENTS, ["SQLDATE", "EventRootCode", *COUNTRY_COLUMNS])
    return write_and_reload(spark, SE.labeled_series(in_case_months(needed, study), study), name)


# ---------------------------------------------------------------- counts


def case_event_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event row with each study case whose period and countries it matches."""
    keep = ["GLOBALEVENTID", "SQLDATE", "EventRootCode", "QuadClass"]
    return assign_cases(_events(spark, data_dir), _cases(spark, data_dir), keep=keep).select(
        "case_id", *keep
    )


def _assigned(spark: SparkSession, data_dir: str, keep: list[str], before_onset: bool = False) -> DataFrame:
    return assign_cases(
        _events(spark, data_dir), _cases(spark, data_dir), keep=keep, before_onset=before_onset
    )


def daily_root_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows per case, day and root code as stored."""
    return C.daily_root_counts(_assigned(spark, data_dir, ["SQLDATE", "EventRootCode"]))


def daily_quad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows per case, day and quad class."""
    return C.daily_quad_counts(_assigned(spark, data_dir, ["SQLDATE", "QuadClass"]))


def tagged_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quad-class and root-code daily counts per case in one tagged table."""
    return C.tagged_counts(_assigned(spark, data_dir, ["SQLDATE", "QuadClass", "EventRootCode"]))


def named_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of the dictionary's root codes per case, with name and class."""
    assigned = _assigned(spark, data_dir, ["SQLDATE", "EventRootCode"])
    counts = (
        assigned.select("case_id", "SQLDATE", normalize_code("EventRootCode").alias("code"))
        .groupBy("case_id", "SQLDATE", "code")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    names = TB.root_codes(spark, data_dir)
    return counts.join(names, "code").select(
        "case_id", parse_day("SQLDATE").alias("date"), "code", "name", "quad_class", "event_count"
    )


def case_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events per case and the part whose root code is missing or invalid."""
    assigned = _assigned(spark, data_dir, ["SQLDATE", "EventRootCode"])
    code = normalize_code("EventRootCode")
    agg = assigned.groupBy("case_id", "SQLDATE").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce(~is_valid_code(code), F.lit(True))).alias("unusable"),
    )
    return agg.select("case_id", parse_day("SQLDATE").alias("date"), "events", "unusable")



def case_daily_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily conflict intensity per case: impact, tone, coverage and conflict shares.

    Counts every matching event row, copies included, like the daily counts.
    ``mean_goldstein`` skips rows without a score; ``conflict_share`` is the
    part of the day's rows in quad classes 3 and 4, ``material_conflict_share``
    the part in class 4 alone. One partial aggregation per scan task before
    the shuffle on (case, day).
    """
    keep = ["SQLDATE", "QuadClass", "GoldsteinScale", "AvgTone", "NumMentions"]
    assigned = _assigned(spark, data_dir, keep)
    n = F.count(F.lit(1))
    agg = assigned.groupBy("case_id", "SQLDATE").agg(
        n.alias("events"),
        F.avg("GoldsteinScale").alias("mean_goldstein"),
        F.avg("AvgTone").alias("mean_tone"),
        F.sum("NumMentions").cast("long").alias("mentions"),
        (F.count_if(F.col("QuadClass").isin(3, 4)) / n).alias("conflict_share"),
        (F.count_if(F.col("QuadClass") == 4) / n).alias("material_conflict_share"),
    )
    return agg.select(
        "case_id", parse_day("SQLDATE").alias("date"), "events", "mean_goldstein", "mean_tone",
        "mentions", "conflict_share", "material_conflict_share",
    )

def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching records per case by delay between event day and publication."""
    assigned = _assigned(spark, data_dir, ["SQLDATE", "DATEADDED"])
    delay = F.datediff(F.to_date("DATEADDED"), parse_day("SQLDATE"))
    bucket = (
        F.when(delay <= 1, "0-1")
        .when(delay <= 7, "2-7")
        .when(delay <= 45, "8-45")
        .when(delay <= 365, "46-365")
        .otherwise(">365")
    )
    return assigned.groupBy("case_id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("records"))


def overlapping_case_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows that count in two cases, per ordered pair of cases.

    Which cases a row matches depends only on its day and three country
    columns, so rows are first counted per such combination and case; each
    combination then lists its cases (at most the number of cases) and
    yields its pairs with the combination's row count.
    """
    deciding = ["SQLDATE", *COUNTRY_COLUMNS]
    assigned = _assigned(spark, data_dir, deciding)
    per_case = assigned.groupBy(*deciding, "case_id").agg(F.count(F.lit(1)).alias("_rows"))
    grouped = per_case.groupBy(*deciding).agg(
        F.array_sort(F.collect_list("case_id")).alias("_cases"), F.first("_rows").alias("_rows")
    ).where(F.size("_cases") >= 2)
    pairs = grouped.select(
        "_rows",
        F.explode(
            F.flatten(
                F.transform(
                    "_cases",
                    lambda a: F.transform(
                        F.filter("_cases", lambda b: b > a), lambda b: F.struct(a.alias("case_a"), b.alias("case_b"))
                    ),
                )
            )
        ).alias("_pair"),
    )
    return pairs.groupBy(F.col("_pair.case_a").alias("case_a"), F.col("_pair.case_b").alias("case_b")).agg(
        F.sum("_rows").alias("records")
    )


def case_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days of each case's period (before onset) without a matching event."""
    cases = _cases(spark, data_dir)
    assigned = assign_cases(_events(spark, data_dir), cases, before_onset=True, keep=["SQLDATE"])
    seen = assigned.select("case_id", parse_day("SQLDATE").alias("date")).distinct()
    last = parse_day("end_day")
    last = F.when(F.col("onset").isNotNull(), F.least(last, F.date_sub("onset", 1))).otherwise(last)
    # A case whose onset is on or before its first day has no days to cover.
    calendar = cases.where(last >= parse_day("start_day")).select(
        "case_id", F.explode(F.sequence(parse_day("start_day"), last)).alias("date")
    )
    return calendar.join(seen, ["case_id", "date"], "left_anti")


# ---------------------------------------------------------------- shares


def daily_share_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide daily shares per case: columns 01..20, whole period, no label."""
    return SE.daily_share_matrix(_events(spark, data_dir), _cases(spark, data_dir))


def daily_root_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long daily shares of each valid root code seen that day, per case."""
    return SH.long_shares(daily_share_matrix(spark, data_dir))


def share_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of daily shares per case and normalized code, invalid codes included."""
    return SH.share_totals(daily_root_counts(spark, data_dir))


def top_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five codes with the largest share totals per case."""
    return SH.top_codes(share_totals(spark, data_dir))


def quad_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of each quad class seen in the case, with the onset."""
    assigned = _assigned(spark, data_dir, ["SQLDATE", "QuadClass"])
    wide = SH.quad_matrix(assigned, ["case_id"], carry=["onset"])
    long = SH.to_long(wide, ["case_id", "date", "onset"], [f"q{q}" for q in QUAD_CLASSES], QUAD_CLASSES)
    return SH.seen_in_key(long, ["case_id"]).select("case_id", "date", "code", "share", "onset")


def _named_trend(root_counts: DataFrame, names: DataFrame) -> DataFrame:
    """Daily share of each named root code seen in a case, its top five flagged. Reads ``root_counts`` twice."""
    wide = SH.matrix_of_counts(SH.normalized_counts(root_counts), ["case_id"], ROOT_CODES)
    long = SH.seen_in_key(SH.to_long(wide, ["case_id", "date"], ROOT_CODES), ["case_id"])
    top = SH.top_codes(SH.share_totals(root_counts)).select("case_id", "code", F.lit(True).alias("_top"))
    return (
        long.join(names.select("code", "name"), "code")
        .join(top, ["case_id", "code"], "left")
        .select("case_id", "date", "code", "name", "share", F.coalesce("_top", F.lit(False)).alias("is_top"))
    )


def root_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of each named root code seen in the case, top five flagged."""
    counts = write_and_reload(spark, daily_root_counts(spark, data_dir), "root_trend_counts")
    return _named_trend(counts, TB.root_codes(spark, data_dir))


def explore_single_case(spark: SparkSession, data_dir: str, case_id: str = DEFAULT_CASE) -> DataFrame:
    """Daily shares of quad classes and of named root codes of one named case, for its two charts.

    Both come from one tagged table of counts. Days from the onset on stay in.
    An unknown name fails the job.
    """
    case = named_case(_cases(spark, data_dir), case_id)
    assigned = assign_cases(_events(spark, data_dir), case, keep=["SQLDATE", "QuadClass", "EventRootCode"])
    tagged = write_and_reload(spark, C.tagged_counts(assigned), f"tagged_counts_{case_id}")
    quads = SH.matrix_of_counts(C.select_taxonomy(tagged, "QuadClass"), ["case_id"], QUAD_CLASSES)
    quads = SH.seen_in_key(SH.to_long(quads, ["case_id", "date"], QUAD_CLASSES), ["case_id"])
    roots = C.select_taxonomy(tagged, "EventRootCode").withColumnRenamed("code", "EventRootCode")
    trends = quads.withColumn("analysis_type", F.lit("QuadClass")).unionByName(
        _named_trend(roots, TB.root_codes(spark, data_dir)).withColumn("analysis_type", F.lit("EventRootCode")),
        allowMissingColumns=True,
    )
    return trends.join(F.broadcast(case.select("case_id", "onset")), "case_id").select(
        "date", "analysis_type", "code", "name", "share", "is_top", "onset"
    )


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each code's daily share per case."""
    long = SH.to_long(daily_share_matrix(spark, data_dir), ["case_id", "date"], ROOT_CODES)
    q = F.percentile_approx("share", [0.5, 0.9], 10_000)
    return long.groupBy("case_id", "code").agg(q.alias("_q")).select(
        "case_id", "code", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def _distinct(column: str) -> Column:
    """Distinct values by a sketch that is exact for small groups; 0 where all are NULL."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, 14)), F.lit(0).cast("long"))


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct article addresses per case and day (below 1% standard error)."""
    assigned = _assigned(spark, data_dir, ["SQLDATE", "SOURCEURL"])
    return assigned.groupBy("case_id", "SQLDATE").agg(
        _distinct("SOURCEURL").alias("sources")
    ).select("case_id", parse_day("SQLDATE").alias("date"), "sources")


def calm_vs_conflict_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily share per code on calm days, early conflict days and lead days."""
    series = SE.labeled_series(_events(spark, data_dir), _cases(spark, data_dir), with_case_info=True)
    group = (
        F.when(F.col("onset").isNull(), "calm").when(F.col("is_anomaly") == 0, "early").otherwise("lead")
    )
    long = SH.to_long(series.withColumn("group", group), ["group"], ROOT_CODES)
    return long.groupBy("group", "code").agg(
        F.avg("share").alias("mean_share"), F.count(F.lit(1)).alias("days")
    )


def pre_onset_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean share per code in the lead window minus that of earlier days, per conflict case."""
    series = SE.conflict_series(_events(spark, data_dir), _cases(spark, data_dir))
    long = SH.to_long(series, ["case_id", "is_anomaly"], ROOT_CODES)
    agg = long.groupBy("case_id", "code").agg(
        F.avg(F.when(F.col("is_anomaly") == 0, F.col("share"))).alias("before"),
        F.avg(F.when(F.col("is_anomaly") == 1, F.col("share"))).alias("lead"),
    )
    return agg.withColumn("shift", F.col("lead") - F.col("before"))


def lead_time_label_sweep(spark: SparkSession, data_dir: str, leads: tuple[int, ...] = (14, 30, 60)) -> DataFrame:
    """Labeled and positive days per conflict case for several lead windows.

    The series is built once; every lead window is one conditional count in
    the same aggregation.
    """
    cases = conflict_cases(_cases(spark, data_dir))
    series = SE.labeled_series(_events(spark, data_dir), cases, with_case_info=True)
    agg = series.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("days"),
        *[F.count_if(lead_window("onset", F.lit(n)) == 1).alias(f"_p{n}") for n in leads],
    )
    rows = F.array(*[F.struct(F.lit(n).alias("lead_days"), F.col(f"_p{n}").alias("positives")) for n in leads])
    return agg.select("case_id", "days", F.inline(rows)).select("lead_days", "case_id", "days", "positives")


# ---------------------------------------------------------------- all events


def _country_rows(events: DataFrame, keep: list[str]) -> DataFrame:
    """Each event row once per distinct non-NULL value of its three country columns."""
    values = F.array_distinct(F.filter(F.array(*[F.col(c) for c in COUNTRY_COLUMNS]), lambda x: x.isNotNull()))
    return events.select(*keep, F.explode(values).alias("country"))


def country_daily_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily root-code shares for every country in any country column."""
    rows = _country_rows(_events(spark, data_dir), ["SQLDATE", "EventRootCode"])
    return SH.share_matrix(rows, ["country"])


def country_daily_quad_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quad-class shares for every country in any country column."""
    rows = _country_rows(_events(spark, data_dir), ["SQLDATE", "QuadClass"])
    return SH.quad_matrix(rows, ["country"])


def approx_monthly_country_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct event ids per actor-1 country and month."""
    ev = _events(spark, data_dir).where(F.col("Actor1CountryCode").isNotNull())
    return ev.groupBy(
        F.col("Actor1CountryCode").alias("country"), month_start("SQLDATE").alias("month")
    ).agg(_distinct("GLOBALEVENTID").alias("events"))


def event_code_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per month and kind of root-code problem, over all events."""
    ev = _events(spark, data_dir)
    return ev.groupBy(month_start("SQLDATE").alias("month"), code_kind("EventRootCode").alias("kind")).agg(
        F.count(F.lit(1)).alias("records")
    )


def country_pair_tension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly conflict share between each pair of countries, and its change from the month before.

    Every event counts once, in its current version. The pair has no direction.
    ``change`` is NULL if the pair had no event in the month before.
    """
    columns = ["GLOBALEVENTID", "DATEADDED", "SQLDATE", "QuadClass", "Actor1CountryCode", "Actor2CountryCode"]
    events = latest_versions(_events(spark, data_dir).select(*columns))
    a, b = F.col("Actor1CountryCode"), F.col("Actor2CountryCode")
    pair = [F.least(a, b).alias("country_a"), F.greatest(a, b).alias("country_b")]
    n = F.count(F.lit(1))
    months = events.where(a != b).groupBy(*pair, month_start("SQLDATE").alias("month")).agg(
        n.alias("events"),
        (F.count_if(F.col("QuadClass").isin(3, 4)) / n).alias("conflict_share"),
        (F.count_if(F.col("QuadClass") == 4) / n).alias("material_share"),
    )
    by_month = Window.partitionBy("country_a", "country_b").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    change = F.when(follows, F.col("conflict_share") - F.lag("conflict_share").over(by_month))
    return months.withColumn("change", change)
