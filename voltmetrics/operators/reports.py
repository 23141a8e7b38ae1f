"""Data-quality and reliability reports over the sources and the cleaned tables.

Each report is a grouped aggregation with map-side partial aggregation, so a
hot feeder or charge unit is pre-combined on every task before the shuffle.
Whole-row duplicate counts group on every column first (a hash of the whole
row spreads even a hot key), then roll the multiplicities up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmetrics.functions import calendar as cal
from voltmetrics.functions import durations as du
from voltmetrics.functions.text import strip_text
from voltmetrics.sources.extracts import FIRST_EVENT_YEAR, nan_to_null


def feeder_monthly_energy(rows: DataFrame) -> DataFrame:
    """Energy per stripped feeder and month with the feeder's share of the month.

    Month totals have one row per calendar month and are broadcast back.
    """
    per = (rows.where(strip_text("depart").isNotNull())
           .groupBy(strip_text("depart").alias("depart"), cal.month_start("date_mois").alias("month"))
           .agg(F.coalesce(F.sum("energie"), F.lit(0.0)).alias("energie"),
                F.count(F.lit(1)).alias("energy_rows")))
    totals = per.groupBy("month").agg(F.sum("energie").alias("_total"))
    return (per.join(F.broadcast(totals), "month")
            .select("depart", "month", "energie", "energy_rows",
                    F.try_divide(F.col("energie"), F.col("_total")).alias("share")))


def energy_by_directorate_month(readings: DataFrame, first_year: int = 2025) -> DataFrame:
    """Live energy, reading count, distinct feeders and substations per directorate and month."""
    # One row per feeder and substation first, so that the distinct counts never expand the readings.
    per = (readings.where(cal.since_year("date_releve", first_year))
           .groupBy("libelle_direction", cal.month_start("date_releve").alias("month"),
                    strip_text("libelle_depart").alias("_feeder"), strip_text("libelle_ouvrage").alias("_substation"))
           .agg(F.sum(nan_to_null("energie_livree")).alias("_energy"), F.count(F.lit(1)).alias("_rows")))
    return (per.groupBy("libelle_direction", "month")
            .agg(F.coalesce(F.sum("_energy"), F.lit(0.0)).alias("energie"),
                 F.sum("_rows").alias("readings"),
                 F.countDistinct("_feeder").alias("feeders"),
                 F.countDistinct("_substation").alias("substations")))


def feeder_reliability_year(events: DataFrame) -> DataFrame:
    """Cuts, outage minutes and unserved energy per feeder (as stored) and year."""
    return (events.groupBy("ouvrage", "annee")
            .agg(F.count(F.when(F.col("typologie") == "incident", 1)).alias("incidents"),
                 F.count(F.when(F.col("typologie") == "Manoeuvre", 1)).alias("manoeuvres"),
                 F.coalesce(F.sum("duree"), F.lit(0.0)).alias("outage_minutes"),
                 F.coalesce(F.sum("end_mwh_2"), F.lit(0.0)).alias("end_kwh_2")))


def top_feeders_by_unserved_energy(events: DataFrame, year: int, k: int = 20) -> DataFrame:
    """The ``k`` feeders with most unserved energy in ``year``; ties by name (code-point order)."""
    per = (events.where(F.col("annee") == year)
           .withColumn("_feeder", strip_text("ouvrage"))
           .where(F.col("_feeder").isNotNull())
           .groupBy(F.col("_feeder").alias("ouvrage"))
           .agg(F.coalesce(F.sum("end_mwh_2"), F.lit(0.0)).alias("end_kwh_2"),
                F.count(F.lit(1)).alias("events")))
    order = [F.desc("end_kwh_2"), F.asc("ouvrage")]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "ouvrage", "end_kwh_2", "events")


def raw_events(incidents: DataFrame, manoeuvres: DataFrame, columns: list[str]) -> DataFrame:
    """Raw rows of both feeds with a ``typologie`` label, restricted to shared columns."""
    return (incidents.select(F.lit("incident").alias("typologie"), *columns)
            .unionByName(manoeuvres.select(F.lit("Manoeuvre").alias("typologie"), *columns)))


def unserved_energy_source_vs_computed(incidents: DataFrame, manoeuvres: DataFrame,
                                       first_year: int = FIRST_EVENT_YEAR) -> DataFrame:
    """Source unserved energy against load times duration, per kind and start month."""
    cols = ["date_heure_debut", "date_heure_fin", "puissance_coupee", "energie_non_dist"]
    r = raw_events(incidents, manoeuvres, cols).where(cal.since_year("date_heure_debut", first_year))
    computed = du.unserved_energy("puissance_coupee",
                                  du.elapsed_hours("date_heure_debut", "date_heure_fin"))
    both = F.col("energie_non_dist").isNotNull() & F.col("_computed").isNotNull()
    return (r.withColumn("_computed", computed)
            .groupBy("typologie", cal.month_start("date_heure_debut").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("energie_non_dist"), F.lit(0.0)).alias("source_kwh"),
                 F.coalesce(F.sum("_computed"), F.lit(0.0)).alias("computed_kwh"),
                 F.count(F.when(both, 1)).alias("both_rows"),
                 F.coalesce(F.sum(F.when(both, F.abs(F.col("energie_non_dist") - F.col("_computed")))),
                            F.lit(0.0)).alias("abs_diff_kwh")))


def rolling_forecast_backtest(monthly: DataFrame, horizons: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Each month's energy as the forecast of the months ``horizons`` later, against actuals.

    The monthly series has one row per calendar month, so the self-join
    broadcasts the target side.
    """
    cut = monthly.select(F.col("month").alias("cutoff_month"), F.col("energie").alias("forecast"),
                         F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon"))
    cut = cut.withColumn("target_month", F.add_months("cutoff_month", F.col("horizon")))
    target = monthly.select(F.col("month").alias("target_month"), F.col("energie").alias("actual"))
    j = cut.join(F.broadcast(target), "target_month")
    return j.select("cutoff_month", F.col("horizon").cast("int").alias("horizon"), "target_month",
                    "forecast", "actual",
                    F.try_divide(F.abs(F.col("actual") - F.col("forecast")),
                                 F.abs(F.col("actual"))).alias("ape"))


def readings_quality_report(readings: DataFrame) -> DataFrame:
    """Per reading month: missing, NaN and negative energy, repeated rows, feeders seen."""
    e = F.col("energie_livree")
    rows = (readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("month", cal.month_start("date_releve")))
    return (rows.groupBy("month")
            .agg(F.sum("_n").alias("rows"),
                 F.sum(F.when(e.isNull(), F.col("_n")).otherwise(0)).alias("null_energy"),
                 F.sum(F.when(F.isnan(e), F.col("_n")).otherwise(0)).alias("nan_energy"),
                 F.sum(F.when(e < 0, F.col("_n")).otherwise(0)).alias("negative_energy"),
                 (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
                 F.countDistinct(strip_text("libelle_depart")).alias("feeders"))
            .select("month", *[F.col(c).cast("bigint") for c in
                               ["rows", "null_energy", "nan_energy", "negative_energy",
                                "repeated_rows", "feeders"]]))


def history_live_overlap(history: DataFrame, live: DataFrame) -> DataFrame:
    """Months present in both the history workbook and the live readings."""
    h = history.select(cal.month_start("date_mois").alias("month"), "energie",
                       strip_text("depart").alias("_feeder"))
    lv = live.select(F.col("date_mois").alias("month"), "energie", strip_text("depart").alias("_feeder"))
    hs = h.groupBy("month").agg(F.count(F.lit(1)).alias("history_rows"),
                                F.coalesce(F.sum("energie"), F.lit(0.0)).alias("history_energy"))
    ls = lv.groupBy("month").agg(F.count(F.lit(1)).alias("live_rows"),
                                 F.coalesce(F.sum("energie"), F.lit(0.0)).alias("live_energy"))
    common = (h.select("month", "_feeder").where(F.col("_feeder").isNotNull()).distinct()
              .join(lv.select("month", "_feeder").distinct(), ["month", "_feeder"])
              .groupBy("month").agg(F.count(F.lit(1)).alias("feeders_both")))
    return (hs.join(ls, "month")
            .join(common, "month", "left")
            .select("month", "history_rows", "live_rows", "history_energy", "live_energy",
                    F.coalesce(F.col("feeders_both"), F.lit(0)).cast("bigint").alias("feeders_both")))


def _duplicates(df: DataFrame, label: str) -> DataFrame:
    # Exact repeats are combined first; what only stripping makes equal is found among the rows left.
    exact = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    stripped = (exact.withColumn("imputation", strip_text("imputation")).groupBy(*df.columns)
                .agg(F.sum("_n").alias("_raw"), F.count(F.lit(1)).alias("_distinct")))
    return (stripped.groupBy(F.lit(label).alias("typologie"), cal.month_start("date_heure_debut").alias("month"))
            .agg(F.sum("_raw").alias("raw_rows"), F.sum("_distinct").alias("distinct_rows"),
                 F.count(F.lit(1)).alias("distinct_after_strip")))


def duplicate_event_report(incidents: DataFrame, manoeuvres: DataFrame) -> DataFrame:
    """Per kind and start month: raw rows, exact-distinct rows, distinct once units are stripped."""
    return _duplicates(incidents, "incident").unionByName(_duplicates(manoeuvres, "Manoeuvre"))


def unknown_code_report(incidents: DataFrame, signal: DataFrame, cause: DataFrame,
                        origin: DataFrame, first_year: int = FIRST_EVENT_YEAR) -> DataFrame:
    """Code values (null included) matching no code-table entry, with their incident counts."""
    tables = {"signalisation": (signal, "code_signal"), "cause": (cause, "code_cause"),
              "code_origine_bcc": (origin, "code_origine_bcc")}
    codes = F.inline(F.array(*[F.struct(F.lit(c).alias("code_column"), F.col(c).alias("code")) for c in tables]))
    seen = (incidents.select(cal.since_year("date_heure_debut", first_year).alias("_since"), codes)
            .groupBy("code_column", "code")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("_since"), 1)).alias("rows_since_2020")))
    known = [table.select(F.lit(c).alias("code_column"), F.col(key).alias("code")) for c, (table, key) in tables.items()]
    return seen.join(known[0].unionByName(known[1]).unionByName(known[2]), ["code_column", "code"], "left_anti")


def unmatched_imputation_report(events: DataFrame, structs: DataFrame) -> DataFrame:
    """Events whose charge unit has no segment, per kind and unit: those the fact table loses."""
    keys = structs.where(F.col("segment").isNotNull()).select("imputation").distinct()
    lost = events.join(keys, "imputation", "left_anti")
    return (lost.groupBy("typologie", "imputation")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("end_mwh_2").alias("end_mwh_2")))


def feeder_reading_gaps(live: DataFrame) -> DataFrame:
    """Per feeder, months between its first and last reading month with no reading."""
    f = live.select(strip_text("depart").alias("depart"), "date_mois").where(F.col("depart").isNotNull())
    per = f.groupBy("depart").agg(F.min("date_mois").alias("first_month"),
                                  F.max("date_mois").alias("last_month"),
                                  F.countDistinct("date_mois").cast("int").alias("months_present"))
    span = F.months_between("last_month", "first_month").cast("int") + F.lit(1)
    return per.select("depart", "first_month", "last_month", "months_present",
                      (span - F.col("months_present")).cast("int").alias("missing_months"))


def entry_deadline(month: F.Column, grace_day: int = 5) -> F.Column:
    """Midnight of day ``grace_day`` of the month after ``month``: when a month counts as closed."""
    return F.to_timestamp_ntz(F.date_add(F.add_months(month, 1), grace_day - 1))


def late_readings_report(readings: DataFrame, grace_day: int = 5) -> DataFrame:
    """Per reading month, readings and energy entered after the month counted as closed."""
    r = (readings.where(F.col("date_releve").isNotNull())
         .withColumn("month", cal.month_start("date_releve")))
    late = F.col("date_saisie") >= entry_deadline(F.col("month"), grace_day)
    return (r.groupBy("month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(late, 1)).alias("late_rows"),
                 F.coalesce(F.sum(F.when(late, nan_to_null("energie_livree"))), F.lit(0.0))
                 .alias("late_energy")))


def misdated_history_rows(history: DataFrame) -> DataFrame:
    """History rows whose month date is not the first of a month."""
    return (history.where(F.dayofmonth("date_mois") != 1)
            .select("date_mois", "depart", "energie",
                    cal.month_start("date_mois").alias("month_start"),
                    F.dayofmonth("date_mois").alias("day")))


def event_rejects(incidents: DataFrame, manoeuvres: DataFrame, signal: DataFrame,
                  cause: DataFrame, origin: DataFrame,
                  first_year: int = FIRST_EVENT_YEAR) -> DataFrame:
    """Raw rows that never reach the cleaned event tables, with the first reason that applies."""
    known = F.lit(True)
    inc = incidents
    for column, table, key in (("signalisation", signal, "code_signal"),
                               ("cause", cause, "code_cause"),
                               ("code_origine_bcc", origin, "code_origine_bcc")):
        flag = f"_known_{column}"
        codes = table.select(F.col(key).alias(f"_k_{column}"), F.lit(True).alias(flag))
        inc = inc.join(codes, inc[column] == codes[f"_k_{column}"], "left")
        known = known & F.col(flag).isNotNull()
    early = ~F.coalesce(cal.since_year("date_heure_debut", first_year), F.lit(False))
    inc_reason = (F.when(early, "start_before_2020").when(~known, "unknown_code")
                  .when(F.col("imputation").isNull(), "null_imputation"))
    man_reason = (F.when(early, "start_before_2020")
                  .when(F.col("imputation").isNull(), "null_imputation")
                  .when(F.col("resp_end").isNull(), "null_resp_end"))
    cols = ["date_heure_debut", "date_heure_fin", "nom_expl", "imputation"]
    i = inc.select(F.lit("incident").alias("typologie"), *cols, inc_reason.alias("reason"))
    m = manoeuvres.select(F.lit("Manoeuvre").alias("typologie"), *cols, man_reason.alias("reason"))
    return i.unionByName(m).where(F.col("reason").isNotNull())
