"""What was open at the same time: load peaks, and works behind incidents.

Intervals are open from their start up to, but not including, their end.
Each is cut at the boundaries of hours, days or years first, so that no task
follows a whole directorate or feeder through the years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmetrics.functions.calendar import since_year
from voltmetrics.functions.text import strip_text
from voltmetrics.sources.extracts import FIRST_EVENT_YEAR

# Loads are added and taken away as decimals, so that nothing is left over once all outages have ended.
LOAD_TYPE = "decimal(28,6)"


def _pieces(unit: str) -> Column:
    """The start of every day or hour in which a row's interval is open."""
    last = F.col("date_heure_fin") - F.expr("INTERVAL '0.000001' SECOND")
    return F.explode(F.sequence(_floor(unit, "date_heure_debut"), _floor(unit, last), F.expr(f"INTERVAL 1 {unit}")))


def _floor(unit: str, column: Column | str) -> Column:
    return F.date_trunc(unit, column).cast("timestamp_ntz")


# The unit that works are cut by, and the most days they may last for it: none gives many pieces,
# not even for an end in the year 9999.
CUT_BY = {"HOUR": 2, "DAY": 100, "YEAR": None}


def _places(at: Column | str) -> Column:
    """The piece of time that holds ``at``, in each unit."""
    return F.array(*[F.struct(F.lit(unit).alias("unit"), _floor(unit, at).alias("start")) for unit in CUT_BY])


def _cut_works() -> Column:
    """The pieces in which a row's works are open, in the unit that suits their length."""
    last = F.col("date_heure_fin") - F.expr("INTERVAL '0.000001' SECOND")
    days = F.timestamp_diff("DAY", F.col("date_heure_debut"), F.col("date_heure_fin"))

    def pieces(unit: str) -> Column:
        starts = F.sequence(_floor(unit, "date_heure_debut"), _floor(unit, last), F.expr(f"INTERVAL 1 {unit}"))
        return F.transform(starts, lambda start: F.struct(F.lit(unit).alias("unit"), start.alias("start")))

    fitting = [F.when(F.lit(True) if most is None else days < most, pieces(unit)) for unit, most in CUT_BY.items()]
    return F.explode(F.coalesce(*fitting))


def interrupted_load_peaks(incidents: DataFrame, manoeuvres: DataFrame,
                           first_year: int = FIRST_EVENT_YEAR) -> DataFrame:
    """Per directorate and day, the most load cut off at one moment, the first such moment, and the outages open.

    Repeated rows count once.  Changes are summed per instant before the running
    total, so a window holds one row per instant of a day at most.
    """
    columns = ["nom_abrege_d", "date_heure_debut", "date_heure_fin", "puissance_coupee"]
    outages = incidents.distinct().select(columns).unionByName(manoeuvres.distinct().select(columns)).where(
        since_year("date_heure_debut", first_year) & (F.col("date_heure_fin") > F.col("date_heure_debut"))
        & F.col("puissance_coupee").isNotNull())
    load = F.col("puissance_coupee").try_cast(LOAD_TYPE)
    daily = outages.select("nom_abrege_d", "date_heure_debut", "date_heure_fin", load.alias("load"),
                           _pieces("DAY").alias("day"))
    opens = F.struct(F.greatest("date_heure_debut", "day").alias("at"), F.lit(1).alias("opened"),
                     F.lit(0).alias("closed"), F.col("load").alias("change"))
    closes = F.struct(F.col("date_heure_fin").alias("at"), F.lit(0).alias("opened"),
                      F.lit(1).alias("closed"), (-F.col("load")).alias("change"))
    changes = (daily.select("nom_abrege_d", "day", F.inline(F.array(opens, closes)))
               .where(F.col("at") < F.col("day") + F.expr("INTERVAL 1 DAY"))
               .groupBy("nom_abrege_d", "day", "at")
               .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.sum("change").alias("change")))
    so_far = Window.partitionBy("nom_abrege_d", "day").orderBy("at")
    states = changes.select("nom_abrege_d", "day", "at", "opened", F.sum("change").over(so_far).alias("load"),
                            F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open"))
    peak = F.min(F.when(F.col("open") > 0, F.struct((-F.col("load")).alias("less"), "at")))
    return (states.groupBy("nom_abrege_d", "day").agg(peak.alias("peak"), F.sum("opened").alias("outages"))
            .select("nom_abrege_d", F.to_date("day").alias("day"), (-F.col("peak.less")).cast("double").alias("peak_kw"),
                    F.col("peak.at").alias("peak_at"), "outages"))


def incidents_during_works(incidents: DataFrame, manoeuvres: DataFrame,
                           first_year: int = FIRST_EVENT_YEAR) -> DataFrame:
    """Incidents that began while works were open on their feeder, with the number of works and the latest start.

    Repeated rows of either table count once.  Each moment at which an incident
    began on a feeder is compared with the works open there within the same
    hour, or within the same day or year if they lasted long.
    """
    feeder = strip_text("nom_expl").alias("feeder")
    began = incidents.where(since_year("date_heure_debut", first_year))
    works = (manoeuvres.distinct().where(F.col("date_heure_fin") > F.col("date_heure_debut"))
             .select(feeder, F.col("date_heure_debut").alias("works_start"), F.col("date_heure_fin").alias("works_end"),
                     _cut_works().alias("piece")))
    moments = began.select(feeder, "date_heure_debut").distinct() \
        .withColumn("piece", F.explode(_places("date_heure_debut")))
    is_open = (F.col("works_start") <= F.col("date_heure_debut")) & (F.col("date_heure_debut") < F.col("works_end"))
    found = (moments.join(works, ["feeder", "piece"]).where(is_open).groupBy("feeder", "date_heure_debut")
             .agg(F.count(F.lit(1)).alias("works_open"), F.max("works_start").alias("works_start")))
    return (began.distinct().select(feeder, "date_heure_debut", "imputation", "puissance_coupee")
            .join(found, ["feeder", "date_heure_debut"])
            .select("feeder", "date_heure_debut", "imputation", "puissance_coupee", "works_open", "works_start"))
