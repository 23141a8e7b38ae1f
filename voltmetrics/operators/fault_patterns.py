"""How faults follow each other: time to the next one, and feeders that fail together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmetrics.functions.calendar import ntz_literal
from voltmetrics.functions.text import strip_text
from voltmetrics.operators.asof import with_latest_before
from voltmetrics.session import shared_dir


def time_to_next_fault(events: DataFrame, structures: DataFrame, until: dt.datetime) -> DataFrame:
    """Kaplan-Meier estimate, per segment, of how long a feeder stays without a new incident.

    Each distinct start of a feeder is a case.  It ends with the feeder's next
    start, or is still open at ``until``; later starts are left out.  A case
    belongs to every segment that is charged with an incident at that start.
    Rows: the segment's cases that lasted at least ``days`` whole days, those
    that ended then, and the share that lasts longer.
    """
    seen = events.where(F.col("date_heure_debut") < ntz_literal(until)).select(
        strip_text("ouvrage").alias("feeder"), F.col("date_heure_debut").alias("at"), "imputation")
    starts = seen.select("feeder", "at").distinct()
    # The next start of a case is the row whose previous start is that case.
    ended = with_latest_before(starts, F.struct("at"), "previous").where("previous IS NOT NULL") \
        .select("feeder", F.col("previous.at").alias("at"), F.col("at").alias("next"))
    last = starts.groupBy("feeder").agg(F.max("at").alias("at")).withColumn("next", F.lit(None).cast("timestamp_ntz"))
    units = structures.where("imputation IS NOT NULL AND segment IS NOT NULL").select("imputation", "segment").distinct()
    charged = seen.join(units, "imputation").select("feeder", "at", "segment").distinct()
    lasted = F.timestamp_diff("DAY", F.col("at"), F.coalesce("next", ntz_literal(until))).cast("int")
    by_days = (charged.join(ended.unionByName(last), ["feeder", "at"]).groupBy("segment", lasted.alias("days"))
               .agg(F.count(F.lit(1)).alias("cases"), F.count("next").alias("faults")))
    longer = Window.partitionBy("segment").orderBy(F.desc("days"))
    shorter = Window.partitionBy("segment").orderBy("days")
    # Where all cases end at once none is left, and no later row follows.
    logs = F.sum(F.when(F.col("faults") < F.col("at_risk"), F.log1p(-F.col("faults") / F.col("at_risk")))).over(shorter)
    survival = F.when(F.col("faults") == F.col("at_risk"), 0.0).otherwise(F.exp(logs))
    return (by_days.withColumn("at_risk", F.sum("cases").over(longer)).where("faults > 0")
            .select("segment", "days", "at_risk", "faults", survival.alias("survival")))


def _joint_days(incidents: DataFrame) -> DataFrame:
    """``(substation, feeder, partner, day)`` for every day on which both failed within an hour, in both directions.

    For each feeder and hour only the first and the last start matter: starts
    within one hour are never too far apart, and across two hours the last one
    before and the first one after are the nearest.
    """
    hour = F.date_trunc("HOUR", "date_heure_debut").cast("timestamp_ntz")
    hours = (incidents.where("date_heure_debut IS NOT NULL")
             .groupBy(strip_text("poste_nom_site").alias("substation"), strip_text("nom_expl").alias("feeder"),
                      hour.alias("hour"))
             .agg(F.min("date_heure_debut").alias("first"), F.max("date_heure_debut").alias("last")))
    later = hours.select("substation", F.col("feeder").alias("partner"), F.col("first").alias("other_first"),
                         F.col("hour").alias("other_hour"),
                         F.explode(F.array("hour", F.col("hour") - F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    near = (F.col("hour") == F.col("other_hour")) | (F.col("other_first") <= F.col("last") + F.expr("INTERVAL 1 HOUR"))
    pairs = hours.join(later, ["substation", "hour"]).where(near & (F.col("feeder") != F.col("partner")))
    day = F.to_date("hour").alias("day")
    return (pairs.select("substation", "feeder", "partner", day)
            .unionByName(pairs.select("substation", F.col("partner").alias("feeder"), F.col("feeder").alias("partner"), day))
            .distinct())


def _group_names(links: DataFrame) -> DataFrame:
    """``(substation, feeder, group_name)``: the first name among all feeders reached over ``links``.

    Every round takes the smallest name among the partners, and then the name
    that this one has found by now, so that long chains shorten quickly.  Rounds
    are checkpointed; they end when no name changes.
    """
    shared_dir(links.sparkSession)
    names = links.groupBy("substation", "feeder").agg(F.min("partner").alias("least")) \
        .select("substation", "feeder", F.least("feeder", "least").alias("group_name")).checkpoint()
    while True:
        near = (links.join(names.withColumnRenamed("feeder", "partner"), ["substation", "partner"])
                .groupBy("substation", "feeder").agg(F.min("group_name").alias("near")))
        stepped = names.join(near, ["substation", "feeder"]).select(
            "substation", "feeder", F.col("group_name").alias("before"), F.least("group_name", "near").alias("found"))
        reached = names.select("substation", F.col("feeder").alias("found"), F.col("group_name").alias("further"))
        after = stepped.join(reached, ["substation", "found"]).select(
            "substation", "feeder", "before", F.least("found", "further").alias("group_name")).checkpoint()
        names = after.drop("before")
        if after.where("before <> group_name").isEmpty():
            return names


def feeders_failing_together(incidents: DataFrame, min_days: int = 2) -> DataFrame:
    """Groups of a substation's feeders that failed within an hour of each other on ``min_days`` days or more.

    ``partners`` counts the feeders linked directly, ``joint_days`` the days
    shared with any of them.  Feeders without a link are left out.
    """
    shared_dir(incidents.sparkSession)
    days = _joint_days(incidents).checkpoint()
    links = days.groupBy("substation", "feeder", "partner").count().where(F.col("count") >= min_days).drop("count")
    counts = days.join(links, ["substation", "feeder", "partner"]).groupBy("substation", "feeder").agg(
        F.countDistinct("partner").alias("partners"), F.countDistinct("day").alias("joint_days"))
    return _group_names(links).join(counts, ["substation", "feeder"]).select(
        "substation", "feeder", "group_name", "partners", "joint_days")
