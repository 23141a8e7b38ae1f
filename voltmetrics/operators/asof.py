"""What was last known at each moment: as-of joins within a feeder.

The latest value before a row is a running maximum in time order.  A window
over a whole feeder would put a hot feeder in one task, so it is taken in two
levels: within each day, and over the days' own latest values, of which a
feeder has one a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmetrics.functions.text import strip_text


def with_latest_before(rows: DataFrame, value: Column, name: str, keys: tuple[str, ...] = ("feeder",),
                       order: tuple[str, ...] = ("at",)) -> DataFrame:
    """``rows`` with the latest non-null ``value`` of the rows before, per key, as column ``name``.

    ``value`` is a struct whose first field is the row's time ``at``; rows are
    ordered by ``order``, which starts with ``at``.  Rows with a null key get
    null.
    """
    rows = rows.withColumn("_day", F.to_date("at"))
    until_here = (Window.unboundedPreceding, -1)
    in_day = Window.partitionBy(*keys, "_day").orderBy(*order).rowsBetween(*until_here)
    days = rows.groupBy(*keys, "_day").agg(F.max(value).alias("_latest"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(*until_here)
    before = days.select(*keys, "_day", F.max("_latest").over(earlier).alias("_before"))
    return (rows.withColumn("_own", F.max(value).over(in_day)).join(before, [*keys, "_day"], "left")
            .withColumn(name, F.coalesce("_own", "_before")).drop("_day", "_own", "_before"))


def incident_load_estimate(incidents: DataFrame, readings: DataFrame) -> DataFrame:
    """Each incident with the feeder's average load at its last reading before the start.

    Repeated rows of either table count once.  A reading holds the energy since
    the feeder's reading before it, so ``mean_kw`` is that energy over the hours
    between the two, and null for a first reading.  Incidents without a start
    are left out; those of a feeder without earlier readings keep nulls.
    """
    counted = F.col("date_releve").isNotNull() & F.col("energie_livree").isNotNull() & ~F.isnan("energie_livree")
    moments = (readings.distinct().where(counted)
               .groupBy(strip_text("libelle_depart").alias("feeder"), F.col("date_releve").alias("at"))
               .agg(F.sum("energie_livree").alias("energy")))
    hours = F.timestamp_diff("MICROSECOND", F.col("previous.at"), F.col("at")) / F.lit(3.6e9)
    loads = with_latest_before(moments, F.struct("at"), "previous").select(
        "feeder", "at", F.struct("at", (F.col("energy") / hours).alias("mean_kw")).alias("reading"))
    starts = incidents.distinct().where("date_heure_debut IS NOT NULL").select(
        strip_text("nom_expl").alias("feeder"), F.col("date_heure_debut").alias("at"),
        F.struct("nom_expl", "date_heure_debut", "puissance_coupee").alias("incident"))
    both = loads.unionByName(starts, allowMissingColumns=True).withColumn("is_reading", F.col("reading").isNotNull())
    # A reading at the very moment of the start comes after it.
    found = with_latest_before(both, F.col("reading"), "last", order=("at", "is_reading"))
    return found.where("incident IS NOT NULL").select(
        "incident.*", F.col("last.at").alias("reading_at"), F.col("last.mean_kw").alias("mean_kw"))
