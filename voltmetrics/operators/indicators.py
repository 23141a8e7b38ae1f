"""Objectives, organisation structures and the outage fact table.

Every join here attaches a small dimension to the events: objectives and
structures are workbooks of a few dozen rows, and the power series has one row
per calendar month.  The power series is broadcast explicitly because its
size is bounded by the calendar even though it derives from the largest table
(its estimated size would otherwise follow the readings it came from).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmetrics import schemas
from voltmetrics.functions import power
from voltmetrics.functions.text import strip_text
from voltmetrics.operators.events import CALENDAR_COLUMNS, EVENT_COLUMNS


def objectives(tmc: DataFrame, order_col: str = "ligne") -> DataFrame:
    """Monthly TMC objectives with the year-to-date objective.

    The running sum follows the sheet order (``order_col``), not the month
    order; a blank objective has a blank running sum on its own row while later
    rows keep accumulating.
    """
    w = (Window.partitionBy(F.year("debut_mois")).orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return tmc.select(
        "debut_mois", "objectif_tmc",
        F.when(F.col("objectif_tmc").isNotNull(), F.sum("objectif_tmc").over(w))
         .alias("cumul_obj_tmc"))


def structures_clean(org: DataFrame) -> DataFrame:
    """Charge-unit structures: three key columns stripped, then exact repeats removed.

    Extra columns pass through unchanged and take part in the distinct; headers
    become lower case.
    """
    stripped = org.select(*[strip_text(c).alias(c) if c.upper() in ("IMPUTATION", "GROUPEMENT", "SEGMENT")
                            else F.col(c) for c in org.columns])
    return stripped.distinct().toDF(*[c.lower() for c in org.columns])


def join_objectives(events: DataFrame, objs: DataFrame) -> DataFrame:
    """Inner join on the month start; events in months without an objective drop out."""
    o = objs.select("debut_mois", "cumul_obj_tmc",
                    power.round_half_even("cumul_obj_tmc").alias("obj_tmc"))
    return events.join(o, "debut_mois", "inner")


def join_power(events: DataFrame, power_series: DataFrame) -> DataFrame:
    """Left join on year and month, then unit scaling and the five TMC measures.

    Unmatched events keep null power and TMC.  ``end_mwh`` and ``end_mwh_2`` turn
    from kWh into MWh here.
    """
    p = power_series.select(F.col("annee").alias("_p_annee"), F.col("mois").alias("_p_mois"),
                            "energie", "energie_Cumul", "PmoyJ", "PmoyH", "PmoyM", "PmoyA")
    j = events.join(F.broadcast(p), (events["annee"] == p["_p_annee"])
                    & (events["num_mois"] == p["_p_mois"]), "left").drop("_p_annee", "_p_mois")
    hh_h = power.tmc_hours(F.col("end_mwh_2"), F.col("PmoyH"))
    hh_j = power.tmc_hours(F.col("end_mwh_2"), F.col("PmoyJ"))
    return (j.withColumn("energie_liv_gwh", power.kwh_to_gwh("energie"))
            .withColumn("energie_cum_liv_gwh", power.kwh_to_gwh("energie_Cumul"))
            .withColumn("end_mwh", power.kwh_to_mwh("end_mwh"))
            .withColumn("end_mwh_2", power.kwh_to_mwh("end_mwh_2"))
            .withColumn("tmc_hh_pmoyh", hh_h)
            .withColumn("tmc_hh_pmoyj", hh_j)
            .withColumn("tmc_jj_pmoyh", F.col("tmc_hh_pmoyh") / F.lit(24.0))
            .withColumn("tmc_mm_pmoyh", F.col("tmc_hh_pmoyh") * F.lit(60.0))
            .withColumn("tmc_mm_pmoyj", F.col("tmc_hh_pmoyj") * F.lit(60.0)))


def join_structures(events: DataFrame, structs: DataFrame) -> DataFrame:
    """Attach group and segment by stripped charge unit; events without a segment drop out.

    Written as the inner join it is once null segments are removed; a unit under
    two segments yields two rows.  Matching is case-sensitive.
    """
    s = structs.where(F.col("segment").isNotNull())
    return events.join(s, "imputation", "inner")


def outage_fact(events: DataFrame, objs: DataFrame, power_series: DataFrame,
                structs: DataFrame, published_names: bool = True) -> DataFrame:
    """The fact table: one row per retained event with objectives, power, TMC and segment."""
    j = join_structures(join_power(join_objectives(events, objs), power_series), structs)
    core = [c for c in schemas.FACT_COLUMNS]
    extra = [c for c in structs.columns if c not in ("imputation", "groupement", "segment")]
    out = j.select(*core, *extra)
    if not published_names:
        return out
    return out.select(*[F.col(c).alias(schemas.FACT_COLUMNS[c]) for c in core], *extra)


FACT_INPUT_COLUMNS = EVENT_COLUMNS + CALENDAR_COLUMNS
