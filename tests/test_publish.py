"""Published tables: replaced whole, read back, ranged reads lose and repeat nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, duck_for, sf_dir
from voltmetrics.plans import energy, events, publish
from voltmetrics.sinks.jdbc import time_range_predicates
from voltmetrics.sinks.publish import preview_table, publish_table


def test_publish_twice_keeps_one_copy(spark):
    first = publish.lakehouse_table_publish(spark, sf_dir("sf0.001"), None).count()
    again = publish.lakehouse_table_publish(spark, sf_dir("sf0.001"), None)
    assert again.count() == first
    assert_same_rows(again, duck_for(sf_dir("sf0.001")), events.INCIDENT_EXTRACT_SQL)


def test_names_with_spaces_survive(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "`end (mwh)` double, `TMC hh (PmoyH)` double")
    publish_table(df, "names_probe")
    assert spark.table("names_probe").columns == ["end (mwh)", "TMC hh (PmoyH)"]


def test_a_stop_at_any_point_leaves_the_old_table_or_the_new_one(spark, monkeypatch):
    old, new = spark.range(3), spark.createDataFrame([("x",)], "other string")
    publish_table(old, "stopped")
    statements = []

    def sql(query):
        statements.append(query)
        raise KeyboardInterrupt

    for stop in ("write", "swap"):
        with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
            m.setattr(type(spark), "sql", lambda self, query: sql(query)) if stop == "swap" else \
                m.setattr(type(old.write), "parquet", lambda self, path: sql(path))
            publish_table(new, "stopped")
        assert spark.table("stopped").columns == ["id"] and spark.table("stopped").count() == 3
    assert len(statements) == 2  # one statement swaps the table, so there is nothing between old and new
    publish_table(new, "stopped")
    assert [tuple(r) for r in spark.table("stopped").collect()] == [("x",)]


def test_a_table_made_by_other_means_is_taken_over_and_kept(spark):
    spark.range(2).write.saveAsTable("made_elsewhere")
    publish_table(spark.range(5), "made_elsewhere")
    assert spark.table("made_elsewhere").count() == 5
    kept = [t.name for t in spark.catalog.listTables() if t.name.startswith("made_elsewhere_until_")]
    assert [spark.table(name).count() for name in kept] == [2]


def test_preview_is_bounded_and_never_raises(spark):
    rows = publish.published_table_preview(spark, sf_dir("sf0.001")).collect()
    assert len(rows) == 5
    schema = spark.table("db_inci_htb").schema
    assert preview_table(spark, "no_such_table_here", schema).count() == 0


def test_publish_all_counts_match_queries(spark):
    d = sf_dir("sf0.001")
    counts = {r.table_name: r.row_count for r in publish.publish_all(spark, d).collect()}
    counts2 = {r.table_name: r.row_count for r in publish.publish_all(spark, d).collect()}
    assert counts == counts2
    assert counts["data"] == events.outage_fact(spark, d).count()
    assert counts["db_inci_htb"] == events.incident_extract(spark, d).count()
    assert counts["db_man_htb_hta_2"] == events.manoeuvre_extract(spark, d).count()
    assert counts["db_tcel_hta"] == energy.live_readings_extract(spark, d).count()
    assert_same_rows(spark.table("data"), duck_for(d), events.OUTAGE_FACT_SQL)


def test_ranged_read_equals_table(spark):
    got = publish.partitioned_source_read(spark, sf_dir("sf0.01"), parts=5)
    assert_same_rows(got, duck_for(sf_dir("sf0.01")), "SELECT * FROM feeder_readings")


def test_range_predicates_cover_nulls_and_outside_bounds(spark):
    preds = time_range_predicates("t", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2), 3,
                                  keyword="TIMESTAMP_NTZ")
    df = spark.createDataFrame(
        [(None,), (dt.datetime(2024, 1, 1),), (dt.datetime(2025, 1, 1, 8),), (dt.datetime(2030, 1, 1),)],
        "t timestamp_ntz")
    assert sum(df.where(p).count() for p in preds) == 4
