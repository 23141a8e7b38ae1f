"""State, streams, published tables and refreshes across new sessions, changed columns and emptied sources."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow.parquet as pq
import pytest

from tests.conftest import sf_dir
from voltmetrics.operators.cause_classifier import cause_predictions
from voltmetrics.plans import streams
from voltmetrics.sinks import incremental
from voltmetrics.sinks.publish import publish_table

STREAMS = {"stream_monthly_energy": "feeder_readings", "stream_incident_end_daily": "incidents",
           "stream_event_dedup": "incidents", "stream_late_reading_alerts": "feeder_readings"}

# A session of its own: run one stream and print how many rows its table has in all.
RUN = """
import sys
from pyspark.sql import SparkSession
from voltmetrics.plans import streams
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
print("ROWS", streams.stream_late_reading_alerts(spark, sys.argv[2]).count())
"""


def _land(table: str, folder, piece: int) -> None:
    rows = pq.read_table(os.path.join(sf_dir("sf0.001"), f"{table}.parquet"))
    half = rows.num_rows // 2
    os.makedirs(folder, exist_ok=True)
    pq.write_table(rows.slice(piece * half, None if piece else half), os.path.join(folder, f"part-{piece:04d}.parquet"))


@pytest.mark.parametrize("name", STREAMS)
def test_a_folder_of_part_files_gives_what_one_file_gives(spark, tmp_path, name):
    feed = tmp_path / f"{STREAMS[name]}.parquet"
    _land(STREAMS[name], feed, 0)
    getattr(streams, name)(spark, str(tmp_path))
    _land(STREAMS[name], feed, 1)
    parts = getattr(streams, name)(spark, str(tmp_path)).collect()
    whole = getattr(streams, name)(spark, sf_dir("sf0.001")).collect()
    assert len(parts) == len(whole) > 0
    if name.startswith("stream_late"):
        assert sorted(map(repr, parts)) == sorted(map(repr, whole))


def test_a_new_session_goes_on_where_the_last_one_stopped(tmp_path):
    feed, shared = tmp_path / "in" / "feeder_readings.parquet", tmp_path / "shared"

    def run() -> int:
        done = subprocess.run([sys.executable, "-c", RUN, str(shared), str(tmp_path / "in")], capture_output=True,
                              text=True, check=True, timeout=240)
        return int(done.stdout.rpartition("ROWS")[2])

    _land("feeder_readings", feed, 0)
    first = run()
    (feed / "part-0000.parquet").rename(tmp_path / "archived.parquet")
    _land("feeder_readings", feed, 1)
    both = run()
    assert both > first > 0 and run() == both


def test_replacing_a_table_replaces_its_columns(spark):
    publish_table(spark.createDataFrame([(1, "x")], "a int, b string"), "changing")
    publish_table(spark.createDataFrame([(1, 2.0, "y")], "a int, c double, d string"), "changing")
    assert [r.asDict() for r in spark.table("changing").collect()] == [{"a": 1, "c": 2.0, "d": "y"}]


def test_refresh_sees_moved_values_and_an_emptied_source(spark, tmp_path):
    columns = "date_heure_debut timestamp_ntz, reen_mode string, respo string"
    row = spark.sql("SELECT TIMESTAMP_NTZ '2024-05-01 10:00:00' AS t").first().t
    root = str(tmp_path / "incidents")
    for rows in ([(row, "x", None)], [(row, None, "x")], [], [(row, "x", None)]):
        table = incremental.refresh_incidents(spark, spark.createDataFrame(rows, columns), root)
        assert [tuple(r) for r in table.collect()] == rows
        shown = incremental.show_incidents_as(spark, "refreshed_incidents", root, table.columns)
        assert [tuple(r) for r in shown.collect()] == rows and shown.dtypes == table.dtypes


def test_classifier_takes_any_number_of_substations(spark):
    incidents = spark.range(600).selectExpr(
        "TIMESTAMP_NTZ '2024-05-01 10:00:00' AS date_heure_debut", "TIMESTAMP_NTZ '2024-05-01 11:00:00' AS date_heure_fin",
        "concat('PS ', id) AS poste_nom_site", "'D' AS nom_expl", "double(id % 2) AS puissance_coupee",
        "int(id % 2) AS cause")
    codes = spark.createDataFrame([(0, "storm"), (1, "works")], "code_cause int, description string")
    rows = cause_predictions(incidents, codes).where("split = 'test'").collect()
    assert rows and all(r.cause == r.predicted_cause for r in rows)
