"""Validity periods of a table that arrives as full extracts."""

from __future__ import annotations

import datetime as dt

import pytest

from voltmetrics.sinks import history

COLUMNS = "id long, cause string, load double"
# Made-up extracts: a row corrected and set back, one that vanishes and returns, and changes in a column not compared.
EXTRACTS = {
    dt.date(2025, 1, 1): [(1, None, 1.0), (2, "a", 1.0), (3, "x", 1.0)],
    dt.date(2025, 1, 5): [(1, "b", 1.0), (2, "a", 2.0)],
    dt.date(2025, 2, 1): [],
    dt.date(2025, 2, 9): [(1, None, 1.0), (2, "a", 2.0), (4, None, None)],
}


def _load(spark, root, days):
    for day in days:
        history.add_extract(spark.createDataFrame(EXTRACTS[day], COLUMNS), day, root, "id", ["cause"])
    return history.history(spark, root, COLUMNS)


def test_every_past_state_can_be_rebuilt(spark, tmp_path):
    days = list(EXTRACTS)
    versions = _load(spark, str(tmp_path), [*days[:2], days[1], *days[2:], days[0]])  # one twice, one late
    assert versions.count() == 7
    for day, rows in EXTRACTS.items():
        found = history.state_on(versions, day).select("id", "cause").collect()
        assert sorted(map(tuple, found)) == sorted(row[:2] for row in rows)
    assert sorted(r.valid_to for r in versions.where("id = 2").collect() if r.valid_to) == [days[2]]


@pytest.mark.parametrize("stopped_at", ["open", "_runs"])
def test_a_stopped_run_leaves_the_history_as_it_was(spark, tmp_path, monkeypatch, stopped_at):
    first, second, *_ = EXTRACTS
    before = sorted(map(repr, _load(spark, str(tmp_path), [first]).collect()))
    writer = type(spark.range(1).write)
    write = writer.parquet

    def stop(self, path, *more, **options):
        if f"/{stopped_at}/" in path:
            raise KeyboardInterrupt
        write(self, path, *more, **options)

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(writer, "parquet", stop)
        _load(spark, str(tmp_path), [second])
    assert sorted(map(repr, history.history(spark, str(tmp_path), COLUMNS).collect())) == before
    again = _load(spark, str(tmp_path), [second])
    assert sorted(map(tuple, history.state_on(again, second).collect())) == [(1, "b", 1.0), (2, "a", 1.0)]
