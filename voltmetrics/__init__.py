"""Spark jobs for electricity-grid outage indicators.

The package turns raw feeder readings, incident and switching records, code
tables and three workbooks (energy history, outage-time objectives, charge-unit
structures) into monthly average power, unserved energy, equivalent outage time
(TMC) and a published fact table.  Everything is a DataFrame transformation:
Catalyst plans it, the cluster runs it.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
