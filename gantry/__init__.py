"""gantry: Spark-native analytics over construction project schedules.

The library flattens work-breakdown structures (WBS) and their tasks into
level/path/ancestor tables, converts task float into working days, links
projects to construction sites through the organisation tree, and reports per
site how far the forecast finish has slipped across the baseline, last-month
and this-month schedule snapshots.

Every operator is a plain function from DataFrames (or Columns) to DataFrames
(or Columns) built from native Spark SQL expressions, so Catalyst and Tungsten
plan and run the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
