"""matchcast: match-result analytics and outcome forecasting on Spark.

The package turns delivered result rows, raw result files and schedule pages
into a clean match history, point-in-time team features, Elo ratings,
calibrated outcome models and projected league tables.  Every operator is a
DataFrame-to-DataFrame function; the ``plans`` package wires them into jobs
that read a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
