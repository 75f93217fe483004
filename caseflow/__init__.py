"""caseflow: Spark jobs for epidemiological case line lists.

A line list is a table with one row per reported case. caseflow loads the raw
public export (text dates, text ages, Spanish CSV headers), types it, and
answers the usual surveillance questions on it: totals and breakdowns,
cohorts, calendar features, time from diagnosis to recovery or death, data
quality audits, the status-change feed, streaming counts and simple models.

Every function builds a lazy Spark plan from built-in expressions, so the same
code runs on a laptop and on a cluster; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
