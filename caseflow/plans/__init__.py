"""Reports over the case tables, each a lazy DataFrame built from the operators.

Modules follow the jobs a surveillance team runs: the overview, the dates
job, the outcome jobs, breakdowns, data quality, geography, the change feed,
approximate summaries and models.  Each module also holds, as constants, the
DuckDB SQL that states what its reports return; the test suite runs both and
compares.
"""
