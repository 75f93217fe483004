"""Recoding of short codes into readable labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gender_label(c: Column | str = "gender") -> Column:
    """'M' to 'Male', 'F' to 'Female', anything else to 'Unknown'.

    The comparison is exact: 'm', ' F', the empty string and null are Unknown,
    so the label is never null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == "M", "Male").when(c == "F", "Female").otherwise("Unknown")
