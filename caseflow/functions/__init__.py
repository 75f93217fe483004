"""Column expressions that carry the line list's parsing and labelling rules."""

from caseflow.functions.calendar import (
    calendar_period,
    month_abbr,
    month_name,
    month_text,
    week_year,
    week_year_period,
    year_text,
)
from caseflow.functions.labels import gender_label
from caseflow.functions.parsing import (
    age_band,
    age_years,
    leading_date,
    milestone_date,
    milestone_timestamp,
    readable_date,
    upper_sex,
)

__all__ = [
    "age_band",
    "age_years",
    "calendar_period",
    "gender_label",
    "leading_date",
    "milestone_date",
    "milestone_timestamp",
    "month_abbr",
    "month_name",
    "month_text",
    "readable_date",
    "upper_sex",
    "week_year",
    "week_year_period",
    "year_text",
]
