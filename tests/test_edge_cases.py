"""Golden results on a hand-written nine-line export.

Every row below is made up for the test.  Together they cover a leap day,
twenty minutes across midnight, a null age, a quoted empty field, a quoted
comma, a death before its diagnosis, an unaccented department, a blank
ethnic group, a week-year boundary, a lower-case status and null keys.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from caseflow.plans import dates, outcomes, overview
from caseflow.sources.csv import read_line_list_csv

HEADER = (
    "ID de caso,Fecha de notificación,Código DIVIPOLA,Ciudad de ubicación,Departamento o Distrito ,"
    "atención,Edad,Sexo,Tipo,Estado,Fecha de muerte,Fecha diagnostico,Fecha recuperado,"
    "Nombre grupo etnico"
)
LINES = [
    "1,2020-02-27T00:00:00.000,12001,Armenia,Quindío,Recuperado,20,F,Importado,Leve,,"
    "2020-02-28T00:00:00.000,2020-03-13T00:00:00.000,Grupo A",
    "2,2020-03-30T00:00:00.000,12001,Armenia,Quindío,Recuperado,31,f,Importado,Leve,,"
    "2020-03-31T23:50:00.000,2020-04-01T00:10:00.000,",
    "3,2020-04-01T00:00:00.000,76001,Cali,Valle,Recuperado,,M,Importado,Leve,,"
    "2020-04-02T00:00:00.000,,Grupo B",
    '4,2020-05-01T00:00:00.000,76001,Cali,Valle,Fallecido,80,m,Importado,Fallecido,'
    '2020-05-12T00:00:00.000,2020-05-02T00:00:00.000,,""',
    '5,2020-06-01T00:00:00.000,11001,"Bogotá, D.C.",Bogotá,Fallecido,70,M,Importado,Fallecido,'
    "2020-06-02T00:00:00.000,2020-06-05T00:00:00.000,,",
    '6,2020-07-01T00:00:00.000,12002,Calarcá,Quindio,Casa,45,F,Importado,Moderado,,,," "',
    "7,2020-12-10T00:00:00.000,12001,Armenia,Quindío,Recuperado,30,M,Importado,Leve,,"
    "2020-12-14T00:00:00.000,2020-12-28T00:00:00.000,Grupo A",
    "8,2020-07-15T00:00:00.000,76001,Cali,Valle,recuperado,50,,Importado,,,"
    "2020-07-16T00:00:00.000,2020-07-30T00:00:00.000,",
    "9,2020-08-01T00:00:00.000,99999,,,,0,F,Importado,Leve,,2020-08-02T00:00:00.000,,Grupo B",
]


@pytest.fixture(scope="module")
def cases(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    path = folder / "cases.csv"
    path.write_text("\n".join([HEADER, *LINES]) + "\n", encoding="utf-8")
    return read_line_list_csv(spark, str(path)).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_total(cases):
    assert overview.total_cases(cases).first()["n_cases"] == 9


def test_breakdowns(cases):
    assert as_dict(overview.cases_by_health_status(cases), "health_status", "n_cases") == {
        "Leve": 5, "Fallecido": 2, "Moderado": 1, None: 1,
    }
    assert as_dict(overview.cases_by_care_status(cases), "care_status", "n_cases") == {
        "Recuperado": 4, "Fallecido": 2, "Casa": 1, "recuperado": 1, None: 1,
    }


def test_top_departments_order(cases):
    rows = [tuple(r) for r in overview.top_departments(cases).collect()]
    assert rows == [("Quindío", 3), ("Valle", 3), ("Bogotá", 1), ("Quindio", 1), (None, 1)]


def test_avg_age_by_sex(cases):
    assert as_dict(overview.avg_age_by_sex(cases), "sex", "avg_age") == {"F": 24.0, "M": 60.0, None: 50.0}


def test_ethnic_cohort(cases):
    ids = sorted(r["case_id"] for r in overview.ethnic_cases(cases).collect())
    assert ids == [1, 3, 6, 7, 9]
    assert overview.ethnic_case_count(cases).first()["n_cases"] == 5
    rows = [tuple(r) for r in overview.ethnic_top_departments(cases).collect()]
    assert rows == [("Quindío", 2), ("Quindio", 1), ("Valle", 1), (None, 1)]
    assert [tuple(r) for r in overview.ethnic_cases_in_department(cases).collect()] == [("Quindío", 2)]
    assert overview.ethnic_cases_in_department(cases, "Bogotá").count() == 0


def test_case_dates(cases):
    rows = {r["case_id"]: r for r in dates.case_dates(cases).collect()}
    assert len(rows) == 9
    assert rows[2]["diagnosis_date"] == dt.date(2020, 3, 31)
    assert rows[2]["recovery_date"] == dt.date(2020, 4, 1)


def test_month_labels(cases):
    rows = {r["case_id"]: r for r in dates.case_month_labels(cases).collect()}
    first = rows[1]
    assert (first["diagnosis_month_name"], first["recovery_month_abbr"]) == ("February", "Mar")
    assert (first["recovery_year"], first["recovery_month_num"]) == ("2020", "03")
    sixth = rows[6]
    labels = ["diagnosis_month_name", "recovery_month_abbr", "recovery_year", "recovery_month_num"]
    assert [sixth[c] for c in labels] == [None] * 4


def test_date_parts(cases):
    rows = [r for r in dates.diagnosis_date_parts(cases).collect() if r["diagnosis_date"] == dt.date(2020, 3, 31)]
    assert [(r.month_num, r.year_num, r.day_of_month, r.day_of_year) for r in rows] == [(3, 2020, 31, 91)]


def test_recovery_period(cases):
    calendar = as_dict(dates.recovery_period(cases), "case_id", "recovery_period")
    assert calendar == {1: "202003", 2: "202004", 3: None, 4: None, 5: None, 6: None, 7: "202012", 8: "202007", 9: None}
    week = as_dict(dates.recovery_period(cases, week_year=True), "case_id", "recovery_period")
    assert week[7] == "202112"
    assert {k: v for k, v in week.items() if k != 7} == {k: v for k, v in calendar.items() if k != 7}


def test_recovered(cases):
    assert outcomes.recovered_count(cases).first()["n_cases"] == 4
    days = sorted((r["recovery_days"] for r in outcomes.recovery_days(cases).collect()), key=lambda d: (d is None, d))
    assert days == [1, 14, 14, None]


def test_sex_counts(cases):
    assert as_dict(outcomes.cases_by_sex(cases), "sex", "n_cases") == {"F": 4, "M": 4, None: 1}
    assert as_dict(outcomes.recovered_by_sex(cases), "sex", "n_cases") == {"F": 2, "M": 2}


def test_deceased(cases):
    assert outcomes.deceased_count(cases).first()["n_cases"] == 2
    assert sorted(r["days_to_death"] for r in outcomes.days_to_death(cases).collect()) == [-3, 10]


def test_gender_labels(spark):
    from caseflow.schema import PEOPLE_SCHEMA

    # Made-up people rows.
    people = spark.createDataFrame(
        [
            ("Ana", "", "Rojas", "31001", "F", 52000),
            ("Luis", "José", "Mora", "32002", "M", 48000),
            ("Dani", "", "Peña", "", "", 0),
            ("Sara", "Inés", "Vega", "34004", "f", 61000),
            ("Ariel", "", "Duarte", "35005", None, 75000),
            ("Iván", "", "Soto", "36006", " F", 1),
            ("Eva", "", "Luna", "37007", "Male", 2),
        ],
        PEOPLE_SCHEMA,
    )
    labels = [r["new_gender"] for r in overview.gender_labels(people).collect()]
    assert labels == ["Female", "Male", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_overview_sections(cases):
    rows = {(r.section, r.group_value): r for r in overview.covid_overview(cases).collect()}
    assert rows[("total", None)].n_cases == 9
    assert rows[("ethnic_total", None)].n_cases == 5
    assert rows[("sex", "F")].avg_age == 24.0
    assert rows[("ethnic_department", "Quindío")].n_cases == 2
    assert ("ethnic_department", "Bogotá") not in rows
    assert rows[("department", "Bogotá")].n_cases == 1
    assert rows[("health_status", None)].n_cases == 1
    assert rows[("department", None)].avg_age is None


def test_repartitioning_changes_nothing(cases):
    spread = cases.repartition(5, "case_id")
    assert set(overview.covid_overview(spread).collect()) == set(overview.covid_overview(cases).collect())


def test_overview_outputs(spark, cases):
    people = spark.createDataFrame([Row(first_name="A", middle_name="", last_name="B", dob="1", gender="M", salary=1)])
    outputs = overview.overview_outputs(cases, people)
    assert set(outputs) == {"overview", "preview", "columns", "gender_labels", "top_departments"}
    assert outputs["preview"].count() == 9
    assert [r.column_name for r in outputs["columns"].collect()][:2] == ["case_id", "notified_at"]


def test_recovery_survival_on_the_edge_lines(spark, cases):
    from caseflow.plans.breakdowns import recovery_survival_curve

    rows = {(r.age_band, r.day): r for r in recovery_survival_curve(cases).collect()}
    # Band 20-29: case 1 recovers on day 14; band 30-39: case 2 recovers on day 1, case 7 on day 14.
    assert rows[(20, 14)].n_recovered == 1 and rows[(20, 14)].not_recovered == 0.0
    assert rows[(30, 1)].n_at_risk == 2 and rows[(30, 1)].not_recovered == 0.5
    assert rows[(30, 14)].not_recovered == 0.0
    # Case 5 died three days before diagnosis: a negative exit day leaves it out.
    assert all(day >= 0 for _, day in rows)
