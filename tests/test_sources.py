"""Loading the line list from Parquet and from its published CSV form."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caseflow.plans import outcomes, overview
from caseflow.schema import CASE_COLUMNS, SOURCE_HEADERS, TYPED_CASE_SCHEMA
from caseflow.sources import (
    inferred_schema,
    load_line_list_csv,
    parse_failure_counts,
    read_case_reports,
    read_csv_header,
    read_line_list_csv,
    table_path,
    type_line_list,
    write_line_list_csv,
    write_typed_cases,
    with_line_order,
)
from caseflow.sources.tables import LINE_ORDER
from caseflow.storage import fresh_work_dir, read_latest_run


def _write(path, lines):
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


HEADERS = [SOURCE_HEADERS[c] for c in CASE_COLUMNS]


def _csv_line(values):
    return ",".join(f'"{v}"' if "," in v else v for v in values)


# A made-up line of the export, in canonical column order.
LINE = ["7", "2020-12-10T00:00:00.000", "12001", "Armenia", "Quindío", "Recuperado", "34.7", "M",
        "Importado", "Leve", "", "2020-12-14T00:00:00.000", "-   -", "Grupo A"]


def test_typed_table_keeps_every_line(spark, sf0001):
    raw = read_case_reports(spark, table_path(sf0001, "case_reports"))
    typed = type_line_list(raw)
    assert typed.schema == TYPED_CASE_SCHEMA
    assert typed.count() == raw.count()
    texts = [c for c in CASE_COLUMNS if c not in ("age", "notified_at", "died_at", "diagnosed_at", "recovered_at")]
    assert typed.select(*texts).exceptAll(raw.select(*texts)).count() == 0


def test_parse_failure_counts(spark, sf0001, tmp_path):
    raw = read_case_reports(spark, table_path(sf0001, "case_reports"))
    counts = {r.column_name: r.n_failed for r in parse_failure_counts(raw).collect()}
    assert set(counts) == {"age", "notified_at", "died_at", "diagnosed_at", "recovered_at"}
    bad_ages = raw.where(F.col("age").isNotNull() & F.col("age").rlike("[a-z]")).count()
    assert counts["age"] >= bad_ages
    out = str(tmp_path / "typed")
    first = write_typed_cases(type_line_list(raw), out)
    second = write_typed_cases(type_line_list(raw), out)
    assert first < second
    assert read_latest_run(spark, out).count() == raw.count()
    assert read_latest_run(spark, out).schema == TYPED_CASE_SCHEMA


def test_csv_round_trip(spark, sf0001, tmp_path):
    raw = read_case_reports(spark, table_path(sf0001, "case_reports"))
    path = str(tmp_path / "export")
    write_line_list_csv(raw, path)
    header = read_csv_header(spark, path)
    assert header == HEADERS
    assert "Departamento o Distrito " in header
    loaded = load_line_list_csv(spark, path)
    assert loaded.schema == TYPED_CASE_SCHEMA
    expected = type_line_list(raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if dict(raw.dtypes)[c] == "string" else F.col(c) for c in CASE_COLUMNS]))
    assert loaded.exceptAll(expected).count() == 0
    assert expected.exceptAll(loaded).count() == 0
    text = read_line_list_csv(spark, path)
    padded = raw.where(F.col("age").startswith(" ")).count()
    assert text.where(F.col("age").startswith(" ")).count() == padded


def test_reordered_and_extra_columns(spark, tmp_path):
    order = list(reversed(range(len(HEADERS))))
    base = _write(tmp_path / "base.csv", [",".join(HEADERS), _csv_line(LINE)])
    shuffled = _write(
        tmp_path / "shuffled.csv",
        [",".join(["Extra"] + [HEADERS[i] for i in order]), _csv_line(["x"] + [LINE[i] for i in order])],
    )
    a = load_line_list_csv(spark, base)
    b = load_line_list_csv(spark, shuffled)
    assert b.columns == CASE_COLUMNS + ["Extra"]
    assert b.drop("Extra").collect() == a.collect()
    assert b.first()["Extra"] == "x"
    row = a.first()
    assert row.age == 34 and row.recovered_at is None and row.died_at is None


def test_folder_with_other_column_orders_is_refused(spark, tmp_path):
    folder = tmp_path / "export"
    folder.mkdir()
    _write(folder / "a.csv", ["\ufeff" + ",".join(HEADERS), _csv_line(LINE)])
    _write(folder / "b.csv", [",".join(HEADERS), _csv_line(LINE)])
    assert load_line_list_csv(spark, str(folder)).where("age = 34").count() == 2
    _write(folder / "c.csv", [",".join(HEADERS[::-1]), _csv_line(LINE[::-1])])
    with pytest.raises(Exception, match="CSV header does not conform"):
        load_line_list_csv(spark, str(folder)).collect()


def test_headers_match_after_trim_and_case_fold(spark, tmp_path):
    loose = [h.strip().upper() for h in HEADERS]
    path = _write(tmp_path / "loose.csv", [",".join(loose), _csv_line(LINE)])
    assert load_line_list_csv(spark, path).first().department == "Quindío"


def test_missing_header_is_named(spark, tmp_path):
    headers = [h for h in HEADERS if h != "Edad"]
    values = [v for h, v in zip(HEADERS, LINE) if h != "Edad"]
    path = _write(tmp_path / "missing.csv", [",".join(headers), _csv_line(values)])
    with pytest.raises(ValueError, match="Edad"):
        load_line_list_csv(spark, path)


def test_ambiguous_header_is_named(spark, tmp_path):
    path = _write(tmp_path / "twice.csv", [",".join(HEADERS + ["EDAD "]), _csv_line(LINE + ["1"])])
    with pytest.raises(ValueError, match="ambiguous.*Edad"):
        load_line_list_csv(spark, path)


@pytest.mark.parametrize("age,expected", [("x", None), ("34.7", 34), ("99999999999", None), (" 45 ", 45)])
def test_dirty_ages(spark, tmp_path, age, expected):
    values = list(LINE)
    values[CASE_COLUMNS.index("age")] = age
    path = _write(tmp_path / "age.csv", [",".join(HEADERS), _csv_line(values)])
    assert load_line_list_csv(spark, path).first().age == expected


def test_header_only_gives_zero_counts(spark, tmp_path):
    path = _write(tmp_path / "empty.csv", [",".join(HEADERS)])
    cases = read_line_list_csv(spark, path)
    assert overview.total_cases(cases).first().n_cases == 0
    assert overview.ethnic_case_count(cases).first().n_cases == 0
    assert outcomes.recovered_count(cases).first().n_cases == 0
    assert outcomes.deceased_count(cases).first().n_cases == 0
    assert outcomes.recovery_days(cases).count() == 0
    assert overview.top_departments(cases).count() == 0


def test_inferred_schema_report(spark, sf0001, tmp_path):
    raw = read_case_reports(spark, table_path(sf0001, "case_reports"))
    path = str(tmp_path / "export")
    write_line_list_csv(raw, path)
    report = inferred_schema(spark, path).collect()
    assert [r.column_name for r in report] == HEADERS
    assert [r.ordinal for r in report] == list(range(1, len(HEADERS) + 1))
    types = {r.column_name: r.data_type for r in report}
    assert types["ID de caso"] in ("int", "bigint")


def test_csv_writer_never_replaces_a_folder(spark, tmp_path):
    df = spark.createDataFrame([(1, "a ")], "case_id bigint, city string")
    path = str(tmp_path / "once")
    write_line_list_csv(df, path)
    with pytest.raises(Exception, match="already exists"):
        write_line_list_csv(df, path)
    back = spark.read.option("header", "true").csv(path)
    assert [tuple(r) for r in back.collect()] == [("1", "a ")]


def test_line_order_follows_files_then_rows(spark, tmp_path):
    """Made-up lines over three files: a case corrected in a later file takes its later line."""
    from caseflow.operators import last_line_per_case

    folder = tmp_path / "cases"
    schema = "case_id bigint, care_status string"
    batches = [[(1, "Casa"), (2, "Casa")], [(3, "Hospital"), (1, "Hospital")], [(2, "Recuperado"), (1, "Fallecido")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / f"part={i}"))
    df = spark.read.parquet(*[str(folder / f"part={i}") for i in range(3)])
    ordered = with_line_order(df.select("case_id", "care_status"))
    orders = [r[0] for r in ordered.orderBy(LINE_ORDER).select("care_status").collect()]
    assert orders == ["Casa", "Casa", "Hospital", "Hospital", "Recuperado", "Fallecido"]
    last = {r.case_id: r.care_status for r in last_line_per_case(ordered, ["care_status"]).collect()}
    assert last == {1: "Fallecido", 2: "Recuperado", 3: "Hospital"}
    plan = ordered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_inline_table_keeps_declared_types(spark):
    from caseflow.plans.overview import gender_labels
    from caseflow.schema import PEOPLE_SCHEMA
    from caseflow.sources import inline_table

    # Made-up people rows in the shape of the label-recoding job's table.
    rows = [("Ana", "", "Rojas", "31001", "F", 52000), ("Luis", "José", "Mora", "", "", 0)]
    people = inline_table(spark, rows, PEOPLE_SCHEMA)
    assert dict(people.dtypes)["salary"] == "int"
    assert [r.new_gender for r in gender_labels(people).collect()] == ["Female", "Unknown"]


def test_work_folder_can_be_chosen(spark, tmp_path):
    default = fresh_work_dir(spark, "job")
    spark.conf.set("spark.caseflow.workDir", str(tmp_path))
    try:
        assert fresh_work_dir(spark, "job").startswith(str(tmp_path / "job"))
    finally:
        spark.conf.unset("spark.caseflow.workDir")
    assert not default.startswith(str(tmp_path))
