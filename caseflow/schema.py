"""Column names and types of the case tables.

The raw line list keeps every value as the public export wrote it: dates and
ages are text.  The typed case table parses them; everything else passes
through unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the raw line list, in table order.
CASE_COLUMNS = [
    "case_id",
    "notified_at",
    "city_code",
    "city",
    "department",
    "care_status",
    "age",
    "sex",
    "case_type",
    "health_status",
    "died_at",
    "diagnosed_at",
    "recovered_at",
    "ethnic_group",
]

# Text columns holding a point in time.
MILESTONE_COLUMNS = ["notified_at", "died_at", "diagnosed_at", "recovered_at"]

RAW_CASE_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType() if name in ("case_id", "city_code") else T.StringType())
        for name in CASE_COLUMNS
    ]
)


def _typed_field(name: str) -> T.StructField:
    if name in ("case_id", "city_code"):
        return T.StructField(name, T.LongType())
    if name == "age":
        return T.StructField(name, T.IntegerType())
    if name in MILESTONE_COLUMNS:
        return T.StructField(name, T.TimestampNTZType())
    return T.StructField(name, T.StringType())


TYPED_CASE_SCHEMA = T.StructType([_typed_field(name) for name in CASE_COLUMNS])

UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("case_id", T.LongType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("care_status", T.StringType()),
        T.StructField("health_status", T.StringType()),
        T.StructField("recovered_at", T.StringType()),
        T.StructField("died_at", T.StringType()),
    ]
)

MUNICIPALITY_SCHEMA = T.StructType(
    [
        T.StructField("city_code", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("department_code", T.LongType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("population", T.LongType()),
    ]
)

PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("first_name", T.StringType()),
        T.StructField("middle_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("dob", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("salary", T.IntegerType()),
    ]
)

# Headers of the published CSV export, by canonical column name.  The
# department header really ends with a space.  The export names no header for
# the municipality code; "Código DIVIPOLA" is the name of the national
# municipality coding used for it.
SOURCE_HEADERS = {
    "case_id": "ID de caso",
    "notified_at": "Fecha de notificación",
    "city_code": "Código DIVIPOLA",
    "city": "Ciudad de ubicación",
    "department": "Departamento o Distrito ",
    "care_status": "atención",
    "age": "Edad",
    "sex": "Sexo",
    "case_type": "Tipo",
    "health_status": "Estado",
    "died_at": "Fecha de muerte",
    "diagnosed_at": "Fecha diagnostico",
    "recovered_at": "Fecha recuperado",
    "ethnic_group": "Nombre grupo etnico",
}

# Care status values the jobs select on.  Comparison is exact.
RECOVERED = "Recuperado"
DECEASED = "Fallecido"
HOSPITAL = "Hospital"
INTENSIVE_CARE = "Hospital UCI"

# Placeholder the export writes for a missing date.
DATE_PLACEHOLDER = "-   -"
