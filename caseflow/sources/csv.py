"""The line list in its published CSV form.

The export's headers are Spanish names with accents and spaces, one of them
with a trailing space ("Departamento o Distrito ").  Columns are bound by
header name, matched after trimming and case-folding, never by position: the
real export has been seen with other column orders and extra columns.

The reader never infers types for the case table.  It reads every field as
text and parses ages and milestones with the same lenient rules as the
Parquet loader, so one bad value cannot change a column's type.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.parsing import age_years, milestone_timestamp
from caseflow.schema import CASE_COLUMNS, MILESTONE_COLUMNS, SOURCE_HEADERS

# Options shared by the writer and the reader: RFC 4180 quoting (a quote
# inside a field is doubled) and no trimming of values.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _header_key(name: str) -> str:
    return name.strip().casefold()


def write_line_list_csv(
    df: DataFrame, path: str, header_map: dict[str, str] = SOURCE_HEADERS
) -> None:
    """Write a line list as CSV under its source headers into the new folder ``path``.

    Leading and trailing spaces of headers and values are kept (Spark's writer
    trims them unless told otherwise).  Columns without a source header keep
    their own name.
    """
    renamed = df.select(*[F.col(c).alias(header_map.get(c, c)) for c in df.columns])
    renamed.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Header names of a CSV file or folder, exactly as written.

    Only the first line of the data reaches the driver.
    """
    first = spark.read.text(path).where(F.length("value") > 0).first()
    if first is None:
        raise ValueError(f"no header line in {path}")
    line = first["value"].lstrip("\ufeff")
    return next(csv.reader(io.StringIO(line), delimiter=",", quotechar='"', doublequote=True))


def _bind_headers(header: list[str], header_map: dict[str, str]) -> dict[str, int]:
    by_key: dict[str, list[int]] = {}
    for position, name in enumerate(header):
        by_key.setdefault(_header_key(name), []).append(position)
    bound = {}
    for column, source in header_map.items():
        positions = by_key.get(_header_key(source), [])
        if not positions:
            raise ValueError(f"missing header {source!r} for column {column!r}")
        if len(positions) > 1:
            found = [header[p] for p in positions]
            raise ValueError(f"ambiguous header {source!r} for column {column!r}: {found}")
        bound[column] = positions[0]
    return bound


def _typed(column: str, text: F.Column) -> F.Column:
    if column in ("case_id", "city_code"):
        return F.trim(text).try_cast("bigint")
    if column == "age":
        return age_years(text)
    if column in MILESTONE_COLUMNS:
        return milestone_timestamp(text)
    return text


def _raw(column: str, text: F.Column) -> F.Column:
    if column in ("case_id", "city_code"):
        return F.trim(text).try_cast("bigint")
    return text


def _read_bound(spark, path, header_map, multi_line, convert) -> DataFrame:
    header = read_csv_header(spark, path)
    bound = _bind_headers(header, header_map)
    named = T.StructType([T.StructField(name, T.StringType()) for name in header])
    text = (
        spark.read.schema(named)
        .options(**_CSV_OPTIONS)
        .option("enforceSchema", "false")  # every file's header is checked against these names
        .option("multiLine", str(multi_line).lower())
        .option("mode", "PERMISSIVE")
        .csv(path)
        .toDF(*[f"_c{i}" for i in range(len(header))])
    )
    ordered = [c for c in CASE_COLUMNS if c in bound] + [c for c in bound if c not in CASE_COLUMNS]
    known = [convert(c, F.col(f"_c{bound[c]}")).alias(c) for c in ordered]
    used = set(bound.values())
    extra = [F.col(f"_c{i}").alias(header[i]) for i in range(len(header)) if i not in used]
    return text.select(*known, *extra)


def read_line_list_csv(
    spark: SparkSession,
    path: str,
    header_map: dict[str, str] = SOURCE_HEADERS,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read the published CSV as the raw line list: canonical names, values as text.

    Ids become bigint; every other value stays text, so all reports run on
    the result exactly as on the Parquet line list.  Headers are bound as in
    ``load_line_list_csv``.
    """
    return _read_bound(spark, path, header_map, multi_line, _raw)


def load_line_list_csv(
    spark: SparkSession,
    path: str,
    header_map: dict[str, str] = SOURCE_HEADERS,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Load the published CSV into the typed case table.

    Headers are matched to ``header_map`` after trimming and case-folding; a
    missing or ambiguous mapped header raises an error naming it, and so does a
    file of a folder whose header differs from the others'.  Columns not
    in the map pass through as text under their header.  Empty fields read as
    null.  ``multi_line`` allows quoted line breaks but makes each file a
    single task, so leave it off for large exports.
    """
    return _read_bound(spark, path, header_map, multi_line, _typed)


_SCHEMA_REPORT = T.StructType(
    [
        T.StructField("ordinal", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
    ]
)


def inferred_schema(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Column names and types that Spark's CSV type inference finds in the data.

    The inference is a distributed scan of the file (``sampling_ratio`` of its
    lines); only the resulting schema reaches the driver.  One row per column:
    ``(ordinal, column_name, data_type, nullable)``, names exactly as in the
    header.
    """
    schema = (
        spark.read.options(**_CSV_OPTIONS)
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .csv(path)
        .schema
    )
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(rows, _SCHEMA_REPORT)
