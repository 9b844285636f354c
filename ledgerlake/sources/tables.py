"""Readers for the billing tables, with their declared schemas.

Tables are Parquet files named ``<table>.parquet`` under one data folder.
Reading with the declared schema keeps column types stable across files and
lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

# File footers that one task reads.
FOOTERS_PER_TASK = 200

_PARAM = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("status", T.IntegerType()),
])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


L, I, S, B, TS = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)

# Declared schemas of the billing tables (ids are 64-bit, times are zone-less).
SCHEMAS: dict[str, T.StructType] = {
    "tenants": _schema(("tenant_id", L), ("config_id", L), ("tenant_name", S), ("status", I),
                       ("params", T.ArrayType(_PARAM))),
    "coverage_periods": _schema(("period_id", L), ("config_id", L), ("business_type", I),
                                ("enrollment_start", TS), ("period_start", TS), ("period_end", TS)),
    "tenant_profiles": _schema(("profile_id", L), ("tenant_id", L), ("profile_name", S), ("status", I),
                               ("is_admin", B)),
    "selections": _schema(("selection_id", L), ("tenant_id", L), ("period_id", L), ("member_id", L),
                          ("profile_id", L), ("plan_code", S), ("option_name", S), ("covered", I),
                          ("amount", MONEY), ("selected_at", TS), ("status", I)),
    "report_columns": _schema(("tenant_id", L), ("report_id", L), ("group_name", S), ("ordinal", I),
                              ("field", S), ("header", S), ("visible", B), ("created_by", L)),
    "change_requests": _schema(("seq", L), ("kind", S), ("tenant_id", L), ("report_id", L),
                               ("group_name", S), ("field", S), ("new_field", S), ("header", S),
                               ("ordinal", I), ("role_id", L), ("menu_search", S)),
    "load_headers": _schema(("load_id", L), ("tenant_id", L), ("period_id", L), ("request_type", I),
                            ("window_from", TS), ("window_to", TS), ("profile_key", S), ("profile_hash", S),
                            ("is_universe", B), ("state", S), ("started_at", TS), ("ended_at", TS),
                            ("summary_rows", L), ("detail_rows", L), ("message", S)),
    "load_events": _schema(("log_id", L), ("logged_at", TS), ("load_id", L), ("tenant_id", L),
                           ("period_id", L), ("state", S), ("stage", S), ("detail", S), ("session_id", I)),
    "debug_events": _schema(("debug_id", L), ("logged_at", TS), ("stage", S), ("detail", S)),
    "menu_nodes": _schema(("menu_id", L), ("parent_id", L), ("menu_name", S), ("path", S), ("status", I)),
    "tenant_roles": _schema(("role_id", L), ("tenant_id", L), ("short_name", S), ("long_name", S),
                            ("is_admin", B), ("status", I)),
    "menu_grants": _schema(("grant_id", L), ("role_id", L), ("menu_id", L), ("status", I), ("banner", S),
                           ("image", S), ("created_by", L), ("created_at", TS), ("updated_by", L),
                           ("updated_at", TS)),
    "administrators": _schema(("administrator_id", L), ("first_names", S), ("surname", S), ("second_surname", S),
                              ("email", S), ("status", I)),
    "admin_assignments": _schema(("assignment_id", L), ("administrator_id", L), ("tenant_id", L), ("role_id", L),
                                 ("status", I)),
    "report_registry": _schema(("report_id", L), ("renderer", S)),
}

# What billing loads write for each member (summary) and each of their selections (detail).
RESULT_SCHEMAS: dict[str, T.StructType] = {
    "summary": _schema(("tenant_id", L), ("period_id", L), ("member_id", L), ("lines", L), ("total_amount", MONEY), ("load_id", L)),
    "detail": _schema(("tenant_id", L), ("period_id", L), ("member_id", L), ("selection_id", L), ("weight", I),
                      ("allocated", MONEY), ("load_id", L)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; known tables get their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def describe(schema: T.StructType) -> str:
    """Column names and types, nullability aside."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def footer_schema(path: str) -> str | None:
    """The schema in a file's footer; None where only Spark can open the file."""
    try:
        system, place = fs.FileSystem.from_uri(quote(path, safe="/:@"))
        with system.open_input_file(place) as file:
            return describe(from_arrow_schema(pq.read_schema(file), prefer_timestamp_ntz=True))
    except (OSError, ImportError, pa.ArrowException, PySparkTypeError):
        return None


def check_file_schemas(spark: SparkSession, files: list[str], name: str, threads: int = 16) -> None:
    """Fail unless every file's own schema equals the declared schema of ``name``.

    Column names and types must match exactly (nullability aside). Each file is checked on its own, so a file with a
    missing, extra or retyped column is found. The footers of many files are read by the executors. Spark itself looks
    up those that did not match there, or could not be opened, and its answer counts.
    """
    want = describe(SCHEMAS[name])
    if len(files) > threads:
        def unlike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([footer_schema(p) != want for p in batch.column(0).to_pylist()], pa.bool_()))

        paths = spark.createDataFrame([(f,) for f in files], "path string").repartition(-(-len(files) // FOOTERS_PER_TASK))
        files = [row.path for row in paths.mapInArrow(unlike, "path string").collect()]

    with ThreadPoolExecutor(max_workers=threads) as pool:
        for path, got in zip(files, pool.map(lambda f: describe(spark.read.parquet(f).schema), files)):
            if got != want:
                raise ValueError(f"{path}: schema ({got}) does not match the declared {name} schema ({want})")


def read_strict(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``path`` with the declared schema, failing if any of its files has another schema.

    A file written with another layout stops the job instead of reading as
    NULLs or being silently cast.
    """
    reader = spark.read.schema(SCHEMAS[name])
    check_file_schemas(spark, [unquote(f) for f in reader.parquet(path).inputFiles()], name)
    return reader.parquet(path)


class Tables:
    """Lazy accessor: ``Tables(spark, data_dir).selections`` reads on demand."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
