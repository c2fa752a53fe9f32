"""Raw input tables: explicit schemas and a loader over one folder of Parquet files.

Every raw table is read with a declared schema (no inference), so a delivery with a
changed column type fails at the scan instead of deep inside a job. Measures of the
count files stay text here; parsing happens in the operators.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from visitlens.config import MEASURES, TOTAL_COLUMNS
from visitlens.session import prepare

_S = T.StringType()


def delivery(spark: SparkSession, folder: str) -> tuple:
    """Names, sizes and times of what lies in a folder; changes when a file is replaced."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))

VISIT_COUNTS = T.StructType(
    [T.StructField(c, _S) for c in ("park_name", "unit_code", "park_type", "region", "state")]
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
    + [T.StructField("count_point", _S)]
    + [T.StructField(c, _S) for c in MEASURES]
    + [T.StructField(c, _S) for c in TOTAL_COLUMNS]
    + [T.StructField("source_file", _S), T.StructField("loaded_at", T.TimestampType())]
)

UNIT_REGISTRY = T.StructType(
    [
        T.StructField("unit_id", T.LongType()),
        T.StructField("unit_code", _S),
        T.StructField("unit_name", _S),
        T.StructField("unit_type", _S),
        T.StructField("region", _S),
        T.StructField("state", _S),
        T.StructField("established_year", T.IntegerType()),
        T.StructField("closed_year", T.IntegerType()),
        T.StructField("former_name", _S),
        T.StructField("renamed_year", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

FEE_SCHEDULE = T.StructType(
    [
        T.StructField("fee_id", T.LongType()),
        T.StructField("unit_name_long", _S),
        T.StructField("location", _S),
        T.StructField("typical_fee", _S),
        T.StructField("fee_type", _S),
        T.StructField("listed_at", T.TimestampType()),
    ]
)

FEE_PERIODS = T.StructType(
    [
        T.StructField("period_id", T.LongType()),
        T.StructField("unit_name_long", _S),
        T.StructField("typical_fee", _S),
        T.StructField("fee_type", _S),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)

REPORT_PAGES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("report_year", T.IntegerType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("page_text", _S),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

REPORT_CELLS = T.StructType(
    [
        T.StructField("cell_row_id", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("cells", T.ArrayType(_S)),
    ]
)

IMPACT_YEARLY = T.StructType(
    [T.StructField("park_name", _S), T.StructField("year", T.IntegerType())]
    + [
        T.StructField(c, T.DoubleType())
        for c in (
            "recreation_visits",
            "visitor_spending",
            "jobs_supported",
            "labor_income",
            "value_added",
            "economic_output",
        )
    ]
)

MANUAL_FIXES = T.StructType(
    [
        T.StructField("fix_id", T.LongType()),
        T.StructField("field", _S),
        T.StructField("from_value", _S),
        T.StructField("to_value", _S),
    ]
)

POLICY_LISTS = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("list_name", _S),
        T.StructField("value", _S),
    ]
)

PRICE_INDEX = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("index_value", T.DoubleType())])

SCHEMAS: dict[str, T.StructType] = {
    "visit_counts": VISIT_COUNTS,
    "unit_registry": UNIT_REGISTRY,
    "fee_schedule": FEE_SCHEDULE,
    "fee_periods": FEE_PERIODS,
    "report_pages": REPORT_PAGES,
    "report_cells": REPORT_CELLS,
    "impact_yearly": IMPACT_YEARLY,
    "manual_fixes": MANUAL_FIXES,
    "policy_lists": POLICY_LISTS,
    "price_index": PRICE_INDEX,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class RawTables:
    """The raw inputs of one delivery folder, each read once per instance.

    Reusing the same DataFrame objects inside one query lets Spark reuse scans and
    exchanges of shared sub-plans.
    """

    def __init__(self, spark: SparkSession, folder: str):
        prepare(spark)
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def visit_counts(self) -> DataFrame:
        return self._read("visit_counts")

    @cached_property
    def unit_registry(self) -> DataFrame:
        return self._read("unit_registry")

    @cached_property
    def fee_schedule(self) -> DataFrame:
        return self._read("fee_schedule")

    @cached_property
    def fee_periods(self) -> DataFrame:
        return self._read("fee_periods")

    @cached_property
    def report_pages(self) -> DataFrame:
        return self._read("report_pages")

    @cached_property
    def report_cells(self) -> DataFrame:
        return self._read("report_cells")

    @cached_property
    def impact_yearly(self) -> DataFrame:
        return self._read("impact_yearly")

    @cached_property
    def manual_fixes(self) -> DataFrame:
        return self._read("manual_fixes")

    @cached_property
    def policy_lists(self) -> DataFrame:
        return self._read("policy_lists")

    @cached_property
    def price_index(self) -> DataFrame:
        return self._read("price_index")
