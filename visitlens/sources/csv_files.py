"""Monthly counts from the CSV files they are delivered in."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.config import TOTAL_COLUMNS
from visitlens.sources.tables import VISIT_COUNTS

#: Text is taken as written: quotes are doubled inside quotes, line breaks may stand there, blanks stay.
FORMAT = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}
RECORD = "_record"


def read_visit_files(spark: SparkSession, files: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Read count files (or folders of them) with header lines; returns the count rows and the records set aside.

    Columns are found by name, so files may order them differently; the derived totals are dropped. Empty text is null.
    A record goes to the second table, with its file, if it has more or fewer fields than its header, or a year, month or
    load time that can't be read. A quoted line break may stand anywhere, so one file is read by one task.
    """
    layouts: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for file in files:
        layouts[tuple(spark.read.options(**FORMAT).csv(file).columns)].append(file)
    wanted = [f for f in VISIT_COUNTS if f.name not in TOTAL_COLUMNS]
    rows = None
    for columns, same in layouts.items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in (*columns, RECORD)])
        # With pruned columns, Spark would not notice a wrong number of fields.
        reader = spark.read.schema(schema).options(**FORMAT, columnNameOfCorruptRecord=RECORD, columnPruning="false")
        text = reader.csv(same).select(*[f.name for f in wanted], RECORD, F.col("_metadata.file_path").alias("_file"))
        rows = text if rows is None else rows.union(text)
    if rows is None:
        raise ValueError("no files to read")
    filled = {f.name: F.when(F.col(f.name) != "", F.col(f.name)) for f in wanted}
    typed = {f.name: filled[f.name].try_cast(f.dataType) for f in wanted}
    unread = [filled[f.name].isNotNull() & typed[f.name].isNull() for f in wanted if f.dataType != T.StringType()]
    bad = F.col(RECORD).isNotNull()
    for problem in unread:
        bad = bad | problem
    good = rows.where(~bad).select(*[typed[f.name].alias(f.name) for f in wanted])
    record = F.coalesce(RECORD, F.to_json(F.struct(*[f.name for f in wanted])))
    return good, rows.where(bad).select(F.col("_file").alias("file"), record.alias("record"))
