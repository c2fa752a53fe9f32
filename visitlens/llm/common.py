"""Helpers that the text operators share."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.session import run_dir, shared_dir

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
SPACES = r"[\x20\x09-\x0D]+"
#: A word is a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def durable(frame: DataFrame) -> DataFrame:
    """The same rows, read from the shared checkpoint folder: computed once, safe from lost executors."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Like ``durable``, for large rows: as a compressed Parquet table in a new folder of the shared folder."""
    path = run_dir(frame.sparkSession, "corpus")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


#: Files whose numbers are sent to every task; a name has some hundred bytes.
MOST_FILES = 1_000_000


def numbered(frame: DataFrame, to: str = "row") -> DataFrame:
    """The same rows with a number of their own, which stays the same whenever they are computed again.

    Rows read from Parquet files are numbered by file and place in it. Others are stored first, and so are those of more than ``MOST_FILES`` files.
    """
    try:
        placed = frame.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("place_"))
    except AnalysisException:
        placed = None
    if placed is not None:
        names = durable(placed.select("place_.file_path").distinct())
        if names.count() <= MOST_FILES:
            files = names.select("file_path", (F.row_number().over(Window.orderBy("file_path")) - 1).cast("long").alias("file_"))
            found = placed.join(F.broadcast(durable(files)), F.col("place_.file_path") == F.col("file_path"))
            return found.select(*frame.columns, (F.shiftleft("file_", 40) + F.col("place_.row_index")).alias(to))
    return stored(frame.withColumn(to, F.monotonically_increasing_id()))


def word_count(text: Column) -> Column:
    """Number of words as long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
