"""The order in which rows are stored: files by name, then rows as they stand in their file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 200_000


def with_stored_place(table: DataFrame) -> DataFrame:
    """``table``, read from Parquet files, with ``__file`` and ``__row``, its row's place in the file."""
    return table.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))


def greatest_before(table: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``, the greatest ``column`` of all rows stored before each row; NULL for the first.

    ``table`` comes from ``with_stored_place``. Files are cut into chunks of
    rows. The greatest value of each chunk, and of each file, is carried over to
    those that follow, so only rows of one chunk are ever put in order together.
    """
    chunk = F.floor(F.col("__row") / CHUNK_ROWS).alias("__chunk")
    chunks = table.groupBy("__file", chunk).agg(F.max(column).alias("__most"))
    files = chunks.groupBy("__file").agg(F.max("__most").alias("__most"))
    earlier = lambda window: F.max("__most").over(window.rowsBetween(Window.unboundedPreceding, -1))
    files = files.select(F.col("__file").alias("__of"), earlier(Window.orderBy("__file")).alias("__in_files"))  # one row for each file
    chunks = chunks.select("__file", "__chunk", earlier(Window.partitionBy("__file").orderBy("__chunk")).alias("__in_chunks"))
    carried = (chunks.join(files, F.col("__file") == F.col("__of"))
               .select(F.col("__file").alias("__f"), F.col("__chunk").alias("__c"), F.greatest("__in_files", "__in_chunks").alias("__carried")))
    within = Window.partitionBy("__file", "__chunk").orderBy("__row").rowsBetween(Window.unboundedPreceding, -1)
    return (table.withColumn("__chunk", chunk).withColumn("__within", F.max(column).over(within))
            .join(carried, (F.col("__file") == F.col("__f")) & (F.col("__chunk") == F.col("__c")))
            .withColumn(out, F.greatest("__within", "__carried")).drop("__chunk", "__within", "__f", "__c", "__carried"))
