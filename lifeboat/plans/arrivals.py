"""Jobs over newly arrived passenger CSV files.

The arrivals table holds the files' physical lines (``file_name, line_no,
line``), the same rows ``lifeboat.sources.csv_lines.read_lines`` produces from
a folder of files, so these jobs run unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifeboat.session import job_folder
from lifeboat.sources import csv_lines as CSV
from lifeboat.sources.tables import read_table, write_table


def arrival_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "arrival_lines").select(*CSV.LINE_COLUMNS)


def ingest_lines(spark: SparkSession, lines: DataFrame, name: str = "arrivals") -> DataFrame:
    """Parse lines with the raw schema, write quarantined lines and good rows; returns the good rows.

    Lines are classified once and kept (memory, spilling to disk) for both
    writes, so each line is tokenised a single time.
    """
    classified = CSV.classify(lines).persist()
    try:
        good, bad = CSV.split_classified(classified)
        write_table(bad, job_folder(spark, "tables", f"{name}_quarantine"))
        return write_table(good, job_folder(spark, "tables", f"{name}_raw"))
    finally:
        classified.unpersist()


def ingest_arrival_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the good rows of the arrived CSV files; malformed lines go to quarantine."""
    return ingest_lines(spark, arrival_lines(spark, data_dir))


def csv_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines that were headers, blank, good or quarantined, and labelled good lines."""
    return CSV.audit(arrival_lines(spark, data_dir))
