"""Jobs over the landing CSV files: load them (as a batch or as they land) and summarise them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.csv_landing import (
    LANDED,
    csv_file_summary,
    parse_csv_lines,
    read_csv_folder,
    with_relative_name,
)
from tillflow.schemas import CSV_HEADER, CSV_NA_TOKENS
from tillflow.session import join_path, run_folder
from tillflow.sinks.landing import write_landing_files
from tillflow.sources.tables import csv_lines
from tillflow.streaming.consumer import run_bounded


def load_landing_folder(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Read every CSV file under ``landing`` into the typed table at ``table``, then read it back."""
    typed = parse_csv_lines(read_csv_folder(spark, landing))
    typed.write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def stream_landing_folder(spark: SparkSession, landing: str, table: str, checkpoint: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Load CSV files as they land under ``landing``; each file exactly once, also across restarts.

    The file source records which files it has taken in the checkpoint, and the
    Parquet sink commits each batch once, so a restart neither skips nor repeats
    a file. Returns the running query.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", LANDED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(landing).select(
        F.col("_metadata.file_path").alias("_path"), F.col("value").alias("line")
    )
    typed = parse_csv_lines(with_relative_name(lines, landing))
    writer = (
        typed.writeStream.format("parquet").option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def load_landing_stream(spark: SparkSession, landing: str, run: str) -> DataFrame:
    """Run :func:`stream_landing_folder` until every landed file is loaded, and read the table."""
    table = join_path(run, "typed")
    query = stream_landing_folder(spark, landing, table, join_path(run, "checkpoint"))
    run_bounded(query)
    return spark.read.parquet(table)


def csv_landing_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load every CSV file of the landing folder into the typed table, malformed lines flagged."""
    run = run_folder(spark, "csv_landing_load")
    landing = join_path(run, "landing")
    write_landing_files(csv_lines(spark, folder), landing)
    return load_landing_folder(spark, landing, join_path(run, "typed"))


def csv_folder_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load CSV files as they land, each once, into the typed table."""
    run = run_folder(spark, "csv_folder_stream")
    landing = join_path(run, "landing")
    write_landing_files(csv_lines(spark, folder), landing)
    return load_landing_stream(spark, landing, run)


_NA = ", ".join("'" + t.replace("'", "''") + "'" for t in CSV_NA_TOKENS)


def _whole(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '\\s*[+-]?[0-9]+(\\.0*)?\\s*') "
        f"THEN TRY_CAST(regexp_extract({x}, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


def _double(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '(?i)\\s*[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)\\s*') "
        f"THEN CASE WHEN lower(trim({x})) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'inf'::DOUBLE "
        f"WHEN lower(trim({x})) IN ('-inf', '-infinity') THEN '-inf'::DOUBLE "
        f"ELSE TRY_CAST(trim({x}) AS DOUBLE) END END"
    )


CSV_LOAD_SQL = f"""
WITH d AS (SELECT file_name, line FROM txn_csv_lines WHERE line <> '' AND line <> '{CSV_HEADER}'),
     f AS (SELECT file_name,
                  regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1) AS raw FROM d),
     v AS (SELECT file_name, len(raw) AS n,
                  list_transform(raw, lambda x: CASE WHEN starts_with(x, '"')
                    THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                         || regexp_extract(x, '^"((?:[^"]|"")*)"?(.*)$', 2)
                    ELSE x END) AS vals FROM f),
     w AS (SELECT file_name, n,
                  list_transform(vals, lambda x: CASE WHEN x IN ({_NA}) THEN NULL ELSE x END) AS t FROM v),
     p AS (SELECT file_name, n, t,
                  {_whole('t[1]')} AS userid, {_whole('t[2]')} AS transactionid, t[3] AS transactiontime,
                  {_whole('t[4]')} AS itemcode, t[5] AS itemdescription,
                  {_whole('t[6]')} AS numberofitemspurchased, {_double('t[7]')} AS costperitem,
                  t[8] AS country FROM w)
SELECT file_name, userid, transactionid, transactiontime, itemcode, itemdescription,
       numberofitemspurchased, costperitem, country,
       (n <> 8 OR (t[1] IS NOT NULL AND userid IS NULL) OR (t[2] IS NOT NULL AND transactionid IS NULL)
        OR (t[4] IS NOT NULL AND itemcode IS NULL) OR (t[6] IS NOT NULL AND numberofitemspurchased IS NULL)
        OR (t[7] IS NOT NULL AND costperitem IS NULL)) AS malformed
FROM p
"""


def csv_file_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, blank lines, header lines, data lines and repeated lines per landing file."""
    return csv_file_summary(csv_lines(spark, folder))


CSV_FILE_SUMMARY_SQL = f"""
SELECT l.file_name, count(*) AS lines,
       count(*) FILTER (WHERE l.line = '') AS blank_lines,
       count(*) FILTER (WHERE l.line = '{CSV_HEADER}') AS header_lines,
       count(*) FILTER (WHERE l.line <> '' AND l.line <> '{CSV_HEADER}') AS data_lines,
       count(*) FILTER (WHERE l.line <> '' AND l.line <> '{CSV_HEADER}' AND l.line = p.line)
         AS repeated_lines
FROM txn_csv_lines l LEFT JOIN txn_csv_lines p
  ON p.file_name = l.file_name AND p.line_no = l.line_no - 1
GROUP BY l.file_name
"""
