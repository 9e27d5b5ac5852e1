"""Headed CSV folders of occurrence records, read as text and bound to columns by header name.

Writing keeps values byte for byte: surrounding white space is not trimmed, fields holding
commas, quotes or line breaks are quoted and quotes doubled, NULL is written as an empty field.
Reading binds columns by their normalised header (trimmed, lower case, inner spaces as
underscores), drops extra columns and refuses two headers with the same normalised name.
"""

from __future__ import annotations

import csv
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from geoledger.functions.text import null_if_missing

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": '""',
}
READ_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "nullValue": ""}
# Rows per written part file; many bounded parts keep multi-line reads parallel.
MAX_RECORDS_PER_FILE = 1_000_000


def normalize_header(name: str) -> str:
    """Trimmed of any white space, lower case, each inner space as an underscore."""
    return re.sub(" ", "_", name.strip("\ufeff").strip().lower())


def write_csv(df: DataFrame, path: str, max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Replace the CSV folder at `path` with `df` (all columns written as text, with a header)."""
    (df.select(*[F.col(c).cast("string") for c in df.columns]).write.mode("overwrite")
     .options(**WRITE_OPTIONS).option("maxRecordsPerFile", max_records_per_file).csv(path))


def header_cells(line: str) -> list[str]:
    """Column names of a header line as written."""
    return next(csv.reader([line]), [])


def read_headers(spark: SparkSession, path: str, columns: tuple[str, ...]) -> dict[str, list[str]]:
    """The different header lines of a CSV folder, each with the files that begin with it.

    A header is a file's first line naming all of `columns`. Files are only searched for these names, not
    parsed. While all files share one header, no file is listed.
    """
    line = F.translate(F.lower("value"), " ", "_")
    named = reduce(lambda a, b: a & b, [F.contains(line, F.lit(c)) for c in columns])
    text = spark.read.text(path)
    found = (text.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                         F.monotonically_increasing_id().alias("at"))
             .where((F.col("start") == 0) & named).groupBy("file").agg(F.min_by("value", "at").alias("header")))
    headers = found.groupBy("header").agg(F.count("*").alias("files")).collect()
    if sum(r.files for r in headers) < len(text.inputFiles()) or not headers:
        raise ValueError(f"CSV header lacks some of the columns {list(columns)}")
    if len(headers) == 1:
        return {headers[0].header: []}
    return {r.header: r.files for r in found.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()}


def _bound(spark: SparkSession, source: str | list[str], header: str, columns: tuple[str, ...], multi_line: bool,
           checked: bool) -> DataFrame:
    """`columns` of files that begin with `header`; with `checked`, the scan refuses files with another one."""
    cells = header_cells(header)
    names = [normalize_header(c) for c in cells]
    dupes = sorted({n for n in names if n and names.count(n) > 1})
    if dupes:
        raise ValueError(f"CSV header has repeated column names after normalisation: {dupes}")
    missing = sorted(set(columns) - set(names))
    if missing:
        raise ValueError(f"CSV header lacks the columns {missing}")
    schema = StructType([StructField(c if checked else f"_c{i}", StringType()) for i, c in enumerate(cells)])
    df = (spark.read.options(**READ_OPTIONS).option("header", "true").option("enforceSchema", not checked)
          .option("multiLine", multi_line).schema(schema).csv(source))
    quoted = [f"`{f.name.replace('`', '``')}`" for f in schema]
    return df.select(*[null_if_missing(F.col(quoted[names.index(c)])).alias(c) for c in columns])


def read_csv_text(spark: SparkSession, path: str, columns: tuple[str, ...], multi_line: bool = True,
                  same_header: bool = False) -> DataFrame:
    """Read a headed CSV folder as text, each file bound by its own normalised header to `columns`.

    Missing-value tokens become NULL. A first look at the files finds their headers. For a folder whose files
    are known to share one, `same_header` takes the first file's and reads the data only once; the scan then
    fails on a file that differs.

    `multi_line` must stay on when quoted fields may hold line breaks; each part file is then one read task,
    so large inputs should arrive as many parts (the writer here caps records per file). With it off, single
    large files are split.
    """
    if same_header:
        first = spark.read.text(spark.read.text(path).inputFiles()[0]).first()
        return _bound(spark, path, first.value if first else "", columns, multi_line, checked=True)
    headers = read_headers(spark, path, columns)
    return reduce(DataFrame.unionByName, [
        _bound(spark, files or path, header, columns, multi_line, checked=False) for header, files in headers.items()])


# --- DuckDB statements of the results -------------------------------------------------------------------

def _duckdb_sql():
    from geoledger.operators.validation import REJECTED_ROWS_SQL, RECORD_COLUMNS, _sql_missing_to_null
    raw = ", ".join(f"{_sql_missing_to_null(c)} AS {c}" for c in RECORD_COLUMNS)
    read_back = f"SELECT {raw} FROM occurrence_raw"
    rejected = (f"SELECT CAST(id AS VARCHAR) AS id, reason, occurrence_date, category, latitude, longitude "
                f"FROM ({REJECTED_ROWS_SQL})")
    return read_back, rejected


READ_RAW_CSV_SQL, WRITE_REJECTED_CSV_SQL = _duckdb_sql()
