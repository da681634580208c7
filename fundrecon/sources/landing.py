"""Landed position files as raw CSV files in a folder.

Turns a folder of delivered CSV files into the ``position_file_lines`` shape
(``file_path, line_no, line``) that the loaders work on. Each file is read
whole by one task (a position file is one fund's holdings for one month), its
text split into lines numbered from 0, so line numbers are exact; the files
themselves are spread over all tasks.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def decoded_path(uri):
    """A file's path as text: Spark reports it URL-encoded (a space as %20).

    '+' is protected first, because URL decoding would turn it into a space.
    """
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def read_landed_files(spark: SparkSession, folder: str, glob: str = "*.csv",
                      recursive: bool = True, relative: bool = False) -> DataFrame:
    """Every line of every matching file under ``folder``: ``file_path, line_no, line``.

    With ``relative`` the paths start below ``folder``, so they stay the same
    when the folder is mounted elsewhere.

    Line ends are LF or CRLF; a final line end does not add an empty line,
    while empty lines inside a file are kept (the loaders skip them).
    """
    files = (spark.read.format("text").option("wholetext", True).option("pathGlobFilter", glob)
             .option("recursiveFileLookup", recursive).load(folder)
             .select(decoded_path(F.col("_metadata.file_path")).alias("file_path"), F.col("value")))
    if relative:
        below = urlparse(folder).path.rstrip("/") + "/"
        start = F.locate(below, F.col("file_path")) + len(below)
        files = files.withColumn("file_path", F.substring("file_path", start, F.length("file_path")))
    body = F.regexp_replace(F.col("value"), r"\r?\n\z", "")
    return (files.select("file_path", F.posexplode(F.split(body, r"\r?\n")).alias("line_no", "line"))
            .select("file_path", F.col("line_no").cast("int"), "line"))
