"""Read delivered CSV files whose headers differ from file to file.

Spark's CSV source applies one header to all files and silently drops blank lines, so files are read as text.
Large files are still split across tasks.

A delivery is a single file, or a folder ``file_name=<name>`` of part files that each start with the header.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starmart.operators.delimited import with_header_layout
from starmart.operators.joins import lookup_join
from starmart.operators.sampling import repeat_rows
from starmart.schemas import SALES_MAPPING
from starmart.session import get_unset_settings, using_settings
from starmart.sources.folders import Folder
from starmart.sources.scratch import materialize_with_metrics

# The partition value that Spark writes for an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for many small files, without overriding explicit settings.

    By default, Spark starts a listing task per delivery and packs files into tasks more by count than by size.
    It also sorts the lines to write valid and rejected ones to separate partitions.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.maxConcurrentOutputFileWriters": "3",
    }
    return using_settings(spark, get_unset_settings(spark, settings))


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read lines from a file, or recursively from a folder, using ``spark.read`` or ``spark.readStream``."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start = 0 AS in_first_block",
        "IF(endswith(value, chr(13)), left(value, length(value) - 1), value) AS line_text",
    )


def data_lines(lines_df: DataFrame, scratch_dir: Folder) -> tuple[DataFrame, int]:
    """Return the output of ``read_lines`` with valid headers removed, and the number of non-empty files.

    Each line is joined to its file's name and header layout, which are materialized in ``scratch_dir``.
    """
    files_df, metrics = materialize_with_metrics(
        with_header_layout(_extract_headers(lines_df)),
        scratch_dir,
        repeating="count_if(header_ok AND header_copies > 1)",
        files="count(*)",
    )
    # One row per thousand lines approximates the join key distribution without rescanning the files.
    key_sample_df = files_df.selectExpr(
        "file_path", "explode(sequence(0, line_count div 1000))"
    )
    joined_df = lookup_join(
        lines_df.select("file_path", "line_text"),
        files_df,
        ["file_path"],
        "inner",
        keys_from=key_sample_df,
    )
    data_df = joined_df.filter("NOT header_ok OR line_text <> header")
    if metrics["repeating"]:
        # Later lines identical to the header count as data, so add them back.
        repeated_headers_df = repeat_rows(
            files_df.filter("header_ok"), "header_copies - 1"
        )
        data_df = data_df.unionByName(
            repeated_headers_df.withColumn("line_text", F.col("header"))
        )
    return data_df, metrics["files"]


def find_unread_files(
    lines_df: DataFrame, listed_paths: Sequence[str], num_files_read: int
) -> list[tuple[str, None, str]]:
    """Return (file name, None, reason) for each listed file that is hidden or empty and so produced no lines."""
    data_paths = [path for path in listed_paths if not path.endswith("/_SUCCESS")]
    if len(data_paths) <= num_files_read:
        return []
    spark = lines_df.sparkSession
    visible_paths = {
        unquote(uri).replace(":///", ":/", 1) for uri in lines_df.inputFiles()
    }
    reasons = {path: "hidden_file" for path in data_paths if path not in visible_paths}
    if len(visible_paths) > num_files_read:
        reasons |= {
            path: "empty_file" for path in data_paths if not Folder(spark, path).size()
        }
    return [(path.rpartition("/")[2], None, reason) for path, reason in reasons.items()]


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's name, its first line if that is a candidate header, and how often that line occurs.

    Only lines containing a mapped field name are grouped separately, so each task shuffles about two rows per file.
    """
    candidates_df = lines_df.selectExpr(
        "file_path",
        f"IF(line_text RLIKE '(?i){SALES_MAPPING[0].header}', line_text, NULL) AS header",
        "IF(in_first_block, monotonically_increasing_id(), NULL) AS position",
    )
    return (
        candidates_df.groupBy("file_path", "header")
        .agg(F.expr("min(position) AS position"), F.expr("count(*) AS header_copies"))
        .groupBy("file_path")
        .agg(
            F.expr("min_by(struct(header, header_copies), position) AS first_line"),
            F.expr("sum(header_copies) AS line_count"),
        )
        .select(
            "file_path",
            _delivery_name().alias("file_name"),
            "line_count",
            "first_line.*",
        )
    )


def _delivery_name() -> Column:
    """Extract the delivery name from the ``file_path`` URI. Names in partition folders are encoded twice."""

    def url_decode(expr: str) -> str:
        return f"try_url_decode(replace({expr}, '+', '%2B'))"

    partition_value = url_decode(
        url_decode("nullif(regexp_extract(file_path, '/file_name=([^/]+)/'), '')")
    )
    basename = url_decode("substring_index(file_path, '/', -1)")
    return F.expr(
        f"IF({partition_value} = '{_HIVE_DEFAULT_PARTITION}', '', coalesce({partition_value}, {basename}))"
    )
