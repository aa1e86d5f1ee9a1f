"""Read folders of flight CSV extracts as (file_name, line) rows.

An extract is either a single file or a ``*.csv`` folder of part files ordered by name, as Spark and
Hadoop write large exports. Both are split across tasks like any text input. An extract's
``file_name`` is its path relative to the input folder, such as ``june/week1.csv``.

A byte-order mark at the start of a file indicates its encoding and is not part of any line. Within a
line, whether read from a file or from a table of lines, U+FEFF is treated as a regular character.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlag.storage.files import escape_glob, resolve_hadoop_path, qualify_path

# Columns that identify a line's input split within its extract. Sorting by them puts splits in read order.
SPLIT_COLUMNS = ("part_name", "split_start")

_SUFFIX = ".csv"


def read_lines(
    spark: SparkSession, input_dir: str, with_splits: bool = False
) -> DataFrame:
    """Read all extract lines in the folder, including blank ones. ``with_splits`` adds the ``SPLIT_COLUMNS``."""
    lines_df = add_file_name(
        spark.read.option("recursiveFileLookup", True).text(input_dir), input_dir
    )
    if not with_splits:
        return lines_df
    return lines_df.selectExpr(
        "*",
        "_metadata.file_name AS part_name",
        "_metadata.file_block_start AS split_start",
    )


def add_file_name(text_df: DataFrame, input_dir: str) -> DataFrame:
    """Add the extract's ``file_name`` to each line of a batch or streaming text source over ``input_dir``."""
    return text_df.select(
        _file_name_column(text_df.sparkSession, input_dir), F.col("value").alias("line")
    )


def read_folder_header(spark: SparkSession, input_dir: str) -> str | None:
    """Return the first line of the first non-empty extract by name, or None if there are no lines."""
    files_df = _list_files(spark, input_dir).select(
        F.struct("file_name", "path").alias("file")
    )
    while (first_file := files_df.agg(F.min("file")).first()[0]) is not None:
        row = (
            spark.read.text(escape_glob(first_file.path))
            .where(F.col("_metadata.file_block_start") == 0)
            .first()
        )
        if row is not None:
            return row.value
        files_df = files_df.where(F.col("file.path") != first_file.path)
    return None


def read_archive_header(archived_lines_df: DataFrame) -> str | None:
    """Return the first line of the first archived extract by name, or None if the table is empty."""
    first_row = archived_lines_df.orderBy("file_name", "line_id").select("line").first()
    return None if first_row is None else first_row.line


def compute_folder_digest(spark: SparkSession, input_dir: str) -> str:
    """Return a short digest that changes when a non-empty file is added, removed, renamed or resized."""
    checksum = F.hex(
        F.bit_xor(F.xxhash64("file_name", F.substring_index("path", "/", -1), "length"))
    )
    count, size, checksum = (
        _list_files(spark, input_dir)
        .agg(F.count("*"), F.sum("length"), checksum)
        .first()
    )
    return f"{count} files, {size or 0} bytes, checksum {checksum or 0}"


def _list_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the file_name, path and length of each non-empty file without opening it."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    return files_df.where(F.col("length") > 0).select(
        _file_name_column(spark, input_dir), "path", "length"
    )


def _resolve_base_path(spark: SparkSession, input_dir: str) -> str:
    """Return the base path for file names: the folder before the first wildcard, or a single extract's parent."""
    root = re.sub(r"/[^/]*(?<!\\)[*?\[{].*", "", qualify_path(spark, input_dir)).rstrip(
        "/"
    )
    fs, hadoop_path = resolve_hadoop_path(spark, f"{root}/")
    return (
        root.rpartition("/")[0]
        if root.endswith(_SUFFIX) or fs.isFile(hadoop_path)
        else root
    )


def _file_name_column(spark: SparkSession, input_dir: str) -> Column:
    root = F.substring_index(
        "_metadata.file_path", "/", _resolve_base_path(spark, input_dir).count("/") + 1
    )
    relative_path = F.substr("_metadata.file_path", F.length(root) + 2)
    parent = F.left(
        relative_path, F.length(relative_path) - F.length("_metadata.file_name") - 1
    )
    name = F.when(parent.endswith(_SUFFIX), parent).otherwise(relative_path)
    # Spark reports paths as URIs, where "+" is literal. Escape it so it is not decoded as a space.
    decoded_name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded_name).otherwise(name).alias("file_name")
