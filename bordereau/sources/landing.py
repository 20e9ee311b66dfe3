"""Readers for landing folders in which each file is a single UTF-8 JSON array of documents, or JSON Lines.

An array file is read whole by one task and cannot exceed 2 GB, so parallelism depends on the number of files. JSON
Lines files are splittable and have no size limit.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bordereau.functions.json_values import parse_json_strict
from bordereau.sources.paths import SharedPath, get_input_files_df, get_input_files

_LANDING_ID_EXPR = (
    "format_string('%015d %s %09d', unix_millis(modificationTime), path, pos + 1)"
)
_URI_SCHEME_PATTERN = "^[^/]*/+"


def read_landing_folder(
    spark: SparkSession, folder: str, json_lines: bool = False
) -> DataFrame:
    """Return one raw record (``landing_id``, ``file``, ``body``) per array element or line, for the document loads.

    ``landing_id`` orders records by file modification time, file name and position. ``key=value`` partition
    directories become columns, and a byte-order mark is allowed. A file that is not exactly one complete array
    fails the read with an error naming it. With ``json_lines``, blank lines are skipped and malformed lines are
    returned like any other record, for the load to quarantine.
    """
    if json_lines:
        return _read_lines(spark, folder)
    files_df = spark.read.load(
        folder, format="binaryFile", ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    _reject_empty_files(files_df)
    partition_cols = [
        name
        for name in files_df.columns
        if name not in ("path", "modificationTime", "length", "content")
    ]

    parse_error = F.expr("raise_error('not a UTF-8 JSON array: ' || path)")
    elements_df = files_df.select(
        *partition_cols,
        "path",
        "modificationTime",
        F.posexplode(F.coalesce(_parse_array_elements(), parse_error)),
    )
    return elements_df.select(
        *partition_cols,
        F.expr(_LANDING_ID_EXPR).alias("landing_id"),
        F.expr("path AS file"),
        F.expr("col AS body"),
    )


def list_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively without opening them; the ``file`` column holds each path relative to ``folder``.

    Names that start with a dot or an underscore are skipped, so in-progress uploads can use such a name.
    """
    files_df = get_input_files_df(
        spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    )
    return files_df.select(
        _get_relative_path(
            SharedPath(spark, folder), _url_decode(F.col("value"))
        ).alias("file")
    )


def open_landing_files(
    spark: SparkSession, folder: str, files: Sequence[str]
) -> DataFrame:
    """Read raw records (``file``, ``modified``, ``landing_id``, ``body``) from the given array files under ``folder``.

    An empty array yields one row with a null ``landing_id``. A file that is unreadable, or is not exactly one
    complete array, yields no rows; the caller is responsible for reporting such files.
    """
    paths = [f"{folder}/" + re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in files]
    files_df = spark.read.load(
        paths, format="binaryFile", ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    arrays_df = files_df.select(
        "path",
        "modificationTime",
        F.explode(F.array(_parse_array_elements())).alias("elements"),
    )
    return (
        arrays_df.where("elements IS NOT NULL")
        .selectExpr("path", "modificationTime", "posexplode_outer(elements)")
        .select(
            _get_relative_path(SharedPath(spark, folder), F.col("path")).alias("file"),
            F.expr("modificationTime AS modified"),
            F.when(F.isnotnull("pos"), F.expr(_LANDING_ID_EXPR)).alias("landing_id"),
            F.expr("col AS body"),
        )
    )


def extract_partition_value(name: str, path_col: str = "file") -> Column:
    """Extract the value of the ``<name>=<value>`` partition directory from a file path, or null if there is none."""
    values = F.regexp_extract_all(path_col, F.lit(f"(?:^|/){name}=([^/]*)(?=/)"))
    return _url_decode(
        F.replace(
            F.try_element_at(values, F.lit(-1)), F.lit("__HIVE_DEFAULT_PARTITION__")
        )
    )


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _get_relative_path(folder: SharedPath, path: Column) -> Column:
    """Return ``path`` relative to ``folder``, ignoring URI schemes, which listings and reads format differently."""
    return F.substr(
        F.regexp_replace(path, _URI_SCHEME_PATTERN, ""),
        F.lit(len(re.sub(_URI_SCHEME_PATTERN, "", folder.qualified())) + 2),
    )


def _parse_array_elements() -> Column:
    text = F.expr(
        "trim(LEADING '\ufeff' FROM try_validate_utf8(CAST(content AS string)))"
    )
    return parse_json_strict(text, "array<string>")


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines files, identifying each line by its file split's offset and its line number in that split."""
    lines_df = spark.read.options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    ).text(folder)
    split_key_sql = "unix_millis(_metadata.file_modification_time), _metadata.file_path, _metadata.file_block_start"
    indexed_df = lines_df.selectExpr(
        "* EXCEPT (value)",
        f"format_string('%015d %s %015d', {split_key_sql}) AS split",
        "monotonically_increasing_id() AS place",
        "_metadata.file_path AS file",
        "trim(LEADING '\ufeff' FROM value) AS body",
    )
    # Number lines within each split so that the ID does not depend on which other files a task reads.
    line_number = F.row_number().over(Window.partitionBy("split").orderBy("place"))
    records_df = indexed_df.withColumn(
        "landing_id", F.format_string("%s %09d", "split", line_number)
    )
    return records_df.where("trim(body) != ''").select(
        *lines_df.drop("value").columns, "landing_id", "file", "body"
    )


def _reject_empty_files(files_df: DataFrame) -> None:
    """Raise on zero-byte files. Spark lists them but returns no rows for them, which would hide a failed upload."""
    if files_df.count() < len(get_input_files(files_df)):
        empty_files_df = get_input_files_df(files_df).subtract(
            files_df.select(F.input_file_name())
        )
        raise ValueError(f"empty landing file: {empty_files_df.first().value}")
