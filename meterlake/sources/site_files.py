"""Read thermometer files, logs and exports copied from the sites to ``ROOT/SITE_ID/...``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.thermometers import celsius
from meterlake.session import materialize
from meterlake.sources.files import SharedPath

THERMOMETER_FILE = "w1_slave"
# Matches both a site's own logs and those written by ``write_daily_logs``.
LOG_FILE_GLOB = "{????-??-??,part-*}.txt"
EXPORT_FILE_GLOB = "*.{csv,csv.gz}"


def _read_whole_text_files(spark: SparkSession, root: str, file_glob: str) -> DataFrame:
    """Recursively read matching files, with contents in ``text`` and path segments in ``names``.

    ``site_id`` is null if the top-level directory is named neither ``N`` nor ``site_id=N``.
    """
    files = spark.read.text(
        root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=file_glob
    )
    segments = F.split(F.parse_url("_metadata.file_path", F.lit("PATH")), "/")
    top_folder = F.get(segments, SharedPath(spark, root).depth() + 1)
    site_id = F.regexp_replace(top_folder, r"\Asite_id=", "").try_cast("long")
    return files.select(
        site_id.alias("site_id"), segments.alias("names"), files.value.alias("text")
    )


def scan_device_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw payload and Celsius temperature from every ``.../DEVICE_ID/w1_slave`` file."""
    return _read_whole_text_files(spark, root, THERMOMETER_FILE).select(
        "site_id",
        F.element_at("names", -2).alias("device_id"),
        F.col("text").alias("payload"),
        celsius("text").alias("celsius"),
    )


def scan_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Read copied or generated daily logs into the ``log_lines`` schema, one row per line.

    ``line_id`` is a hash of site, file name and line number, so it stays stable when a log
    grows and is copied again. Each file covers one day and is small enough to read whole.
    """
    lines = F.posexplode(F.split(F.regexp_replace("text", r"\n\z", ""), "\n"))
    folder = F.element_at("names", -2)
    file_name = F.element_at("names", -1)
    part_file_name = F.when(file_name.startswith("part-"), file_name)
    daily_file_name = F.concat(F.substring_index(folder, "=", -1), F.lit(".txt"))
    numbered_df = _read_whole_text_files(spark, root, LOG_FILE_GLOB).select(
        "site_id",
        F.nvl2(part_file_name, daily_file_name, file_name).alias("file_name"),
        part_file_name.alias("part"),
        lines.alias("number", "line"),
    )
    line_id = F.xxhash64("site_id", "file_name", "number", "part").alias("line_id")
    return numbered_df.select(line_id, "site_id", "file_name", "line")


def scan_export_files(
    spark: SparkSession, path: str, site_id: int | None = None
) -> DataFrame:
    """Read the lines of a ``SITE_ID/NAME.csv`` file, or of all such files under a directory.

    ``site_id`` overrides the directory name. ``line_no`` starts at 1 in each file, and
    ``line_id`` is a hash of a line's origin and text. An export may cover years, so it is read in
    splits, with each split's line numbers offset by the line count of the preceding splits.
    """
    raw_df = spark.read.text(
        path, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=EXPORT_FILE_GLOB
    )
    split_key = ["file_path", "file_block_start"]
    lines = materialize(
        raw_df.select(
            *(f"_metadata.{name}" for name in split_key),
            F.monotonically_increasing_id().alias("place"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    split_stats = lines.groupBy(split_key).agg(
        F.count("*").alias("lines"), F.max("place").alias("last")
    )
    running_count = F.sum("lines").over(
        Window.partitionBy(split_key[0]).orderBy(split_key[1])
    )
    offsets = split_stats.select(
        *split_key, (running_count - F.col("last")).alias("shift")
    )
    folder, file_name = (F.element_at(F.split("file_path", "/"), i) for i in (-2, -1))
    numbered_df = lines.join(offsets, split_key).select(
        F.coalesce(F.lit(site_id), folder.try_cast("long")).alias("site_id"),
        file_name.alias("file_name"),
        (F.col("place") + F.col("shift")).alias("line_no"),
        "line",
    )
    return numbered_df.withColumn("line_id", F.xxhash64(*numbered_df.columns))
