"""Semicolon CSV export files: validation and scanning into 17 text fields.

A delivered file is one row (file name, body). Its header row is trimmed and
must name all 17 export fields; values are then taken by header position, so
a file with reordered columns still maps correctly. Fields may be quoted
("..." with "" for a quote), carry ';', and rows may have an 18th field or
lack trailing ones. Lines end in LF or CRLF; empty lines are skipped.

Parsing runs as Spark expressions on the executors. Files that arrive as
table rows are each handled by the task that holds the row. Files in a folder
are read line by line, so a large one is shared among tasks.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ksiega.operators.joins import broadcast_if_small
from ksiega.schemas import EXPORT_HEADERS, RAW_FIELDS

_QUOTED = r'"(?:[^"]++|"")*+"'
# With a separator put before the line, each match is one field, quoted or not.
_FIELD = rf";({_QUOTED}(?=;|\z)|[^;]*+)"


def _fields(line: Column) -> Column:
    """Array of all field texts of a line, however many; quotes removed."""
    found = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(_FIELD), 1)
    return F.transform(found, lambda f: F.when(
        f.rlike(rf"^{_QUOTED}\z"), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')))
        .otherwise(f))


def _field_count(line: Column) -> Column:
    """Number of fields in a line: separators outside quoted fields, plus one."""
    unquoted = F.regexp_replace(line, _QUOTED, "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ";", "")) + 1


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _header_facts(header: Column) -> dict[str, Column]:
    """What a header line says: its trimmed names, whether all are there, whether any was padded."""
    raw_names = F.split(header, ";")
    inner = F.transform(raw_names, lambda n: F.regexp_replace(_trim(n), '^"|"$', ""))
    names = F.transform(inner, _trim)
    return {
        "has_all_columns": F.forall(F.array(*[F.lit(h) for h in EXPORT_HEADERS]),
                                    lambda h: F.array_contains(names, h)),
        "header_padded": F.exists(raw_names, lambda n: n != _trim(n)) | F.exists(inner, lambda n: n != _trim(n)),
        "header": names,
    }


def split_files(files: DataFrame, name_col: str = "file_name", body_col: str = "body") -> DataFrame:
    """Per file: header names (raw and trimmed), data lines and validation facts."""
    lines = F.split(F.col(body_col), r"\r?\n")
    data = F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(1))), lambda ln: ln != "")
    return files.select(
        F.col(name_col).alias("file_name"),
        (F.coalesce(F.length(body_col), F.lit(0)) == 0).alias("is_empty"),
        *[fact.alias(name) for name, fact in _header_facts(F.coalesce(F.get(lines, 0), F.lit(""))).items()],
        F.when(F.size(lines) > 1, data).otherwise(F.array().cast("array<string>")).alias("data"),
    )


def _classified(split: DataFrame, data_lines: Column, extra: Column) -> DataFrame:
    """The validation's columns, from facts per file."""
    status = (F.when(F.col("is_empty"), "error").when(~F.col("has_all_columns"), "error")
              .when(data_lines == 0, "skipped").otherwise("loaded"))
    error_type = (F.when(F.col("is_empty"), "empty_file")
                  .when(~F.col("has_all_columns"), "missing_columns").otherwise(""))
    return split.select(
        "file_name", status.alias("status"), error_type.alias("error_type"),
        F.when(status == "loaded", data_lines).otherwise(0).cast("bigint").alias("data_lines"),
        F.col("header_padded"),
        F.when(F.col("is_empty"), 0).otherwise(extra).cast("bigint").alias("extra_field_lines"),
    )


def validate_export_files(files: DataFrame) -> DataFrame:
    """Classify each file: 'loaded', 'skipped' (header only) or 'error' (empty, missing columns)."""
    extra = F.size(F.filter("data", lambda ln: _field_count(ln) > len(EXPORT_HEADERS)))
    return _classified(split_files(files), F.size("data"), extra)


def _picked_fields(lines: DataFrame) -> DataFrame:
    """The 17 fields of each line by its file's header: file name, line number and texts."""
    fields = lines.select("file_name", F.col("line_no").cast("bigint"), "header", _fields(F.col("line")).alias("values"))
    picked = [F.coalesce(F.try_element_at("values", F.array_position("header", h).cast("int")),
                         F.lit("")).alias(raw)
              for h, raw in zip(EXPORT_HEADERS, RAW_FIELDS)]
    return fields.select("file_name", "line_no", *picked)


def scan_export_files(files: DataFrame) -> DataFrame:
    """Text rows of all valid files: file name, data line number and the 17 fields.

    Files that are empty, lack a column, or hold only a header give no rows.
    """
    split = split_files(files).where(~F.col("is_empty") & F.col("has_all_columns"))
    return _picked_fields(split.select("file_name", "header", F.posexplode("data").alias("pos", "line"))
                          .withColumn("line_no", F.col("pos") + 1))


def scan_export_folder(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Export files in a folder: their validation, and the text rows of the valid ones.

    Both are as for files given as table rows. Files are split among tasks at line
    ends. Each task numbers the lines it reads; a count per split, with the counts
    of the splits before it, turns these into positions in the file. Subfolders and
    files whose names begin with '.' or '_' are left out.
    """
    # A line ends at LF; a CR before it is cut off, one elsewhere belongs to the text.
    texts = spark.read.option("lineSep", "\n").text(path)
    # Spark gives file names as parts of a URI, where only '+' stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    read = texts.select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
                        F.regexp_replace("value", r"\r\z", "").alias("line"))

    split = ["file_name", "split"]
    lines = read.where("line != ''").withColumn("place", F.monotonically_increasing_id())
    per_split = lines.groupBy(*split).agg(
        F.min("place").alias("first_place"), F.count("*").alias("n"),
        F.count_if(_field_count(F.col("line")) > len(EXPORT_HEADERS)).alias("extra"))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.withColumn("lines_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    headers = (read.withColumn("place", F.monotonically_increasing_id()).where("split = 0")
               .groupBy("file_name").agg(F.min_by("line", "place").alias("first_line")))
    # Empty files give no lines; they are only in the listing, which the driver holds anyway.
    names = [(unquote(file.rsplit("/", 1)[-1]),) for file in texts.inputFiles()]
    listed = spark.createDataFrame(names, "file_name string")
    counts = per_split.groupBy("file_name").agg(F.sum("n").alias("n"), F.sum("extra").alias("extra"))
    files = listed.join(headers, "file_name", "left").join(counts, "file_name", "left").withColumns({
        "is_empty": F.col("first_line").isNull(), **_header_facts(F.coalesce("first_line", F.lit("")))})
    in_header = (_field_count(F.col("first_line")) > len(EXPORT_HEADERS)).cast("int")
    # The header counts as a line until here.
    validation = _classified(files, F.coalesce(F.col("n") - 1, F.lit(0)),
                             F.coalesce(F.col("extra") - in_header, F.lit(0)))
    known = broadcast_if_small(offsets.join(files.where("has_all_columns").select("file_name", "header"), "file_name"))
    numbered = lines.join(known.select(*split, "first_place", "lines_before", "header"), split).withColumn(
        "line_no", F.col("place") - F.col("first_place") + F.col("lines_before"))
    return validation, _picked_fields(numbered.where("line_no > 0"))
