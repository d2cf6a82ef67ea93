"""CSV text as records, whatever its column order, width and quoting.

A quoted field may hold line breaks, so a line is not always a record. Whether
a quote is open at the start of a line follows from the number of quotes before
it in the file, and a record's number from the number of records that started
before it. Both are running totals. They are taken over blocks of lines, so a
large file is spread over many tasks; only the lines of records that do span
several lines are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lines of one file that are numbered in one task.
BLOCK_LINES = 1 << 17

# One field after its comma: quoted, with doubled quotes inside, or plain.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def total_before(lines: DataFrame, name: str, value: Column) -> DataFrame:
    """Add the sum of a value over all earlier lines of the same file (columns file_name, line)."""
    lines = lines.withColumn("_block", F.floor(F.col("line") / BLOCK_LINES)).withColumn("_value", value)
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "_block").agg(F.sum("_value").alias("_sum"))
    blocks = blocks.select("file_name", "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_blocks_before"))
    within = Window.partitionBy("file_name", "_block").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    return (lines.withColumn(name, F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .join(blocks, ["file_name", "_block"])
            .withColumn(name, F.col(name) + F.col("_blocks_before")).drop("_block", "_value", "_blocks_before"))


def csv_fields(record: str) -> Column:
    """All fields of a CSV record, however many, without their quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CSV_FIELD), F.lit(1))
    return F.transform(fields, lambda x: F.when(
        x.startswith('"') & x.endswith('"') & (F.length(x) > 1),
        F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))


def csv_records(lines: DataFrame, names: list[str]) -> DataFrame:
    """(file_name, record_no, line, NAMES...) of the data records in files given line by line.

    ``lines`` holds file_name, line (from 0) and value, the line without its LF.
    Each file's first record names its columns. They are found by exact name;
    one that is missing gives NULL, and so does an empty field. Records end in LF
    or CRLF, blank lines between them are skipped, ``record_no`` counts from 1
    after the header, and ``line`` is where the record starts.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = total_before(lines.select("file_name", "line", "value"), "_quotes", quotes)
    inside, stays = F.col("_quotes") % 2 == 1, (F.col("_quotes") + quotes) % 2 == 1
    starts = ~inside & ~F.col("value").isin("", "\r")
    lines = total_before(lines, "_records", starts.cast("int")).where(starts | inside)
    lines = lines.select("file_name", (F.col("_records") - F.when(starts, 0).otherwise(1)).alias("record_no"), "line", "value",
                         (inside | stays).alias("_shared"))
    parts = F.array_sort(F.collect_list(F.struct("line", "value")))
    joined = (lines.where("_shared").groupBy("file_name", "record_no").agg(parts.alias("parts"))
              .select("file_name", "record_no", F.col("parts")[0]["line"].alias("line"),
                      F.array_join(F.transform("parts", lambda p: p.value), "\n").alias("value")))
    records = lines.where("NOT _shared").drop("_shared").unionByName(joined)
    ended = F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    records = records.withColumn("value", ended).withColumn("fields", csv_fields("value"))
    headers = records.where("record_no = 0").select("file_name", F.col("fields").alias("header"))

    def field(name: str) -> Column:
        value = F.get("fields", F.array_position("header", name).cast("int") - 1)
        return F.when(value != "", value).alias(name)

    return records.where("record_no > 0").join(headers, "file_name").select(
        "file_name", F.col("record_no").cast("bigint").alias("record_no"), "line", *[field(n) for n in names])
