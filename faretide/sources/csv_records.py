"""Parse CSV files into records consistently, regardless of file size or other files in the scan.

Files are scanned as LF-delimited lines, so large ones can be split across tasks. In most files each
line is a record. Files with multiline quoted values have their lines reassembled into records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    lag,
    last,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from faretide.functions import csv_text
from faretide.scratch import materialize
from faretide.session import setting

Paths = str | list[str]

_BYTE_ORDER_MARK_BYTES = 3


class CsvFiles(NamedTuple):
    """The `header` of each `file` that has one, and each non-empty data `record` with both columns."""

    headers: DataFrame
    records: DataFrame


def source_file_uri() -> Column:
    """Return the URI of each scanned row's source file."""
    return _normalize_uri(col("_metadata.file_path"))


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """List the URI of each input `file` of a scan, including empty files that produce no rows.

    The file list stays in the JVM, where Spark already holds it for the scan.
    """
    spark = scan_df.sparkSession
    file_uris = spark._jvm.scala.Predef.genericWrapArray(
        scan_df._jdf.inputFiles()
    ).toList()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    jdf = spark._jsparkSession.createDataset(file_uris, string_encoder).toDF()
    return DataFrame(jdf, spark).select(_normalize_uri(col("value")).alias("file"))


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure file listing and scans to pack many small files into each task.

    By default Spark lists each path in a separate task and estimates each file at 4 MB or more.
    For files of a few kilobytes, task startup takes far longer than reading.
    """
    listing_parallelism = 2 * spark.sparkContext.defaultParallelism
    with (
        setting(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            listing_parallelism,
        ),
        setting(spark, "spark.sql.files.openCostInBytes", "32k"),
    ):
        yield


def scan_lines(spark: SparkSession, path: Paths) -> DataFrame:
    """Recursively read the files under `path` as lines. CRLF lines keep their trailing CR."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)


def number_lines(scan_df: DataFrame) -> DataFrame:
    """Tag each `line` from `scan_lines` with its file and position, ready to be materialized."""
    return scan_df.select(
        source_file_uri().alias("file"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    ).withColumn("number", monotonically_increasing_id())


def read_records(
    lines: DataFrame,
    header_marker: str,
    describe: Callable[[DataFrame], DataFrame] = lambda headers: headers,
) -> CsvFiles:
    """Split the output of `number_lines` into headers and data records.

    `header_marker` is any substring common to all valid headers. If no other line of a file
    contains it, the header is identified by content, which avoids sorting the file. Columns that
    `describe` derives from `file` and `header` are computed once per file and joined to its records.
    """
    file_summaries = materialize(
        describe(_summarize_files(lines, header_marker).dropna())
    )

    plain_files = file_summaries.filter("is_plain").drop("is_plain", "ends_with_lf")
    records = lines.select(
        "file", _strip_trailing_cr(col("line")).alias("record")
    ).join(plain_files, "file")
    plain_csv = CsvFiles(
        plain_files, records.filter(~col("record").isin(lit(""), col("header")))
    )

    complex_files = file_summaries.filter("NOT is_plain").select("file", "ends_with_lf")
    if complex_files.isEmpty():
        return plain_csv
    reassembled_csv = _split_headers_and_data(
        _reassemble_records(materialize(lines.join(complex_files, "file"))), describe
    )
    return CsvFiles(
        *(left.unionByName(right) for left, right in zip(plain_csv, reassembled_csv))
    )


def _normalize_uri(uri: Column) -> Column:
    return regexp_replace(uri, r"\A(\w+):///", "$1:/")


def _strip_trailing_cr(text: Column) -> Column:
    return when(text.endswith("\r"), F.left(text, length(text) - 1)).otherwise(text)


def _line_position() -> Column:
    return struct("block", "number")


def _summarize_files(lines: DataFrame, header_marker: str) -> DataFrame:
    """Return each file's first non-empty line and whether the file can be parsed line by line."""
    line = col("line")
    uncounted_bytes = F.max("file_size") - F.sum(octet_length(line) + 1)
    all_quotes_closed = ~bool_or(csv_text.has_unclosed_quote(line))
    return lines.groupBy("file").agg(
        _strip_trailing_cr(
            min_by(line, when(~line.isin("", "\r"), _line_position()))
        ).alias("header"),
        (all_quotes_closed & (count_if(line.contains(header_marker)) <= 1)).alias(
            "is_plain"
        ),
        uncounted_bytes.isin(0, _BYTE_ORDER_MARK_BYTES).alias("ends_with_lf"),
    )


def _reassemble_records(lines: DataFrame) -> DataFrame:
    """Return each `record` with its `file` and `place`, without shuffling a whole file to one task.

    Two flags tell whether a line ends inside a quoted value: `opens` if it starts outside one, and
    `stays` if it starts inside one. The same flags describe a whole block of lines, so each block's
    initial quote state is computed from one row per block, and each line's state from its own block.
    """
    line = col("line")
    transitions = lines.withColumns(
        {
            "opens": csv_text.has_unclosed_quote(line),
            "stays": csv_text.has_unclosed_quote(concat(lit('"'), line)),
        }
    )
    block_window = Window.partitionBy("file", "block").orderBy("number")
    file_window = Window.partitionBy("file").orderBy("block")
    cumulative_transitions = materialize(
        _accumulate_quote_state(transitions, block_window)
    )
    block_transitions = cumulative_transitions.groupBy("file", "block").agg(
        *[max_by(name, "number").alias(name) for name in ("opens", "stays")]
    )
    starts_in_quotes = (
        lag("opens", default=False).over(file_window).alias("entered_open")
    )
    initial_states = _accumulate_quote_state(block_transitions, file_window).select(
        "file", "block", starts_in_quotes
    )

    ends_in_quotes = when(col("entered_open"), col("stays")).otherwise(col("opens"))
    is_continuation = coalesce(lag("is_open").over(block_window), "entered_open")
    tagged_lines = materialize(
        cumulative_transitions.join(initial_states, ["file", "block"])
        .withColumn("is_open", ends_in_quotes)
        .withColumn("place", when(~is_continuation, _line_position()))
        .withColumn("place", F.max("place").over(block_window))
    )
    last_record_starts = tagged_lines.groupBy("file", "block").agg(
        F.max("place").alias("place")
    )
    previous_start = F.max("place").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_starts = last_record_starts.select(
        "file", "block", previous_start.alias("carried")
    )

    sorted_lines = sort_array(
        collect_list(struct("block", "number", "line", "is_open"))
    )
    text = array_join(sorted_lines["line"], "\n")
    unterminated_text = concat(text, when(bool_or("ends_with_lf"), "\n").otherwise(""))
    record = when(element_at(sorted_lines, -1)["is_open"], unterminated_text).otherwise(
        _strip_trailing_cr(text)
    )
    return (
        tagged_lines.join(carryover_starts, ["file", "block"])
        .groupBy("file", coalesce("place", "carried").alias("place"))
        .agg(record.alias("record"))
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace `opens` and `stays` with their cumulative values up to and including each row.

    A row whose flags are equal resets the quote state. After the last reset, only toggles matter.
    """
    opens = col("opens")
    stays = col("stays")
    toggle_count = col("_flips")
    reset_value = when(opens == stays, opens.cast("int") + toggle_count)

    def ends_in_quotes(initial_state: int) -> Column:
        last_reset = last(reset_value, ignorenulls=True).over(window)
        return (coalesce(last_reset, lit(initial_state)) + toggle_count) % 2 == 1

    with_toggles = transitions.withColumn(
        "_flips", count_if(opens & ~stays).over(window)
    )
    return with_toggles.withColumns(
        {"opens": ends_in_quotes(0), "stays": ends_in_quotes(1)}
    ).drop("_flips")


def _split_headers_and_data(
    records: DataFrame, describe: Callable[[DataFrame], DataFrame]
) -> CsvFiles:
    records = materialize(records.filter(col("record") != ""))
    header_expr = F.min(
        struct(col("place").alias("header_place"), col("record").alias("header"))
    )
    first_records = records.groupBy("file").agg(header_expr.alias("top"))
    headers = materialize(describe(first_records.select("file", "top.*")))
    data_records = records.join(headers, "file").filter(
        col("place") != col("header_place")
    )
    return CsvFiles(
        headers.drop("header_place"), data_records.drop("header_place", "place")
    )
