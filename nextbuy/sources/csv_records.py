"""Split CSV files of any size into raw RFC 4180 records, using multiple tasks per file.

Files are read as plain text lines. A multiline record starts at a line with an odd number of quotes
and ends at the next such line. Those lines are merged only if they form a well-formed record with
the expected number of fields. All remaining lines are treated as separate records, so a malformed
line never corrupts a valid one.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextbuy.functions.records import count_csv_fields
from nextbuy.operators.ordered import OrderedGroups, max_over, sum_over
from nextbuy.operators.skew import broadcast_if_small
from nextbuy.sources.workspace import materialize, materialize_with_cleanup


def read_raw_records(spark: SparkSession, path: str, n_fields: int) -> DataFrame:
    """Return each record's ``file``, ``place`` (increasing position in the file) and ``line`` (raw text)."""
    position = F.struct(
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        position.alias("place"),
        F.col("value").alias("line"),
    )
    if not lines.filter(_has_odd_quotes()).isEmpty():
        lines = materialize_with_cleanup(
            partial(_merge_multiline_records, lines, n_fields), "records"
        )
    return lines.withColumn("line", strip_carriage_return(F.col("line")))


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _has_odd_quotes() -> Column:
    return (
        F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))
    ) % 2 == 1


def _merge_multiline_records(lines: DataFrame, n_fields: int) -> DataFrame:
    """Merge line spans that form valid records. Span ``k`` runs from a file's ``k``-th odd-quote line to the next."""
    lines = _with_line_numbers(materialize(lines, "lines"))
    # A line without quotes is valid inside any quoted field, so only lines with quotes are sorted and validated.
    quoted = materialize(
        lines.filter(F.col("line").contains('"')).select("file", "number", "line"),
        "quoted-lines",
    )
    quoted = quoted.withColumn("is_odd", _has_odd_quotes())
    odd_lines_before = sum_over(F.col("is_odd").cast("int"), "before")
    quoted = OrderedGroups(quoted, ["file"], ["number"]).annotate(
        quoted, stretch=odd_lines_before
    )

    span_lines = _find_multiline_record_spans(quoted, n_fields).select(
        F.col("first").alias("record"),
        F.explode(F.sequence("first", "last")).alias("number"),
    )
    span_lines = broadcast_if_small(materialize(span_lines, "long-records"))
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("number", "line")))["line"], "\n"
    )
    merged_records = (
        lines.join(span_lines, "number")
        .groupBy("file", "record")
        .agg(F.min("place"), text)
        .drop("record")
    )
    return (
        lines.join(span_lines, "number", "anti")
        .select("file", "place", "line")
        .union(merged_records)
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a consecutive line ``number`` across all files. Row IDs are already consecutive within a block."""
    lines = lines.withColumn("block", F.col("place.block"))
    row_id = F.col("place.row")
    blocks = lines.groupBy("file", "block").agg(
        F.min(row_id).alias("first_row"), F.count("*").alias("n_lines")
    )
    # The unpartitioned window has only one row per file split, as many as Spark lists to plan the scan.
    n_preceding = F.sum("n_lines").over(Window.orderBy("file", "block")) - F.col(
        "n_lines"
    )
    offsets = materialize(
        blocks.select(
            "file", "block", (n_preceding - F.col("first_row")).alias("shift")
        ),
        "blocks",
    )
    with_offsets = lines.join(F.broadcast(offsets), ["file", "block"])
    return with_offsets.select(
        "file", "place", "line", (row_id + F.col("shift")).alias("number")
    )


def _find_multiline_record_spans(lines: DataFrame, n_fields: int) -> DataFrame:
    """Find valid spans by summing field separators per line, so an invalid span's text is never collected."""
    line = F.col("line")
    quote = F.lit('"')
    is_odd = F.col("is_odd")

    def build_fragment(
        span_id: Column, balanced_line: Column, closes_span: Column
    ) -> Column:
        n_separators = F.coalesce(count_csv_fields(balanced_line) - 1, F.lit(n_fields))
        return F.struct(
            span_id.alias("stretch"),
            n_separators.alias("n_separators"),
            closes_span.alias("closes"),
        )

    terminated_line = F.when(is_odd, strip_carriage_return(line)).otherwise(
        F.concat(line, quote)
    )
    continuation = build_fragment(
        F.col("stretch"), F.concat(quote, terminated_line), is_odd
    )
    opening = build_fragment(F.col("stretch") + 1, F.concat(line, quote), F.lit(False))
    candidates = F.when(is_odd, F.array(continuation, opening)).otherwise(
        F.array(continuation)
    )
    fragments = lines.select("file", "number", F.inline(candidates))
    is_valid = (
        (F.sum("n_separators") == n_fields - 1)
        & F.bool_or("closes")
        & (F.col("stretch") > 0)
    )
    bounds = F.min("number").alias("first"), F.max("number").alias("last")
    spans = materialize(
        fragments.groupBy("file", "stretch").agg(is_valid.alias("is_valid"), *bounds),
        "stretches",
    )

    # A line that ends one record can't start the next, so keep every other span in a run of valid spans.
    last_invalid = max_over(F.when(~F.col("is_valid"), F.col("stretch")), "before")
    annotated_spans = OrderedGroups(spans, ["file"], ["stretch"]).annotate(
        spans, last_invalid=last_invalid
    )
    return annotated_spans.filter("is_valid AND (stretch - last_invalid) % 2 = 1")
