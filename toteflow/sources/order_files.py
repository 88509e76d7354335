"""Reader for delimited store order files: UTF-8, 17 string fields per record, LF or CRLF line endings.

Quoting follows RFC 4180, but stray quotes never cause a record to be dropped. A quote opens a field only
at the start of the field, and only if its closing quote directly precedes a delimiter or line ending. Any
other quote is a literal. Lines are merged only if the result has 17 fields; record size is not limited.

Files are always read line by line, so large files can be split across tasks. Running counts of quotes
and delimiters determine the record boundaries before any lines are aggregated.

Most lines are *plain*: 17 fields with no embedded quotes or delimiters. These use a simple split as a fast path.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    isnotnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from toteflow.functions.text import percent_decode
from toteflow.operators.skew import (
    OrderedGroups,
    preceding_max,
    explode_range,
    lead_value,
    join_lookup,
    position,
    lag_value,
    running_sum,
)
from toteflow.schemas import ORDER_FIELDS
from toteflow.session import materialize
from toteflow.sources.folder import Folder

_LINE_ORDER_COLUMNS = ["file_block_start", "read_order"]
# A chunk is a bounded range of consecutive lines read by one task from one file.
_CHUNK_KEY = ["chunk", "url", "file_block_start"]
_LINES_PER_CHUNK = 4096
_DELIMITERS_PER_RECORD = len(ORDER_FIELDS) - 1
# Matches the contents of a quoted field, including escaped quotes.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'


def base_name(path: Column) -> Column:
    """Return the percent-decoded last segment of a file URL."""
    return percent_decode(substring_index(path, "/", -1))


@dataclass(frozen=True)
class FileFormat:
    """Parsing options for a sender's files.

    ``name_of`` maps a file URL to its file name in the staging table. With ``stray_quotes`` enabled, an
    apparent pair of quotes is treated as two literals if each is on a line that is a complete record
    on its own. With it disabled, every valid record is parsed exactly as RFC 4180 specifies.
    """

    delimiter: str = ","
    stray_quotes: bool = True
    name_of: Callable[[Column], Column] = base_name

    @property
    def separator(self) -> str:
        """Regex matching the delimiter."""
        return "".join(rf"\x{{{ord(char):X}}}" for char in self.delimiter)

    @property
    def bare_field(self) -> str:
        """Regex matching everything up to the next delimiter."""
        return (
            rf"(?:[^\x{{{ord(self.delimiter[0]):X}}}]++|(?!{self.separator})(?s:.))*+"
        )

    @property
    def plain_line(self) -> str:
        """Regex matching a complete record with no quotes or delimiters embedded in its fields."""
        text_pattern = rf'[^"\x{{{ord(self.delimiter[0]):X}}}]*+'
        field_pattern = f'(?>"{text_pattern}"|{text_pattern})'
        return rf"\A(?:{field_pattern}{self.separator}){{{_DELIMITERS_PER_RECORD}}}+{field_pattern}\r?\z"


def list_order_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the ``url`` and relative ``path`` of every file under ``input_dir`` without reading its contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(input_dir)
    )
    return files_df.select(
        col("_metadata.file_path").alias("url"), _relative_path_column(spark, input_dir)
    )


def read_order_files(
    spark: SparkSession,
    input_dir: str,
    file_format: FileFormat = FileFormat(),
    include_urls: list[str] | None = None,
) -> DataFrame:
    """Read the files under ``input_dir`` into one row per record, including headers, with field values as sent.

    ``path`` is relative to ``input_dir`` and ``row_no`` is the record's position in its file. Files with the
    same name are numbered as one file, in path order. ``line_id`` numbers all records from 1, file by file.
    ``raw_record`` is null unless the record has the wrong field count. Blank lines are skipped.
    """
    url = col("_metadata.file_path")
    text_df = spark.read.text(input_dir, lineSep="\n", recursiveFileLookup=True)
    scanned_df = text_df.where(
        lit(True) if include_urls is None else url.isin(include_urls)
    ).select(
        url.alias("url"),
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("read_order"),
        "value",
        col("value").rlike(file_format.plain_line).alias("is_plain"),
    )
    quote_flags = _build_quote_flags(file_format)
    flag_columns = {
        "opens": ~col("is_plain") & quote_flags["opens"],
        "continues": quote_flags["continues"],
    }
    lines_df = materialize(scanned_df.withColumns(flag_columns))
    records_df = lines_df.withColumnRenamed("value", "record")
    if not lines_df.where("opens").isEmpty():
        merged_df = materialize(
            _merge_multiline_records(
                lines_df.withColumnRenamed("url", "path"), file_format
            )
        )
        records_df = join_lookup(lines_df, merged_df, ["read_order"]).withColumn(
            "record", coalesce("record", "value")
        )
    return _number_records(records_df, Folder(spark, input_dir), file_format)


def _relative_path_column(spark: SparkSession, input_dir: str) -> Column:
    return Folder(spark, input_dir).path_of_scanned_file().alias("path")


def _build_quote_flags(file_format: FileFormat) -> dict[str, Column]:
    """Build boolean columns describing a line's quote state transition from either starting state.

    Starting a record, a line ``opens`` a quoted field if it ends inside one. Starting inside a quoted field, it
    ``continues`` if no unescaped quote precedes the closing one, and ``stays`` if it also ends inside a quoted field.
    """
    separator = file_format.separator
    open_field = rf'"{_QUOTED_TEXT_PATTERN}\z'
    unquoted_field = rf'(?!"{_QUOTED_TEXT_PATTERN}(?:"\r?)?\z){file_format.bare_field}'
    complete_fields = (
        f'(?:"{_QUOTED_TEXT_PATTERN}"{separator}|{unquoted_field}{separator})*+'
    )
    patterns = {
        "opens": rf"\A{complete_fields}{open_field}",
        "continues": rf'\A{_QUOTED_TEXT_PATTERN}(?:\z|"{separator}|"\r?\z)',
        "stays": rf'\A{_QUOTED_TEXT_PATTERN}(?:\z|"{separator}{complete_fields}{open_field})',
    }
    return {name: col("value").rlike(pattern) for name, pattern in patterns.items()}


def _merge_multiline_records(lines_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Merge each multiline ``record`` onto its first line's ``read_order``; its other lines get an empty string."""
    candidates_df = materialize(_select_multiline_candidates(lines_df))
    groups = OrderedGroups(
        materialize(_count_delimiters(candidates_df, file_format)),
        ["path"],
        _LINE_ORDER_COLUMNS,
    )
    numbered_df = materialize(groups.annotate(line=position()))
    spans_df = _resolve_overlaps(
        _find_valid_spans(_scan_quotes(numbered_df.where("has_lone_quote")))
    )
    record_expr = "if(place = 0, array_join(lines.value, chr(10)), '') AS record"
    return (
        explode_range(spans_df, "line", "first_line", "last_line")
        .join(numbered_df.select("path", "line", "read_order"), ["path", "line"])
        .join(candidates_df.select("read_order", "value"), "read_order")
        .groupBy("path", "first_line")
        .agg(
            sort_array(collect_list(struct("line", "read_order", "value"))).alias(
                "lines"
            )
        )
        .selectExpr(
            f"inline(transform(lines, (line, place) -> struct(line.read_order AS read_order, {record_expr})))"
        )
    )


def _select_multiline_candidates(lines_df: DataFrame) -> DataFrame:
    """Select the lines needed to determine multiline record boundaries.

    A record cannot span a line that neither opens nor continues a field. Only the first of consecutive such
    lines is needed to mark the boundary: it either follows an opening or continuing line, or starts a block.
    """
    affected_df = join_lookup(
        lines_df,
        materialize(lines_df.where("opens").select("path").distinct()),
        ["path"],
        "inner",
    )
    mergeable_df = affected_df.where("opens OR continues").selectExpr(
        "explode(array(read_order, read_order + 1))"
    )
    block_starts_df = affected_df.groupBy("path", "file_block_start").agg(
        F.min("read_order").alias("read_order")
    )
    candidate_keys_df = materialize(
        block_starts_df.select("read_order").union(mergeable_df).distinct()
    )
    return join_lookup(lines_df, candidate_keys_df, ["read_order"], "left_semi")


def _count_delimiters(lines_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Count each line's unquoted delimiters for every position it could have in a multiline record.

    The positions are ``opening``, ``middle`` and ``closing``; ``is_whole`` flags a complete record on its own.
    A line with no unescaped quote can only fall inside a field, so it is not counted.
    """
    line, quote = col("value"), lit('"')
    has_unescaped_quote = replace(line, lit('""')).contains(quote)

    def count_delimiters_when(condition: Column, *parts: Column) -> Column:
        return when(
            has_unescaped_quote & condition,
            size(_split_raw_fields(concat(*parts), file_format)) - 1,
        )

    return lines_df.select(
        "path",
        *_LINE_ORDER_COLUMNS,
        has_unescaped_quote.alias("has_lone_quote"),
        count_delimiters_when(col("opens"), line, quote).alias("opening"),
        count_delimiters_when(
            _build_quote_flags(file_format)["stays"], quote, line, quote
        ).alias("middle"),
        count_delimiters_when(col("continues"), quote, line).alias("closing"),
        count_delimiters_when(lit(file_format.stray_quotes), line)
        .eqNullSafe(_DELIMITERS_PER_RECORD)
        .alias("is_whole"),
    )


def _scan_quotes(lines_df: DataFrame) -> DataFrame:
    """Compute per-file running counts over lines with unescaped quotes, assuming each starts in a quoted field.

    ``stretch`` numbers segments of lines. A line ``ends`` its segment and takes the next segment's number, unless
    it opens another field that the next such line closes. ``passed`` is the cumulative delimiter count.
    """
    ends_segment = expr("middle IS NULL OR next_closes IS NOT TRUE")
    delimiter_count = zeroifnull(
        when(ends_segment, col("closing")).otherwise(col("middle"))
    )
    return materialize(
        OrderedGroups(lines_df, ["path"], ["line"])
        .with_measures(next_closes=lead_value(isnotnull("closing")))
        .annotate(
            stretch=running_sum(ends_segment.cast("int")),
            passed=running_sum(delimiter_count),
        )
        .withColumn("ends", ends_segment)
    )


def _find_valid_spans(scanned_df: DataFrame) -> DataFrame:
    """Find segments whose ``last_line`` closes a record with the expected field count, and their candidate starts.

    The ``earliest`` start may be the line that ends the previous segment; ``own_start`` excludes that line.
    """
    segment_keys = ["path", "stretch"]
    closing_df = scanned_df.where("ends AND closing IS NOT NULL").selectExpr(
        "path",
        "stretch - 1 AS stretch",
        "line AS last_line",
        "passed AS passed_at_end",
        "is_whole AS ends_whole",
    )
    return (
        join_lookup(
            scanned_df.where("opening IS NOT NULL"), closing_df, segment_keys, "inner"
        )
        .where(
            f"opening + passed_at_end - passed = {_DELIMITERS_PER_RECORD} AND NOT (is_whole AND ends_whole)"
        )
        .groupBy(*segment_keys, "last_line")
        .agg(
            F.min("line").alias("earliest"),
            expr("min(if(ends, NULL, line)) AS own_start"),
        )
    )


def _resolve_overlaps(spans_df: DataFrame) -> DataFrame:
    """Assign each record's ``first_line``. A line shared by two candidate records goes to the earlier one.

    A span that does not depend on a shared start line is always a record. The overlapping spans that
    follow it are alternately rejected and accepted.
    """
    overlaps_previous = "earliest <=> last_line_before"
    confirmed_segment = expr(
        f"if({overlaps_previous} AND own_start IS NULL, NULL, stretch)"
    )
    first_line_expr = f"if({overlaps_previous} AND (stretch - last_sure) % 2 = 1, own_start, earliest) AS first_line"
    return (
        OrderedGroups(materialize(spans_df), ["path"], ["stretch"])
        .with_measures(last_line_before=lag_value("last_line"))
        .annotate(last_sure=preceding_max(confirmed_segment))
        .selectExpr("path", first_line_expr, "last_line")
        .where("first_line IS NOT NULL")
    )


def _strip_trailing_cr(record: Column) -> Column:
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def _split_raw_fields(record: Column, file_format: FileFormat) -> Column:
    """Split a record into fields, preserving their quotes."""
    pattern = (
        rf'\G("{_QUOTED_TEXT_PATTERN}"|{file_format.bare_field}){file_format.separator}'
    )
    return regexp_extract_all(
        concat(_strip_trailing_cr(record), lit(file_format.delimiter)), lit(pattern), 1
    )


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. An unquoted empty field becomes null; ``""`` becomes an empty string."""
    unescaped = replace(
        substring(field, lit(2), length(field) - 2), lit('""'), lit('"')
    )
    return when(field.rlike(rf'\A"{_QUOTED_TEXT_PATTERN}"\z'), unescaped).when(
        field != "", field
    )


def _parse_fields(record: Column, file_format: FileFormat) -> Column:
    """Parse a record into field values. ``is_plain`` records only need splitting and their quotes stripped."""
    # This escaping lets a single-character delimiter split without compiling a regex for each row.
    delimiter = "".join(
        char if char.isalnum() else f"\\{char}" for char in file_format.delimiter
    )
    tokens = split(_strip_trailing_cr(record), delimiter)
    values = transform(
        tokens, lambda field: when(field != "", replace(field, lit('"')))
    )
    return when(col("is_plain"), values).otherwise(
        transform(_split_raw_fields(record, file_format), _unquote_field)
    )


def _number_records(
    lines_df: DataFrame, folder: Folder, file_format: FileFormat
) -> DataFrame:
    """Number and parse the lines with a non-blank ``record``.

    Only one row per chunk is sorted. Record numbers are derived from the chunk's offset and the position within it.
    """
    record = col("record")
    lines_df = lines_df.withColumn("chunk", expr(f"read_order div {_LINES_PER_CHUNK}"))
    is_blank = record.isin("", "\r")
    chunks_df = lines_df.groupBy(_CHUNK_KEY).agg(
        F.min("read_order").alias("first_read"),
        count_if(~is_blank).alias("size"),
        collect_list(when(is_blank, col("read_order"))).alias("blanks"),
    )
    file_columns = {
        "file_name": file_format.name_of(col("url")),
        "path": folder.path_of_scanned_file("url"),
    }
    chunks_df = materialize(chunks_df.withColumns(file_columns))
    order_by = ["path", "file_block_start", "chunk"]
    chunks_df = materialize(
        OrderedGroups(chunks_df, ["file_name"], order_by).annotate(
            last_row=running_sum("size")
        )
    )
    chunks_df = materialize(
        OrderedGroups(chunks_df, [], ["file_name", *order_by]).annotate(
            last_line=running_sum("size")
        )
    )

    position_in_chunk = expr(
        "read_order - first_read + 1 - size(filter(blanks, blank -> blank < read_order))"
    )
    is_malformed = ~col("is_plain") & (
        size(_split_raw_fields(record, file_format)) != len(ORDER_FIELDS)
    )
    records_df = join_lookup(lines_df.where(~is_blank), chunks_df, _CHUNK_KEY)
    return records_df.withColumns(
        {"place": position_in_chunk, "fields": _parse_fields(record, file_format)}
    ).select(
        "file_name",
        "path",
        expr("last_row - size + place AS row_no"),
        *[get("fields", index).alias(name) for index, name in enumerate(ORDER_FIELDS)],
        when(is_malformed, _strip_trailing_cr(record)).alias("raw_record"),
        expr("last_line - size + place AS line_id"),
    )
