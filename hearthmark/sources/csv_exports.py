"""Parse scraped CSV files into raw rows.

Spark's CSV reader assumes one header for all files and can neither number records nor distinguish
an unclosed quote from a long field. The exports need all three, so each file is split into records
and fields with regular expressions, inside the JVM and without a shuffle. Files too large to load
as a single string are read line by line across multiple tasks and parsed with the same grammar.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    element_at,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from hearthmark.operators.joins import LookupTable
from hearthmark.operators.ranking import with_row_number
from hearthmark.schema import RAW_TEXT_COLUMNS
from hearthmark.sources.scratch import stage_as_parquet
from hearthmark.sources.tables import resolve_input_path

# A quote opens only at the start of a field, and a carriage return ends a record only before a
# line feed. Possessive quantifiers avoid stack growth and backtracking on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+{_UNQUOTED_TEXT_PATTERN}'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_UNCLOSED_FIELD_PATTERN = rf'\A"{_QUOTED_TEXT_PATTERN}\z'
_UNCLOSED_LINE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
_BOM_PATTERN = r"\A\x{FEFF}"

_RUNNING_LINES_WINDOW = (
    "PARTITION BY file_name, block ORDER BY place ROWS UNBOUNDED PRECEDING"
)
_PRECEDING_BLOCKS_WINDOW = "PARTITION BY file_name ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each UTF-8 file at ``path`` as one row, assigning ``file_id`` in file name order."""
    files_df = spark.read.text(resolve_input_path(spark, path), wholetext=True).select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("csv_text")
    )
    file_ids_df = with_row_number(
        files_df.select("file_name"), [], ["file_name"], "file_id"
    )
    return (
        LookupTable.of(file_ids_df)
        .join(files_df, ["file_name"])
        .select("file_id", "file_name", "csv_text")
    )


def read_large_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of any size line by line, returning the same records as ``split_records``."""
    lines_df = stage_as_parquet(
        spark.read.text(resolve_input_path(spark, path), lineSep="\n").select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line"),
            col("value").rlike(_UNCLOSED_LINE_PATTERN).alias("opens"),
            concat(lit('"'), "value").rlike(_UNCLOSED_LINE_PATTERN).alias("stays_open"),
        )
    )
    file_id_lookup = LookupTable.of(
        with_row_number(
            lines_df.select("file_name").distinct(), [], ["file_name"], "file_id"
        )
    )
    record_lines_df = stage_as_parquet(
        _with_quote_state(lines_df).where(r"is_open OR line NOT IN ('', '\r')")
    )
    record_counts_df = record_lines_df.groupBy("file_name", "block").agg(
        expr("count_if(NOT is_open) AS ends")
    )
    offsets_df = record_counts_df.selectExpr(
        "file_name", "block", f"sum(ends) OVER ({_PRECEDING_BLOCKS_WINDOW}) AS offset"
    )
    record_no_sql = f"coalesce(offset, 0) + count_if(NOT is_open) OVER ({_RUNNING_LINES_WINDOW}) - int(NOT is_open)"
    record_text = expr(
        r"array_join(sort_array(collect_list(struct(block, place, line))).line, '\n')"
    )
    records_df = stage_as_parquet(
        LookupTable.of(offsets_df)
        .join(record_lines_df, ["file_name", "block"])
        .withColumn("record_no", expr(record_no_sql))
        .groupBy("file_name", "record_no")
        .agg(regexp_replace(record_text, r"\r\z", "").alias("record"))
    )
    headers_df = _with_header_layout(
        file_id_lookup.join(records_df.where("record_no = 0"), ["file_name"]),
        col("record"),
    )
    layout_lookup = LookupTable.of(
        headers_df.select("file_name", "file_id", "width", "positions")
    )
    return _parse_records(layout_lookup.join(records_df, ["file_name"]))


def _is_quote_open_sql(window: str) -> str:
    """Return SQL for whether a quote is open at the end of a window frame that starts unquoted.

    A row with ``resets`` sets the state to ``opens`` regardless of earlier rows. Any other row toggles
    the state if ``opens`` is true, so the result is the parity of the ``opens`` count since the last reset.
    """
    open_count_sql = f"sum(int(opens)) OVER ({window})"
    return f"coalesce(({open_count_sql} - coalesce(max(if(resets, before, 0)) OVER ({window}), 0)) % 2 = 1, false)"


def _with_quote_state(lines_df: DataFrame) -> DataFrame:
    """Flag lines that end inside quotes as ``is_open``; per-file windows process only block summaries."""
    line_states_df = (
        lines_df.withColumn("resets", expr("opens = stays_open"))
        .withColumn(
            "before",
            expr(f"sum(int(opens)) OVER ({_RUNNING_LINES_WINDOW}) - int(opens)"),
        )
        .selectExpr(
            "file_name",
            "block",
            "place",
            "line",
            f"{_is_quote_open_sql(_RUNNING_LINES_WINDOW)} AS opened_here",
            f"bool_or(resets) OVER ({_RUNNING_LINES_WINDOW}) AS settled_here",
        )
    )
    block_states_df = (
        line_states_df.groupBy("file_name", "block")
        .agg(
            expr("max_by(opened_here, place) AS opens"),
            expr("bool_or(settled_here) AS resets"),
        )
        .withColumn(
            "before", expr(f"sum(int(opens)) OVER ({_PRECEDING_BLOCKS_WINDOW})")
        )
        .selectExpr(
            "file_name",
            "block",
            f"{_is_quote_open_sql(_PRECEDING_BLOCKS_WINDOW)} AS starts_open",
        )
    )
    return (
        LookupTable.of(block_states_df)
        .join(line_states_df, ["file_name", "block"])
        .selectExpr(
            "file_name",
            "block",
            "place",
            "line",
            "opened_here != (starts_open AND NOT settled_here) AS is_open",
        )
    )


def _split_fields(record: Column | str) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"))


def _unquote_field(field: Column) -> Column:
    quoted_text = regexp_extract(field, rf'\A"({_QUOTED_TEXT_PATTERN})', 1)
    trailing_text = regexp_extract(field, rf'(?s)\A"{_QUOTED_TEXT_PATTERN}"(.*)', 1)
    unescaped_text = concat(replace(quoted_text, lit('""'), lit('"')), trailing_text)
    return when(field.startswith('"'), unescaped_text).otherwise(field)


def split_records(exports_df: DataFrame) -> DataFrame:
    """Parse each ``csv_text`` into one row per data record, numbered from 1 within its file.

    The raw text columns are matched by header name; missing columns and empty fields are null.
    Malformed records have an error code in ``fault`` and their raw text in ``record``; both are
    null for valid records.
    """
    csv_text = regexp_replace("csv_text", _BOM_PATTERN, "")
    raw_records = array_remove(regexp_extract_all(csv_text, lit(_RECORD_PATTERN)), "")
    files_df = exports_df.select(
        "file_id", explode(array(raw_records)).alias("lines")
    ).where("size(lines) > 1")
    return _parse_records(
        _with_header_layout(files_df, get("lines", 0)).selectExpr(
            "file_id", "width", "positions", "posexplode(lines) AS (record_no, record)"
        )
    )


def _with_header_layout(files_df: DataFrame, header: Column) -> DataFrame:
    """Add the header's field count (``width``) and the 1-based ``positions`` of the raw text columns."""
    positions_sql = ", ".join(
        f"int(array_position(header, '{name}'))" for name in RAW_TEXT_COLUMNS
    )
    headers_df = files_df.withColumn(
        "header", transform(_split_fields(header), _unquote_field)
    )
    return headers_df.selectExpr(
        *files_df.columns,
        "size(header) AS width",
        f"array({positions_sql}) AS positions",
    )


def _parse_records(records_df: DataFrame) -> DataFrame:
    """Parse each data ``record`` into the raw text columns and flag malformed records in ``fault``."""
    tokenized_df = (
        records_df.where("record_no > 0")
        .withColumn("fields", _split_fields("record"))
        .withColumn("cells", transform("fields", _unquote_field))
    )
    parse_error = when(
        element_at("fields", -1).rlike(_UNCLOSED_FIELD_PATTERN), "unclosed_quote"
    ).when(expr("size(fields) <> width"), "field_count")
    raw_columns = [
        expr(f"nullif(get(cells, positions[{index}] - 1), '') AS {name}")
        for index, name in enumerate(RAW_TEXT_COLUMNS)
    ]
    parsed_df = tokenized_df.select(
        "file_id",
        col("record_no").cast("bigint"),
        *raw_columns,
        parse_error.alias("fault"),
        "record",
    )
    return parsed_df.withColumn("record", expr("nvl2(fault, record, NULL)"))


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the valid records from ``split_records`` as raw rows."""
    return records_df.where("fault IS NULL").select(
        "file_id", "record_no", *RAW_TEXT_COLUMNS
    )


def broken_records(records_df: DataFrame) -> DataFrame:
    """Return the malformed records from ``split_records`` with their error code and raw text."""
    return records_df.where("fault IS NOT NULL").select(
        "file_id", "record_no", "fault", "record"
    )
