"""Parsing raw delivery-file lines as CSV, with malformed records set aside.

Input: one row per physical line (file_name, line_no, line). Lines are cleaned (a byte-order
mark at the start of line 1 and one carriage return at the end of any line are dropped), then
joined into records: a record continues onto the next line while a quoted cell is open.
Only a quote at the start of a cell opens one; quotes further on in an unquoted cell are text.

Each line either leaves a cell open or closed whatever came before it, or keeps or flips the state
it meets. The state before a line is thus the last fixed one above it, flipped by the flips since,
both found in blocks so that a huge file is still handled by many tasks. Lines without quotes change
nothing and take no part in this. Only lines inside multi-line records are grouped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.series import DEFAULT_BLOCK, forward_fill, previous_row, running_sum
from ..schema import FILE_COLUMNS

# One CSV cell after a comma: a quoted cell (quotes doubled
# inside, perhaps followed by plain text) or an unquoted run without commas. A quote that is never
# closed takes the rest of the record. Possessive quantifiers keep long cells cheap.
_QUOTED = r'"(?:[^"]++|"")*+'
_CELL = rf',({_QUOTED}(?:"[^,]*+)?|[^,]*+)'
_ENDS_OPEN = rf'\A(?:(?:{_QUOTED}"[^,]*+|(?!")[^,]*+),)*+{_QUOTED}\z'


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop one byte-order mark at the start of line 1 and one carriage return ending any line."""
    text = F.col("line")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\\x{FEFF}", "")).otherwise(text)
    text = F.regexp_replace(text, "\r\\z", "")
    return lines.select("file_name", "line_no", text.alias("line"))


def split_cells(record: F.Column) -> F.Column:
    """The cells of one CSV record: commas outside quotes split; quoted cells lose their quotes
    and doubled quotes become one; nothing is trimmed. Text after a closing quote stays."""

    def unquoted(cell: F.Column) -> F.Column:
        quoted = F.regexp_extract(cell, _QUOTED, 0)
        inside = F.regexp_replace(F.substring(quoted, F.lit(2), F.length(quoted)), '""', '"')
        return F.concat(inside, F.substring(cell, F.length(quoted) + 2, F.length(cell)))

    # The comma put before the record lets a first cell be found like any other, also an empty one.
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CELL), 1)
    cells = F.transform(raw, lambda c: F.when(c.startswith('"'), unquoted(c)).otherwise(c))
    # Most records hold no quote, and are split many times faster at their commas.
    return F.when(record.contains('"'), cells).otherwise(F.split(record, ",", -1))


def _open_spans(lines: DataFrame, block_size: int) -> tuple[DataFrame, DataFrame]:
    """The lines that records of several lines take up: (file_name, start, end), and (file_name,
    tail) for files whose last record is never closed.

    Only lines that can change the quote state are looked at, without their text.
    """
    after_closed = F.col("line").rlike(_ENDS_OPEN)
    after_open = F.concat(F.lit('"'), "line").rlike(_ENDS_OPEN)
    ends = lines.where(F.col("line").contains('"')).select(
        "file_name", "line_no", after_closed.alias("_closed_to"), after_open.alias("_open_to")
    ).where(F.col("_closed_to") | ~F.col("_open_to"))
    flips = ends.withColumn("_flip", (F.col("_closed_to") & ~F.col("_open_to")).cast("int"))
    blk = F.floor(F.col("line_no") / block_size)
    summed = running_sum(flips, ["file_name"], "line_no", blk, "_flip", "_flips", inclusive=False)
    odd = F.pmod(F.col("_flips"), F.lit(2)) == 1
    # A fixed state is kept relative to the flips above it, so later flips apply to it directly.
    fixed = F.when(F.col("_closed_to") == F.col("_open_to"), F.col("_closed_to") != odd)
    opened = forward_fill(
        summed.withColumn("_fixed", fixed), ["file_name"], "line_no", blk, "_fixed", "_last_fixed", inclusive=False
    )
    before = F.coalesce("_last_fixed", F.lit(False)) != odd
    after = F.when(before, F.col("_open_to")).otherwise(F.col("_closed_to"))
    turns = opened.select("file_name", "line_no", before.alias("_before"), after.alias("_after")).where("_before <> _after")
    closed = previous_row(turns, ["file_name"], ["line_no"], blk, ["line_no"]).where(~F.col("_after"))
    spans = closed.select("file_name", F.col("prev_line_no").alias("start"), F.col("line_no").alias("end"))
    last = turns.groupBy("file_name").agg(F.max(F.struct("line_no", "_after")).alias("_last"))
    return spans, last.where("_last._after").select("file_name", F.col("_last.line_no").alias("tail"))


def records(lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Join cleaned lines into records: (file_name, line_no of the first line, record text, blank).

    ``blank`` marks an empty line between records (it forms no record). Lines that are records of
    their own stay where they are read, unless so many records span lines that Spark shuffles the join.
    """
    blk = F.floor(F.col("line_no") / block_size)
    spans, tails = _open_spans(lines, block_size)
    per_block = (
        spans.select("file_name", "start", "end", F.explode(F.sequence(F.floor(F.col("start") / block_size), F.floor(F.col("end") / block_size))).alias("_blk"))
        .groupBy("file_name", "_blk").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    )
    placed = lines.withColumn("_blk", blk).join(per_block, ["file_name", "_blk"], "left").join(F.broadcast(tails), "file_name", "left")
    own = F.filter("_spans", lambda s: F.col("line_no").between(s["start"], s["end"]))
    start = F.coalesce(F.get(own, F.lit(0))["start"], F.when(F.col("line_no") >= F.col("tail"), F.col("tail")))
    placed = placed.select("file_name", "line_no", "line", start.alias("_record"))
    single = placed.where("_record IS NULL").select(
        "file_name", "line_no", F.col("line").alias("record"), (F.col("line") == "").alias("blank")
    )
    joined = placed.where("_record IS NOT NULL").groupBy("file_name", "_record").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts")
    ).select(
        "file_name",
        F.col("_record").alias("line_no"),
        F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("record"),
        F.lit(False).alias("blank"),
    )
    return single.unionByName(joined)


def classify_records(lines: DataFrame, columns: Sequence[str] = FILE_COLUMNS) -> DataFrame:
    """Every record and blank line with its cells and a reason when it is set aside.

    Reasons: 'bad_header' (the file has no line 1, or that is not the header; the whole file is
    set aside and its first line reported),
    'blank_line', 'repeated_header' and 'cell_count'. Accepted records have a NULL reason.
    """
    header = ",".join(columns)
    cleaned = clean_lines(lines)
    is_header = (F.col("line_no") == 1) & (F.col("line") == header)
    first = cleaned.groupBy("file_name").agg(F.max(is_header).alias("_good_header"), F.min("line_no").alias("_first"))
    recs = records(cleaned)
    recs = recs.join(first, "file_name", "left").withColumn("_good_header", F.coalesce("_good_header", F.lit(False)))
    cells = split_cells(F.col("record"))
    recs = recs.select("*", cells.alias("cells"))
    reason = (
        F.when(~F.col("_good_header"), F.when(F.col("line_no") == F.col("_first"), F.lit("bad_header")))
        .when(F.col("blank"), F.lit("blank_line"))
        .when(F.col("line_no") == 1, F.lit(None).cast("string"))
        .when(F.col("record") == header, F.lit("repeated_header"))
        .when(F.size("cells") != len(columns), F.lit("cell_count"))
    )
    keep = F.col("_good_header") & (F.col("line_no") != 1)
    return recs.select(
        "file_name", "line_no", "record", "cells", "blank", "_good_header", reason.alias("reason"), keep.alias("_in_body")
    )


def ingest_lines(lines: DataFrame, columns: Sequence[str] = FILE_COLUMNS) -> DataFrame:
    """Accepted records as rows of text columns (never NULL) plus file_name and line_no."""
    c = classify_records(lines, columns)
    ok = c.where(F.col("_in_body") & F.col("reason").isNull())
    return ok.select(*[F.col("cells")[i].alias(name) for i, name in enumerate(columns)], "file_name", "line_no")


def rejected_lines(lines: DataFrame, columns: Sequence[str] = FILE_COLUMNS) -> DataFrame:
    """Every malformed line or record: file_name, line_no, reason, n_cells, record."""
    c = classify_records(lines, columns)
    bad = c.where(F.col("reason").isNotNull())
    return bad.select(
        "file_name",
        "line_no",
        "reason",
        F.when(F.col("reason") == "blank_line", F.lit(None).cast("int")).otherwise(F.size("cells")).alias("n_cells"),
        "record",
    )
