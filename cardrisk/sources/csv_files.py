"""Read and write CSV with a header, treating every field as a string.

An input is either a single file or a folder of part files, read in name order. Parsing follows
RFC 4180, regardless of file size or line ending (LF or CRLF):

- A field that starts with a quote extends to its closing quote and may contain commas, line breaks
  and doubled quotes. In unquoted fields, quotes are literal. Backslashes and spaces always are.
- Empty lines are skipped, and missing trailing fields are read as empty strings.
- The input is rejected if a part's header differs from the first, a quoted field is unterminated
  or has text after its closing quote, or a record has extra fields or exceeds 16 MiB.

In multiline mode, Spark's CSV reader uses one task per file and silently ignores these errors.
This module instead reads lines in parallel and reassembles them into records.
"""

from __future__ import annotations

import csv
import secrets
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    array,
    array_join,
    assert_true,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    from_csv,
    last,
    lit,
    min_by,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cardrisk.errors import MissingInputError, InputRejectedError
from cardrisk.functions.cells import WHITESPACE
from cardrisk.session import get_shuffle_partitions
from cardrisk.sources.positions import (
    FILE_COL,
    ORIGIN_COLS,
    SPLIT_POSITION_COL,
    SPLIT_COL,
    collect_in_file_order,
    with_origin,
    join_split_values,
)
from cardrisk.sources.scratch import materialize

LONGEST_RECORD = 16 << 20

_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_QUICK_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_BYTE_ORDER_MARK = chr(0xFEFF)
_CASES = {"closed": False, "open": True}
_TOO_LONG = "has a record that is too long; a quote may have been left open"

_OPEN_CELL = r'"(?:[^"]++|"")*+'
_CELL = rf'(?:{_OPEN_CELL}"|(?!")[^,]*+)'
_ENDS_OPEN = rf"^(?:{_CELL},)*+{_OPEN_CELL}\z"


def scan_csv(spark: SparkSession, path: str, secret: bool = False) -> DataFrame:
    """Read fields verbatim, with trimmed header names and the ``with_origin`` columns.

    Types are not inferred, and empty fields become empty strings. Malformed records are rejected
    when the result is passed to ``assign_row_numbers``. If ``secret`` is set, lines are encrypted
    with a per-scan key before they reach scratch space or a shuffle.
    """
    cipher = _Cipher(secret)
    lines = materialize(
        _mark_continuation_lines(_read_lines(spark, path, cipher)), compact=True
    )
    splits = collect_in_file_order(_summarize_splits(lines, cipher))
    header = _get_common_header(splits, path)
    records = _assemble_records(
        join_split_values(lines, splits, **_resolve_split_boundaries(splits)),
        splits,
        cipher,
    )

    text = regexp_replace("text", r"\r\z", "")
    is_well_formed = text.rlike(rf"^{_CELL}(?:,{_CELL}){{0,{len(header) - 1}}}+\z")
    field_names = [f"cell_{i}" for i in range(len(header))]
    parsed = from_csv(
        text, ", ".join(f"{name} string" for name in field_names), _DIALECT
    )
    # Avoid a filter here: Spark would push it down to lines that are only record fragments.
    is_valid = _assert_or_raise(
        octet_length("text") <= LONGEST_RECORD, _TOO_LONG
    ) & _assert_or_raise(
        is_well_formed, "has a record with surplus cells or text after a closing quote"
    )
    return (
        records.withColumn(SPLIT_POSITION_COL, when(is_valid, col(SPLIT_POSITION_COL)))
        .select(parsed.alias("record"), *ORIGIN_COLS)
        .select("record.*", *ORIGIN_COLS)
        .fillna("", field_names)
        .toDF(*header, *ORIGIN_COLS)
    )


def write_csv(rows: DataFrame, path: str, compressed: bool = False) -> None:
    """Write CSV parts with headers to a new folder, preserving sort order. Nulls become empty."""
    options = _DIALECT | (_QUICK_GZIP if compressed else {})
    rows.write.options(**options).csv(path, header=True, emptyValue="", lineSep="\n")


class _Cipher:
    """Encrypts and decrypts text with an ephemeral key. A no-op when disabled."""

    def __init__(self, enabled: bool):
        self._key = lit(secrets.token_bytes(32)) if enabled else None

    def seal(self, text: Column) -> Column:
        return text if self._key is None else aes_encrypt(text, self._key)

    def open(self, ciphertext: Column) -> Column:
        return (
            ciphertext
            if self._key is None
            else aes_decrypt(ciphertext, self._key).cast("string")
        )


def _read_lines(spark: SparkSession, path: str, cipher: _Cipher) -> DataFrame:
    """Read lines and flag whether each one ends inside a quoted field.

    ``opens`` assumes the line starts outside quotes; ``keeps_open`` assumes it starts inside.
    """
    line = col("value")
    has_quote = line.contains('"')
    return with_origin(spark.read.text(path, lineSep="\n")).select(
        *ORIGIN_COLS,
        cipher.seal(line).alias("line"),
        octet_length(line).alias("bytes"),
        line.isin("", "\r").alias("is_empty"),
        (has_quote & line.rlike(_ENDS_OPEN)).alias("opens"),
        (~has_quote | concat(lit('"'), line).rlike(_ENDS_OPEN)).alias("keeps_open"),
    )


def _mark_continuation_lines(lines: DataFrame) -> DataFrame:
    """Flag continuation lines and add a per-split running count of lines that start no record.

    Relies on scan order to avoid a shuffle. Whether a split starts inside a quoted field is not
    known yet, so both columns are computed for each initial state.
    """
    added_ddl = ", ".join(
        f"continues_if_{case} boolean, skipped_if_{case} long" for case in _CASES
    )

    def track_quote_state(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        split_states = {}
        for batch in filter(len, batches):
            file_ids = batch[FILE_COL].dictionary_encode().indices
            splits = batch[SPLIT_COL]
            boundaries = np.flatnonzero(np.diff(file_ids) | np.diff(splits)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                chunk = batch.slice(start, end - start)
                opens = np.asarray(chunk["opens"])
                keeps_open = np.asarray(chunk["keeps_open"])
                resets = opens == keeps_open
                toggles = np.cumsum(opens & ~keeps_open)
                for case, starts_open in _CASES.items():
                    key = chunk[FILE_COL][0].as_py(), chunk[SPLIT_COL][0].as_py(), case
                    is_open, skipped = split_states.get(key, (starts_open, 0))
                    base_state = np.append(is_open, (opens - toggles)[resets])[
                        np.cumsum(resets)
                    ]
                    ends_open = (base_state + toggles) % 2 == 1
                    continues = np.append(is_open, ends_open[:-1])
                    skipped = skipped + np.cumsum(
                        continues | np.asarray(chunk["is_empty"])
                    )
                    split_states[key] = ends_open[-1], skipped[-1]
                    chunk = chunk.append_column(
                        f"continues_if_{case}", pa.array(continues)
                    )
                    chunk = chunk.append_column(f"skipped_if_{case}", pa.array(skipped))
                yield chunk

    return lines.mapInArrow(
        track_quote_state, f"{lines.schema.toNullable().toDDL()}, {added_ddl}"
    )


def _resets_quote_state() -> Column:
    """True if a line's final quote state is independent of its initial state."""
    return col("opens") == col("keeps_open")


def _toggles_quote_state() -> Column:
    """True if a line's final quote state is the opposite of its initial state."""
    return col("opens") & ~col("keeps_open")


def _summarize_splits(lines: DataFrame, cipher: _Cipher) -> DataFrame:
    """Summarize each split's effect on the quote state.

    ``settled`` is the state after the last reset, and ``flips`` counts the toggles since then.
    """
    is_header_candidate = (col(SPLIT_COL) == 0) & ~col("is_empty")
    split_stats = lines.groupBy(FILE_COL, SPLIT_COL).agg(
        F.min(when(is_header_candidate, struct(SPLIT_POSITION_COL, "line"))).alias(
            "first"
        ),
        F.max(when(_resets_quote_state(), struct(SPLIT_POSITION_COL, "opens"))).alias(
            "last"
        ),
        collect_list(when(_toggles_quote_state(), col(SPLIT_POSITION_COL))).alias(
            "flips"
        ),
        bool_or(col("opens") | col("is_empty")).alias("is_ragged"),
        bool_and("is_empty").alias("is_empty"),
        bool_and("keeps_open").alias("keeps_open"),
        F.sum("bytes").alias("bytes"),
    )
    last_reset_pos = coalesce(col("last")[SPLIT_POSITION_COL], lit(-1))
    return split_stats.withColumns(
        {
            "header": cipher.open(col("first.line")),
            "header_place": col("first")[SPLIT_POSITION_COL],
            "settled": col("last.opens"),
            "flips": size(F.filter("flips", lambda pos: pos > last_reset_pos)),
        }
    ).drop("first", "last")


def _get_common_header(splits: list[Row], path: str) -> list[str]:
    headers = {}
    for file_name, file_splits in groupby(
        (split for split in splits if not split.is_empty), itemgetter(FILE_COL)
    ):
        line = (next(file_splits).header or "").removeprefix(_BYTE_ORDER_MARK)
        try:
            fields = next(csv.reader([line], strict=True))
        except csv.Error as error:
            raise InputRejectedError(f"{file_name} has an unreadable header") from error
        headers[file_name] = [field.strip(WHITESPACE) for field in fields]
    first_header = next(iter(headers.values()), None)
    if not first_header:
        raise MissingInputError(f"{path} has no header")
    for file_name, header in headers.items():
        if header != first_header:
            raise InputRejectedError(
                f"{file_name}: its header does not conform to that of the first part"
            )
    return first_header


def _resolve_split_boundaries(splits: list[Row]) -> dict[str, list[int | None]]:
    """Track quoted fields that span split boundaries.

    For a split that starts inside one, ``opened_in`` is the split where the field was opened and
    ``covered`` is the byte count of the whole splits in between.
    """
    boundaries = []
    for file_name, file_splits in groupby(splits, itemgetter(FILE_COL)):
        opened_in, spanned_bytes = None, 0
        for split in file_splits:
            split_index = len(boundaries)
            is_open = opened_in is not None
            is_ragged = is_open or split.is_ragged
            boundaries.append(
                (
                    split_index if is_ragged else None,
                    opened_in,
                    spanned_bytes,
                    split.header_place,
                )
            )
            if is_open and split.keeps_open:
                spanned_bytes += split.bytes
            else:
                base_state = is_open if split.settled is None else split.settled
                opened_in = split_index if (base_state + split.flips) % 2 else None
                spanned_bytes = 0
        if opened_in is not None:
            raise InputRejectedError(
                f"{file_name} has a quoted cell that is never closed"
            )
    return dict(
        zip(
            ["ragged_no", "opened_in", "covered", "header_place"],
            map(list, zip(*boundaries)),
        )
    )


def _assemble_records(
    lines: DataFrame, splits: list[Row], cipher: _Cipher
) -> DataFrame:
    """Build the ``text`` of each record. Only the lines of multiline records are shuffled."""
    continues, skipped = (
        expr(f"if(opened_in IS NULL, {prefix}_if_closed, {prefix}_if_open)")
        for prefix in ("continues", "skipped")
    )
    is_fragment = col("continues") | col("opens")
    lines = lines.filter(~col(SPLIT_POSITION_COL).eqNullSafe(col("header_place")))
    lines = lines.withColumns(
        {
            "continues": continues,
            "line_no": col(SPLIT_POSITION_COL),
            SPLIT_POSITION_COL: col(SPLIT_POSITION_COL) - skipped,
        }
    )
    single_lines = lines.filter(~is_fragment & ~col("is_empty"))
    records = single_lines.select(*ORIGIN_COLS, cipher.open(col("line")).alias("text"))
    if not any(split.is_ragged for split in splits):
        return records
    num_partitions = min(len(splits), get_shuffle_partitions(lines.sparkSession))
    fragments = lines.filter(is_fragment).withColumn(
        "task", col("ragged_no").cast("int")
    )
    keyed_fragments = _assign_record_keys(
        fragments.repartitionById(num_partitions, "task")
    )
    position = struct(SPLIT_COL, "line_no")
    sorted_lines = sort_array(collect_list(struct(position, "line")))
    multiline_records = (
        keyed_fragments.filter(
            _assert_or_raise(col("bytes_so_far") <= LONGEST_RECORD, _TOO_LONG)
        )
        .groupBy(FILE_COL, "record")
        .agg(
            F.min(SPLIT_COL).alias(SPLIT_COL),
            min_by(SPLIT_POSITION_COL, position).alias(SPLIT_POSITION_COL),
            array_join(
                transform(sorted_lines, lambda x: cipher.open(x.line)), "\n"
            ).alias("text"),
        )
        .drop("record")
    )
    return records.union(multiline_records)


def _assign_record_keys(lines: DataFrame) -> DataFrame:
    """Add a ``record`` key: the record's starting split and how many records start later in it."""
    split_window = Window.partitionBy("task")
    ordered_window = split_window.orderBy("line_no")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    starts_record = ~col("continues")
    bytes_read = col("bytes_read")
    start_offset = last(when(starts_record, bytes_read - col("bytes")), True).over(
        running_window
    )
    later_record_count = count_if(starts_record).over(split_window) - col("begun")
    record_key = when(col("begun") == 0, array("opened_in", lit(0))).otherwise(
        array("ragged_no", later_record_count)
    )
    totals = {
        "begun": count_if(starts_record).over(running_window),
        "bytes_read": F.sum("bytes").over(running_window),
    }
    return lines.withColumns(totals).withColumns(
        {
            "bytes_so_far": bytes_read - coalesce(start_offset, -col("covered")),
            "record": record_key,
        }
    )


def _assert_or_raise(condition: Column, message: str) -> Column:
    """Evaluate to true if ``condition`` holds; otherwise fail the job, naming the file."""
    return assert_true(condition, concat(FILE_COL, lit(f" {message}"))).isNull()
