"""CSV record and field parsing that runs in parallel for files of any size.

A quote at the start of a field opens a quoted field, a doubled quote inside it is an escaped quote,
and a single one closes it. Any other quote, such as an inch mark, is a literal character. Outside
quotes, LF or CR LF ends a record; a lone CR is always data. Empty lines are skipped, as are
whitespace-only lines unless the table has one column. The first record of every file is the header.

The patterns below are the only definition of these rules. A small file is read whole and split into
records. A large file is read line by line across input splits, any of which may start inside quotes.
Each line containing quotes is therefore matched from both starting states, and a running aggregate
over the results identifies the lines of multiline records. Only those lines are grouped and merged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.errors import UnclosedQuoteError
from starloom.operators.joins import lookup
from starloom.operators.keys import with_row_number
from starloom.operators.running import RunningAggregate, with_running_by_integer
from starloom.sources import files
from starloom.sources.file_order import (
    FILE,
    number_across_splits,
    file_order,
    number_in_file_order,
)
from starloom.sources.scratch import materialize, materialize_with_metrics

# Files up to this size are read whole. This affects the query plan but never the result.
WHOLE_FILE_BYTES = 32 * 2**20
# Assumed maximum ratio of uncompressed to compressed file size.
COMPRESSION_RATIO = 16

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
# Starting outside quotes, matches up to the end of the record or an unclosed quote.
_BALANCED_TEXT = rf'(?:[^"\n]++|(?<![^,\n])"{_QUOTED_TEXT}"|(?<=[^,\n])")*+'
_HEADER_PREFIX = r"\uFEFF?(?:[ \t\r]*+\n)*+"
_RECORD = rf'(?:\A{_HEADER_PREFIX})?+({_BALANCED_TEXT}(?:"(?s:.*+))?+)(?:\n|\z)'
_FIELD = rf',((?:"{_QUOTED_TEXT}")?+[^,]*+)'
_QUOTING = '"("?)'

_UNCLOSED_QUOTE_MESSAGE = "a quoted field is never closed"
_CONTENT_SQL = r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
# Splits the record in `value` into an array of string fields.
SPLIT_FIELDS_SQL = rf"""IF(
    contains(value, '"'),
    transform(regexp_extract_all(',' || {_CONTENT_SQL}, r'{_FIELD}'), field -> CASE
        WHEN NOT startswith(field, '"') THEN field
        WHEN field RLIKE r'\A"{_QUOTED_TEXT}"' THEN regexp_replace(substr(field, 2), r'{_QUOTING}', '$1')
        ELSE raise_error('{_UNCLOSED_QUOTE_MESSAGE}: ' || left(value, 200))
    END),
    split({_CONTENT_SQL}, ','))"""
# Splits the file content in `value` into records. As above, text without quotes only needs a plain split.
_SPLIT_RECORDS_SQL = rf"""IF(
    contains(value, '"'),
    regexp_extract_all(value, r'{_RECORD}'),
    split(regexp_replace(value, r'\A{_HEADER_PREFIX}', ''), '\n'))"""
_IS_EMPTY = r"value IN ('', '\r')"
_IS_BLANK = r"(ascii(value) <= 32 AND value RLIKE r'\A[ \t\r]*+\z')"
_MAX_HEADER_LINES = 4096


@dataclass(frozen=True)
class CsvTable:
    """A CSV file or folder of part files, with its raw header. The header is '' if all files are blank.

    `in_small_files` declares that every file can be read whole, which compressed sizes alone cannot show.
    """

    spark: SparkSession
    path: str
    header: str
    in_small_files: bool = False

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> CsvTable:
        """Open the table at `path`, reading only its first lines to find the header."""
        for num_lines in (1, _MAX_HEADER_LINES):
            text = "".join(
                line.value + "\n"
                for line in spark.read.text(path, lineSep="\n").take(num_lines)
            )
            if header_match := re.match(f"{_HEADER_PREFIX}({_BALANCED_TEXT})\n", text):
                return cls(spark, path, header_match[1])
        if text.strip():
            raise UnclosedQuoteError(
                f"{_UNCLOSED_QUOTE_MESSAGE} in the header of {path}"
            )
        return cls(spark, path, "")

    @property
    def names(self) -> list[str]:
        """The column names in the header, which may be empty or duplicated."""
        fields = (
            re.findall(_FIELD, "," + self.header.removesuffix("\r"))
            if self.header
            else []
        )
        return [
            re.sub(_QUOTING, r"\1", field[1:]) if field.startswith('"') else field
            for field in fields
        ]

    def records(
        self, numbered: bool = False, whole_file_bytes: int = WHOLE_FILE_BYTES
    ) -> DataFrame:
        """Return the raw data records in `value`. If `numbered`, add a 1-based `number` in file order.

        A part file with a mismatched header fails the job that reads it.
        """
        if not self.has_file_over(whole_file_bytes):
            body_df = self._body(
                self._per_file("posexplode({}) AS (number, value)"), "0"
            )
            return (
                number_across_splits(body_df, [FILE], "number").select(
                    "number", "value"
                )
                if numbered
                else body_df[["value"]]
            )

        body_df = self.records_by_line()
        if not numbered:
            return body_df[["value"]]
        return with_row_number(body_df, "gapless", "number").selectExpr(
            "gapless AS number", "value"
        )

    def records_by_line(self) -> DataFrame:
        """Read files of any size line by line and return each record with the `number` of its first line."""
        lines_df = number_in_file_order(
            self.spark.read.text(self.path, lineSep="\n"), "number"
        )
        headers_df = materialize(
            lines_df.filter(f"NOT {_IS_BLANK}")
            .groupBy(FILE)
            .agg(F.min("number").alias("header"))
        )
        records_df = (
            _merge_multiline_records(lines_df)
            .filter(f"NOT {self._skipped}")
            .join(headers_df, FILE)
        )
        return self._body(records_df, "header")[["number", "value"]]

    def file_bodies(self) -> DataFrame:
        """Read each file whole and return its `number` in name order and its data records as one string, `value`."""
        paths_df = files.list_data_files(self.spark, [self.path]).selectExpr(
            f"_metadata.file_path AS {FILE}"
        )
        ranks_df = paths_df.withColumn(
            "rank", F.row_number().over(Window.orderBy(file_order()))
        )
        records_df = self._per_file("explode(array({})) AS records").filter(
            "size(records) > 0"
        )
        header_and_body_sql = r"posexplode(array(records[0], array_join(slice(records, 2, size(records)), '\n'))) AS (number, value)"
        bodies_df = self._body(
            records_df.selectExpr(FILE, header_and_body_sql), "0"
        ).join(F.broadcast(ranks_df), FILE, "left")
        return bodies_df.selectExpr(
            f"coalesce(rank, raise_error({FILE} || ' was not listed')) AS number",
            "value",
        )

    def has_file_over(self, max_bytes: int = WHOLE_FILE_BYTES) -> bool:
        """Return whether any file's uncompressed size may exceed `max_bytes`."""
        if self.in_small_files and max_bytes >= WHOLE_FILE_BYTES:
            return False
        if files.get_size_bytes(self.spark, self.path) * COMPRESSION_RATIO <= max_bytes:
            return False
        return (
            files.get_largest_file_size(self.spark, self.path, COMPRESSION_RATIO)
            > max_bytes
        )

    @property
    def _skipped(self) -> str:
        return _IS_BLANK if len(self.names) > 1 else _IS_EMPTY

    def _per_file(self, sql_template: str) -> DataFrame:
        """Return each `FILE` with the result of applying `sql_template` to its array of records."""
        records_sql = sql_template.format(
            f"filter({_SPLIT_RECORDS_SQL}, value -> NOT {self._skipped})"
        )
        return self.spark.read.text(self.path, wholetext=True).selectExpr(
            f"_metadata.file_path AS {FILE}", records_sql
        )

    def _body(self, records_df: DataFrame, header_number_sql: str) -> DataFrame:
        header_error = F.raise_error(
            F.concat(FILE, F.lit(" has another header than the other parts"))
        )
        fields_differ = F.array_join(F.expr(SPLIT_FIELDS_SQL), "\0") != "\0".join(
            self.names
        )
        is_header_mismatch = F.expr(f"number = {header_number_sql}") & fields_differ
        return records_df.filter(
            F.when(is_header_mismatch, header_error).otherwise(
                F.expr(f"number > {header_number_sql}")
            )
        )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into one row that keeps the first line's number."""
    transitions_df = lines_df.filter("""contains(value, '"')""").selectExpr(
        FILE,
        "number",
        rf"NOT value RLIKE r'\A{_BALANCED_TEXT}\z' AS opens",
        rf"""NOT value RLIKE r'\A{_QUOTED_TEXT}"{_BALANCED_TEXT}\z' AS stays_open""",
    )
    candidates_df, metrics = materialize_with_metrics(
        transitions_df.filter("opens OR NOT stays_open"), any_opens=F.some("opens")
    )
    if not metrics["any_opens"]:
        return lines_df
    boundaries_df, metrics = materialize_with_metrics(
        _find_multiline_boundaries(candidates_df),
        unclosed=F.expr("sum(IF(is_inside, -1, 1))"),
    )
    if metrics["unclosed"]:
        raise UnclosedQuoteError(_UNCLOSED_QUOTE_MESSAGE)
    end_lines_df = with_running_by_integer(
        boundaries_df, [], "number", first=RunningAggregate("max", "number")
    ).filter("is_inside")
    line_to_record_df = materialize(
        end_lines_df.selectExpr("explode(sequence(first, number)) AS number", "first")
    )
    joined_df = lookup(lines_df, line_to_record_df, "number")
    grouped_lines = joined_df.filter("first IS NOT NULL").groupBy(FILE, "first")
    merged_df = grouped_lines.agg(
        F.expr(
            r"array_join(sort_array(collect_list(struct(number, value))).value, '\n')"
        )
    )
    return joined_df.filter("first IS NULL").drop("first").union(merged_df)


def _find_multiline_boundaries(candidates_df: DataFrame) -> DataFrame:
    """Return the first and last line of each multiline record. `is_inside` is true for the last line.

    `opens` means a line ends inside quotes if it starts outside them; `stays_open` means it does so if
    it starts inside them. When the flags agree, the line resets the quote state to that value; otherwise
    it toggles it. The state before a line is therefore the latest reset value plus the toggles since, mod 2.
    """
    toggle_counts_df = with_running_by_integer(
        candidates_df,
        [FILE],
        "number",
        flips=RunningAggregate("sum", "bigint(opens != stays_open)"),
    ).fillna(0)
    # The line number makes max pick the latest reset; the lowest bit holds its state minus the preceding toggles.
    last_reset = RunningAggregate(
        "max", "IF(opens = stays_open, 2 * number + (int(opens) + flips) % 2, 0)"
    )
    states_df = with_running_by_integer(
        materialize(toggle_counts_df), [FILE], "number", settled=last_reset
    ).fillna(0)
    flagged_df = states_df.withColumn("is_inside", F.expr("(settled + flips) % 2 = 1"))
    return flagged_df.filter("IF(is_inside, NOT stays_open, opens)").select(
        "number", "is_inside"
    )
