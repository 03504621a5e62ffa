"""Declarative CSV layouts that parse lines into typed rows and rejects.

Spark's CSV reader pads short lines, reads empty numbers as null, tolerates stray quotes and
validates only the columns that a query selects. Loading a keyed table needs stricter validation,
because a partially parsed line would overwrite a valid row. A layout therefore declares the format
of every field, and each line is either parsed into a row or rejected with its first error.
"""

from __future__ import annotations

import dataclasses
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.arrays import prevent_inlining
from keyloom.functions.text import matches
from keyloom.runtime import repartition_small_input, materialize
from keyloom.sources.lines import LINE_COLUMNS, drop_headers


@dataclass(frozen=True)
class Field:
    """Validation and conversion rules for one CSV field.

    Attributes:
        convert: Converts the raw string (null if empty) to a typed value.
        pattern: Regex that the entire string must match; None accepts any string.
        fault: Reject reason reported when this field fails validation.
        required: Whether an empty field is an error instead of null.
        render: Serializes a typed value back to a string.
    """

    convert: Callable[[Column], Column]
    pattern: str | None
    fault: str
    required: bool = True
    render: Callable[[Column], Column] = lambda value: value.cast("string")

    def optional(self) -> Field:
        """Return a copy of this field that parses an empty string as null."""
        return dataclasses.replace(self, required=False)


def text(fault: str = "empty_key") -> Field:
    """Define a string field that accepts any text, without trimming."""
    return Field(lambda value: value, None, fault)


def integer(digits: int = 9, signed: bool = True, kind: str = "int") -> Field:
    """Define an integer field of at most ``digits`` ASCII digits."""
    sign = "-?" if signed else ""
    return Field(
        lambda value: value.try_cast(kind), f"{sign}[0-9]{{1,{digits}}}+", "bad_integer"
    )


def decimal(digits: int, kind: str, cut_to: str | None = None) -> Field:
    """Define a ``float`` or ``double`` field with at most ``digits`` digits before the point.

    ``cut_to`` is an integer type to truncate to, for integers written as decimals (``290.0``).
    """

    def convert(value: Column) -> Column:
        return value.try_cast(kind).try_cast(cut_to or kind)

    return Field(convert, rf"-?[0-9]{{1,{digits}}}+(?:\.[0-9]++)?+", "bad_decimal")


def text_list() -> Field:
    """Define a string array field formatted as ``['a', 'b''c']``."""

    def convert(value: Column) -> Column:
        elements = F.regexp_extract_all(value, F.lit(pattern), 0)
        return F.transform(elements, lambda element: _unquote(element, "'"))

    def render(elements: Column) -> Column:
        quoted = F.transform(elements, lambda element: _quote(element, "'"))
        return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))

    pattern = _quoted_pattern("'")
    return Field(
        convert, rf"\[(?:{pattern}(?:, *+{pattern})*+)?\]", "bad_list", render=render
    )


class ParseResult(NamedTuple):
    """The results of :meth:`CsvLayout.rows` and :meth:`CsvLayout.rejects` for the same input."""

    rows: DataFrame
    rejects: DataFrame


@dataclass(frozen=True)
class CsvLayout(ABC):
    """A CSV schema: the fields in positional order, and whether each file has a header."""

    fields: Mapping[str, Field]
    header: bool = False

    def rows(self, lines: DataFrame, strict: bool = False) -> DataFrame:
        """Parse the valid lines into typed rows.

        With ``strict``, an invalid line fails the job instead of being dropped.
        """
        is_valid = F.col("_good")
        if strict:
            error_message = F.format_string("bad line %d in %s: %s", *LINE_COLUMNS)
            is_valid = F.assert_true(is_valid, error_message).isNull()
        return (
            self._judged(self._body(lines))
            .filter(is_valid)
            .select(*_lineage_columns(lines), *self._values())
        )

    def rejects(self, lines: DataFrame) -> DataFrame:
        """Return the invalid lines with the ``reason`` and ``field_no`` of their first error.

        If the input has a per-file ``line_no``, it is reported as the ``line_id``.
        """
        invalid_df = self._judged(self._body(lines)).filter(~F.col("_good"))
        return _as_rejects(invalid_df.withColumn("_fault", self._first_fault()))

    def parse(self, lines: DataFrame) -> ParseResult:
        """Return both rows and rejects from a single materialized pass over the lines."""
        is_valid = F.col("_good")
        parsed = materialize(
            self._judged(self._body(lines)).select(
                *_lineage_columns(lines),
                is_valid,
                *self._values(),
                F.when(~is_valid, F.col("line")).alias("line"),
            )
        )
        # Compute error details only for the few invalid lines.
        invalid_df = self._judged(
            parsed.filter(~is_valid).select(*_lineage_columns(lines), "line")
        )
        rejects = _as_rejects(invalid_df.withColumn("_fault", self._first_fault()))
        return ParseResult(parsed.filter(is_valid).drop("_good", "line"), rejects)

    def _values(self) -> list[Column]:
        indexed_fields = enumerate(self.fields.items())
        return [
            field.convert(self._text_at(i)).alias(name)
            for i, (name, field) in indexed_fields
        ]

    def _body(self, lines: DataFrame) -> DataFrame:
        return repartition_small_input(drop_headers(lines) if self.header else lines)

    def _text_at(self, index: int) -> Column:
        return F.expr(f"nullif(get(_fields, {index}), '')")

    def _first_fault(self) -> Column:
        errors = self._line_faults()
        for i, field in enumerate(self.fields.values()):
            value = self._text_at(i)
            is_malformed = (
                ~matches(value, field.pattern) if field.pattern else F.lit(False)
            )
            is_invalid = F.when(value.isNull(), field.required).otherwise(is_malformed)
            errors.append(_fault(is_invalid, field.fault, F.lit(i + 1)))
        return F.coalesce(*errors)

    @abstractmethod
    def _judged(self, lines: DataFrame) -> DataFrame:
        """Add the raw field strings as ``_fields`` and a validity flag as ``_good``."""

    @abstractmethod
    def _line_faults(self) -> list[Column]:
        """Return line-level error expressions, which take precedence over field-level errors."""


class PlainCsv(CsvLayout):
    """CSV split on every comma. Quotes are literal characters and extra fields are ignored."""

    def _judged(self, lines: DataFrame) -> DataFrame:
        is_valid = prevent_inlining(F.col("line").rlike(self._line_pattern()))
        return lines.withColumn("_good", is_valid).withColumn(
            "_fields", F.split("line", ",")
        )

    def _line_faults(self) -> list[Column]:
        count = F.size("_fields")
        return [_fault(count < self._needed(), "too_few_fields", count + 1)]

    def _line_pattern(self) -> str:
        """Build one regex for the whole line, so that valid lines skip per-field validation."""
        parts = []
        for i, field in enumerate(self.fields.values()):
            pattern = f"(?:{field.pattern})" if field.pattern else "[^,]++"
            part = ("," if i else "") + (
                pattern if field.required else f"(?:{pattern}|)"
            )
            parts.append(part if i < self._needed() else rf"(?:{part}|\z)")
        return rf"\A{''.join(parts)}(?:,|\z)"

    def _needed(self) -> int:
        numbered_fields = enumerate(self.fields.values(), 1)
        return max(
            (field_no for field_no, field in numbered_fields if field.required),
            default=1,
        )


class QuotedCsv(CsvLayout):
    """CSV with an exact field count. Fields with commas or quotes must be fully double-quoted."""

    def line_of_row(self) -> Column:
        """Serialize a row to CSV, quoting only empty strings and values with commas or quotes."""

        def format_field(value: Column) -> Column:
            quoted = F.when(value.rlike(r'[,"]|\A\z'), _quote(value, '"'))
            return F.coalesce(quoted, value, F.lit(""))

        rendered_fields = (
            field.render(F.col(name)) for name, field in self.fields.items()
        )
        return F.concat_ws(",", *map(format_field, rendered_fields))

    def texts_of_line(self) -> Column:
        """Split ``line`` into unquoted fields, stopping at the first malformed one."""
        tokens = F.regexp_extract_all(
            F.concat("line", F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
        )
        return F.transform(tokens, lambda token: _unquote(token, '"'))

    def _judged(self, lines: DataFrame) -> DataFrame:
        tokenized_df = lines.withColumn(
            "_fields", prevent_inlining(self.texts_of_line())
        )
        return tokenized_df.withColumn("_good", self._first_fault().isNull())

    def _line_faults(self) -> list[Column]:
        count = F.size("_fields")
        expected_count = F.lit(len(self.fields))
        return [
            _fault(
                ~matches(F.col("line"), f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
                "bad_quoting",
                count + 1,
            ),
            _fault(count < expected_count, "too_few_fields", count + 1),
            _fault(count > expected_count, "too_many_fields", expected_count + 1),
        ]


def _lineage_columns(lines: DataFrame) -> list[str]:
    return [
        name for name in ("line_id", "file_name", "line_no") if name in lines.columns
    ]


def _as_rejects(invalid_df: DataFrame) -> DataFrame:
    line_id = F.col("line_no" if "line_no" in invalid_df.columns else "line_id")
    return invalid_df.withColumn("line_id", line_id).select(*LINE_COLUMNS, "_fault.*")


def _fault(condition: Column, reason: str, field_no: Column) -> Column:
    return F.when(
        condition, F.struct(F.lit(reason).alias("reason"), field_no.alias("field_no"))
    )


def _quoted_pattern(quote: str) -> str:
    """Build a regex for a quoted string whose inner quotes are escaped by doubling.

    Possessive quantifiers prevent a stack overflow on long input.
    """
    return f"{quote}[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+{quote}"


def _quote(value: Column, quote: str) -> Column:
    return F.concat(
        F.lit(quote), F.replace(value, F.lit(quote), F.lit(quote * 2)), F.lit(quote)
    )


def _unquote(value: Column, quote: str) -> Column:
    inner = F.substring(value, 2, F.length(value) - 2)
    unescaped = F.replace(inner, F.lit(quote * 2), F.lit(quote))
    return F.when(value.startswith(quote), unescaped).otherwise(value)


_FIELD_PATTERN = "(?:" + _quoted_pattern('"') + '|[^,"]*+)'
