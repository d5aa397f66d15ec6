"""Strict validation and parsing of CSV lines.

Spark's CSV reader is lenient: it accepts unclosed quotes, `1,200.5` and `2024-1-5`.
Billing data must not be silently coerced, so each line has to match a single regex that enforces
RFC 4180 quoting and the canonical format of each column's type. Only matching lines are split and
cast, and only non-matching lines are checked for a reject reason.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from remitlake.functions.labels import first_match

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_ANY_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

_DAY_OF_EVERY_YEAR = "|".join(
    (
        r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])",
        "(?:0[13-9]|1[0-2])-(?:29|30)",
        "(?:0[13578]|1[02])-31",
    )
)
_MULTIPLE_OF_FOUR = "(?:[02468][048]|[13579][26])"
_LEAP_YEAR = rf"(?:\d\d(?!00){_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_DATE = rf"(?!0000)(?:\d\d\d\d-(?:{_DAY_OF_EVERY_YEAR})|{_LEAP_YEAR}-02-29)"
_TYPE_PATTERNS = {
    "date": _DATE,
    "timestamp_ntz": _DATE + r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    "boolean": "(?i:true|false)",
    "decimal(12,4)": r"-?\d{1,8}(?:\.\d{1,4})?",
    "decimal(5,2)": r"-?\d{1,3}(?:\.\d{1,2})?",
}


class CsvLayout:
    """The schema of a CSV file: column types, optional maximum lengths (in code points) for string columns,
    and required non-string columns. The methods work on a batch or streaming DataFrame with a `line` column.
    """

    def __init__(
        self,
        columns: Mapping[str, str],
        max_lengths: Mapping[str, int] | None = None,
        required: Collection[str] = (),
    ):
        self.columns = columns
        self._patterns = [
            _build_field_pattern(
                data_type, (max_lengths or {}).get(name), name in required
            )
            for name, data_type in columns.items()
        ]

    def accepted(self, lines: DataFrame) -> DataFrame:
        """Return the well-formed records, parsed into typed columns."""
        return self.typed(lines.filter(self.is_record() & self._is_well_formed()))

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Return the malformed records, with their first validation error as `reject_reason`."""
        return lines.filter(self.is_record() & ~self._is_well_formed()).withColumn(
            "reject_reason", self.fault()
        )

    def is_record(self) -> Column:
        """Return a predicate that is false for headers and empty lines."""
        return ~col("line").isin("", ",".join(self.columns))

    def fault(self) -> Column:
        """Return a record's first validation error, or null if it is well formed."""
        wildcards = [_ANY_FIELD] * len(self.columns)
        checks = {
            "broken quoting": f"{_ANY_FIELD}(?:,{_ANY_FIELD})*+",
            "wrong field count": ",".join(wildcards),
        }
        for index, (name, pattern) in enumerate(
            zip(self.columns, self._patterns, strict=True)
        ):
            if pattern != _ANY_FIELD:
                error_type = (
                    "overlong" if self.columns[name] == "string" else "malformed"
                )
                checks[f"{error_type} {name}"] = ",".join(
                    [*wildcards[:index], pattern, *wildcards[index + 1 :]]
                )
        reason = first_match(
            ((~_line_matches(pattern), error) for error, pattern in checks.items()),
            "missing line",
        )
        return when(self._is_well_formed(), None).otherwise(reason)

    def typed(self, valid_lines: DataFrame) -> DataFrame:
        """Parse valid lines into typed columns. Empty fields, quoted or not, become null; values are not trimmed."""
        cast_exprs = (
            f"CAST(nullif(get(_fields, {index}), '') AS {data_type}) AS {name}"
            for index, (name, data_type) in enumerate(self.columns.items())
        )
        return valid_lines.withColumn("_fields", _fields(col("line"))).selectExpr(
            *valid_lines.columns, *cast_exprs
        )

    def _is_well_formed(self) -> Column:
        return _line_matches(",".join(self._patterns))


def _build_field_pattern(data_type: str, max_length: int | None, required: bool) -> str:
    if data_type != "string":
        type_pattern = _TYPE_PATTERNS[data_type]
        quantifier = "" if required else "?"
        return f'(?:{type_pattern}|"(?:{type_pattern}){quantifier}"){quantifier}'
    return (
        _ANY_FIELD
        if max_length is None
        else f'(?:"(?:[^"]|""){{0,{max_length}}}+"|[^",]{{0,{max_length}}}+)'
    )


def _line_matches(pattern: str) -> Column:
    return col("line").rlike(rf"\A{pattern}\z")


def _fields(line: Column) -> Column:
    """Split a well-formed line into an array of unquoted fields."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_ANY_FIELD}),"))
    # Strip the enclosing quotes and unescape doubled quotes.
    unquoted = transform(
        raw_fields, lambda field: regexp_replace(field, r'\A"|"(")|"\z', "$1")
    )
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))
