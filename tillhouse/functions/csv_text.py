"""Column expressions for parsing the CSV dialect of sales files.

Fields are separated by commas and records by LF or CRLF. A field that starts with a double quote
may contain commas, line breaks and doubled quotes. Other quotes and all backslashes are literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import FEED_FIELDS

# Possessive quantifiers keep matching linear and avoid stack overflows on long input.
_OPEN_QUOTE = r'"(?:[^"]+|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTE}"?+)?+(?:[^,\r\n]+|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
# A quoted field is a sequence of quoted runs; each boundary between two runs is an escaped quote.
_QUOTED_RUN = r'\G"([^"]*)"?(?=("?))'


def split_records(text: Column | str) -> Column:
    """Split file contents into records, header first, dropping line endings and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def first_record(text: Column | str) -> Column:
    """Return the header record, or an empty string if the file has no records."""
    return F.regexp_extract(text, _RECORD, 0)


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving their quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), raw_fields).otherwise(F.split(record, ","))


def field_value(field: Column) -> Column:
    """Unquote a raw field, returning null if it is empty.

    Malformed quoting is tolerated: a closing quote may be missing or followed by more text.
    """
    unquoted = F.regexp_replace(field, _QUOTED_RUN, "$1$2")
    is_empty = field.isin("", '"', '""')
    return F.when(is_empty, None).when(field.startswith('"'), unquoted).otherwise(field)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(rf"\A(?:{_FIELD},)*+{_OPEN_QUOTE}\z")


def column_names(header: Column) -> Column:
    """Parse a header record into column names."""
    return F.transform(split_fields(header), field_value)


def field_positions(names: Column) -> Column:
    """Return the index of each feed field in `names`, using the last occurrence of duplicates.

    A missing field gets the index just past the end.
    """
    reverse = F.reverse(names)
    return F.array(
        *(F.size(names) - F.array_position(reverse, field) for field in FEED_FIELDS)
    )


def missing_fields(names: Column) -> Column:
    """Return the feed fields missing from `names` as a comma-separated string."""
    return F.array_join(F.array_except(F.lit(list(FEED_FIELDS)), names), ",")
