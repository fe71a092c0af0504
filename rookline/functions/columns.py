"""Column -> Column helpers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECONDS_PER_DAY = 86400

# Capture epoch embedded in a landed stats file name: stats_batch_<epoch>.json.
_FILE_EPOCH_PATTERN = r"_([0-9]+)\.json$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def country_code(url: Column | str) -> Column:
    """The text after the last '/', the whole text without one, null for null.

    'https://x/country/US' -> 'US', 'https://x/country/' -> '', 'US' -> 'US'.
    """
    return F.substring_index(_col(url), "/", -1)


def utc_date(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value, whatever the session zone.

    Floor division keeps negative epochs on the right day (-1 -> 1969-12-31).
    Values outside the date range give null instead of failing.
    """
    s = _col(epoch_seconds)
    # The numerator is an exact multiple of a day, so the quotient is exact.
    days = (s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY
    return F.date_from_unix_date(days.try_cast(T.IntegerType()))


def utc_day_start(epoch_seconds: Column | str) -> Column:
    """Epoch seconds of the UTC midnight at or before the given epoch second."""
    s = _col(epoch_seconds)
    return s - F.pmod(s, F.lit(SECONDS_PER_DAY))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp (the fraction is dropped)."""
    return F.unix_seconds(_col(ts))


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def file_epoch(source_file: Column | str) -> Column:
    """Epoch digits between the last '_' and '.json' in a landed file name."""
    digits = F.regexp_extract(_col(source_file), _FILE_EPOCH_PATTERN, 1)
    return F.when(digits != "", digits.try_cast(T.LongType()))


def snapshot_time(snapshot_ts: Column | str = "snapshot_ts", source_file: Column | str = "source_file") -> Column:
    """Capture time of a stats snapshot: snapshot_ts, else the file-name epoch."""
    return F.coalesce(_col(snapshot_ts), file_epoch(source_file))


def round_half_up(c: Column | str, scale: int = 1) -> Column:
    """Round half away from zero (Spark's round, not bround): 2450.25 -> 2450.3."""
    return F.round(_col(c), scale)


def mode_leaf(mode: str, path: str) -> Column:
    """A nested leaf of a game-mode struct, e.g. ('blitz', 'last.rating').

    A null mode struct or a null inner struct gives null.
    """
    return F.col(f"chess_{mode}.{path}")


def build_url(base: str, key: Column | str, suffix: str = "") -> Column:
    """Insert a key into an endpoint, unescaped and unchanged."""
    parts = [F.lit(base), _col(key)]
    if suffix:
        parts.append(F.lit(suffix))
    return F.concat(*parts)


def strip_whitespace(text: Column | str) -> Column:
    """The text without leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def is_json_object(body: Column | str) -> Column:
    """True when the text, trimmed, is one complete JSON object and nothing else.

    The text is parsed as the only element of an array, so trailing text, a second
    object or a missing brace makes the array invalid or longer than one.
    """
    trimmed = strip_whitespace(body)
    inside = F.from_json(F.concat(F.lit("["), trimmed, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(inside) == 1) & trimmed.startswith("{") & F.json_object_keys(trimmed).isNotNull(), F.lit(False))


def parse_json(body: Column | str, schema: T.StructType) -> Column:
    """Parse JSON text with a declared schema.

    A field whose value does not fit its declared type is null on its own; the
    other fields of the record are kept. A string field takes only JSON strings,
    not the text of a number, a boolean or an object. Of a name that an object
    repeats, the last value counts.
    """
    text = strip_whitespace(body)
    parsed = F.from_json(text, schema, {"mode": "PERMISSIVE"})
    strings = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    if strings:
        typed = F.from_json(text, T.StructType([T.StructField(name, T.VariantType()) for name in strings]))
        for name in strings:
            parsed = parsed.withField(name, F.when(F.schema_of_variant(typed[name]) == "STRING", parsed[name]))
    return parsed


def encode_json(columns: Iterable[str]) -> Column:
    """Serialise columns as a JSON object, writing null values as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def is_blank(c: Column | str) -> Column:
    """Null or the empty string (a string of spaces is not blank)."""
    c = _col(c)
    return c.isNull() | (c == "")
