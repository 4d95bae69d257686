"""Text expressions: number rendering, CSV field splitting, blank tests and
Unicode-aware tag normalisation."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A relevance text counts only when it is an unsigned decimal, optionally with an
# exponent: it must start with a digit, so '.5', '-0.5', 'NaN' and '' fail.
NUMBER = r"^[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?$"

# A plain, optionally signed, integer.
INTEGER = r"^[+-]?[0-9]+$"

# A decimal such as '4', '4.0', '.5' or '3.5e0'.
DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# One CSV field with the comma before it: any mix of quoted spans and other text
# without commas ("" inside quotes reads as two spans that touch). A quote that is
# never closed protects the rest of the line. The possessive repeats match in a
# loop, so a field may be of any length. Matched over the line with a comma put in
# front, so every field's match is at least one character long and an empty
# field (even the first) is never skipped.
_CSV_FIELD = r',((?:[^,"]|"[^"]*+(?:"|$))*+)'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(c) -> Column:
    """A double as the JVM prints it: '4.0', '3.6875', '2.5E-4', '1.0E7'."""
    return _col(c).cast("string")


def is_blank(c) -> Column:
    """True for empty or white-space-only text."""
    return _col(c).rlike(r"^\s*$")


def csv_fields(c) -> Column:
    """Split a CSV line into its raw fields, respecting double quotes.

    Commas inside quoted spans do not split. Fields keep their quotes; see
    ``unquote``. An empty line gives one empty field, like any CSV reader.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), _col(c)), F.lit(_CSV_FIELD), 1)


def unquote(field: Column) -> Column:
    """Strip the quotes of a quoted field and turn '""' into '"'."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def csv_values(c) -> Column:
    """CSV fields with quotes removed and empty fields, quoted ones too, as NULL."""
    return F.transform(csv_fields(c), lambda f: F.nullif(unquote(f), F.lit("")))


def strip_space(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


@F.pandas_udf(T.StringType())
def _normalize_tag_text(values: pd.Series) -> pd.Series:
    normalised = values.str.normalize("NFC").str.lower().str.split().str.join(" ")
    return normalised.where(normalised.str.len() > 0, None)


def normalize_tag(c) -> Column:
    """Free-text tag key: Unicode NFC, lower case, trimmed, inner white space
    runs collapsed to one space; NULL when nothing is left.

    Spark has no Unicode normalisation function, so this one step runs as an
    Arrow-batched pandas UDF.
    """
    return _normalize_tag_text(_col(c))
