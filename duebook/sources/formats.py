"""Storage formats, defined as options shared by Spark's reader and writer."""

from __future__ import annotations

from collections.abc import Mapping

Format = Mapping[str, str]

PARQUET: Format = {"format": "parquet"}

# A single string column, one row per line.
TEXT: Format = {"format": "text"}

# UTF-8 CSV with a header, configured to round-trip values. Quotes are doubled as in RFC 4180, and
# whitespace and line breaks are preserved. Empty fields are read back as null.
CSV: Format = {
    "format": "csv",
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
