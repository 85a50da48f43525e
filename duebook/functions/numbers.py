"""Column expressions for numeric strings beyond the range or precision of any numeric type."""

from __future__ import annotations

from pyspark.sql import Column

from duebook.functions.binding import let

# Captures sign, integer part, fraction and exponent. Exponents over five digits are not expanded.
_SCIENTIFIC_PATTERN = (
    r"\A\s*(?:(-)|\+?)(?=\.?\d)(\d*+)\.?(\d*+)[eE]([-+]?0*\d{1,5})\s*\z"
)

# Zero-pad both sides, insert the decimal point, then strip leading zeros and any trailing point.
_EXPAND_EXPONENT_SQL = rf"""
number -> CASE WHEN number RLIKE r'{_SCIENTIFIC_PATTERN}' THEN
    transform(array(split(regexp_replace(number, r'{_SCIENTIFIC_PATTERN}', '$1 $2 $3 $4'), ' ')), part ->
        part[0] || regexp_replace(
            overlay(
                '0' || repeat('0', -int(part[3])) || part[1] || part[2]
                    || repeat('0', int(part[3]) - length(part[2])),
                '.', length(part[1]) + greatest(int(part[3]), 0) + 2, 0
            ),
            r'\A0+(?=\d)|\.\z', ''
        )
    )[0]
ELSE number END
"""

# Increment a digit string of any length: trailing nines become zeros and carry into the next digit.
_LENGTH_BEFORE_NINES_SQL = "length(trim(TRAILING '9' FROM digits))"
_INCREMENT_DIGITS_SQL = f"""
digits -> trim(LEADING '0' FROM left(digits, {_LENGTH_BEFORE_NINES_SQL} - 1)
    || translate(substr(digits, {_LENGTH_BEFORE_NINES_SQL}), '0123456789', '1234567890'))
"""

# Only the first decimal place matters. Truncating the rest avoids double rounding from the cast.
_ROUND_TO_INTEGER_SQL = rf"""
written -> coalesce(
    if(length(written) <= 18, string(round(try_cast(written AS decimal(38, 18)))), NULL),
    transform(transform(array(written), {_EXPAND_EXPONENT_SQL}), plain -> coalesce(
        string(round(try_cast(regexp_replace(plain, r'(\.\d)\d+', '$1') AS decimal(38, 1)))),
        CASE WHEN plain RLIKE r'\A\s*[-+]?\d++\.[5-9]\d*+\s*\z' THEN regexp_extract(plain, '-', 0)
            || transform(array('0' || regexp_substr(plain, r'\d+')), {_INCREMENT_DIGITS_SQL})[0] END,
        regexp_substr(trim(plain), r'\A[-+]?\d++(?:[.\d]*[eE]\+?\d++)?(?=\.?\d*\z)')
    ))[0]
)
"""


def without_exponent(number: Column) -> Column:
    """Expand scientific notation to a plain decimal, keeping all digits. Other text is unchanged."""
    return let(number, _EXPAND_EXPONENT_SQL)


def whole_number(number: Column) -> Column:
    """Round a numeric string half away from zero to an integer string; null if not numeric."""
    return let(number, _ROUND_TO_INTEGER_SQL)
