"""SQL expressions for parsing CSV lines and inferring field types."""

from lendloom.functions.sql import literal

# Field values treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "null", "None", "NaN")

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|-?inf)\z"
)

# One RFC 4180 field. Possessive quantifiers keep matching linear on lines of any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line: str) -> str:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = (
        f"regexp_extract_all(concat(',', {line}), {literal(f',({_FIELD_PATTERN})')}, 1)"
    )
    unquoted = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {line} RLIKE {literal(_VALID_LINE_PATTERN)}
        THEN transform({raw_fields}, field -> if(startswith(field, '"'), {unquoted}, field))
    END"""


def quote_parity(line: str) -> str:
    """Return 1 if a line has an odd number of double quotes, else 0."""
    return f"""(octet_length({line}) - octet_length(replace({line}, '"'))) % 2"""


def present(field: str) -> str:
    """Replace missing-value tokens with null."""
    return f"CASE WHEN {field} NOT IN ({', '.join(map(literal, MISSING_TOKENS))}) THEN {field} END"


def as_integer(field: str) -> str:
    """Cast optionally signed digits to bigint. Other input or 64-bit overflow yields null."""
    return f"CASE WHEN {field} RLIKE {literal(_INTEGER_PATTERN)} THEN try_cast({field} AS bigint) END"


def is_decimal(field: str) -> str:
    """Check whether the field is a decimal number (with an optional exponent) or an infinity."""
    return f"({field} RLIKE {literal(_DECIMAL_PATTERN)})"


def type_level(field: str) -> str:
    """Return the field's narrowest type level: 0 bigint, 1 double, 2 string; null if it is null."""
    return f"""CASE
        WHEN {as_integer(field)} IS NOT NULL THEN 0
        WHEN {is_decimal(field)} THEN 1
        WHEN {field} IS NOT NULL THEN 2
    END"""


def inferred_type(max_type_level: str, missing_count: str) -> str:
    """Infer a column's type from its max ``type_level``. Integers with nulls widen to double."""
    return f"""CASE
        WHEN {max_type_level} = 0 AND {missing_count} = 0 THEN 'bigint'
        WHEN {max_type_level} = 2 THEN 'string'
        ELSE 'double'
    END"""
