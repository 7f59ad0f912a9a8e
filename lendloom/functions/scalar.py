"""Scalar SQL expressions whose arithmetic yields null instead of NaN or infinity."""

DAYS_PER_YEAR = 365.25

# Characters replaced with underscores when normalizing a status label.
LABEL_SEPARATORS = " -/"


def is_finite(value: str) -> str:
    """Check that the value is neither NaN nor infinite."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs(double({value})) < double('inf')"


def finite_or_null(value: str) -> str:
    """Cast the value to double, replacing NaN and infinities with null."""
    return f"if({is_finite(value)}, double({value}), NULL)"


def ratio(numerator: str, divisor: str) -> str:
    """Return the quotient, or null if an operand is missing or the divisor is zero."""
    return finite_or_null(f"try_divide(double({numerator}), {finite_or_null(divisor)})")


def difference(left: str, right: str) -> str:
    """Return ``left`` minus ``right``, or null if an operand is missing."""
    return finite_or_null(f"double({left}) - double({right})")


def product(*factors: str) -> str:
    """Return the product, or null if any factor is missing."""
    return finite_or_null(" * ".join(f"double({factor})" for factor in factors))


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def null_above(value: str, limit: int) -> str:
    """Replace values above ``limit`` with null."""
    return f"CASE WHEN {value} <= {limit} THEN {value} END"


def years_ago(day_offset: str) -> str:
    """Convert a day offset (negative for past dates) to elapsed years."""
    return finite_or_null(f"-double({day_offset}) / {DAYS_PER_YEAR}D")


def normalize_status(status: str, case: str = "lower") -> str:
    """Normalize a status to ``'lower'`` or ``'upper'`` snake case so spelling variants match."""
    label = f"{case}(string({status}))"
    for separator in LABEL_SEPARATORS:
        label = f"replace({label}, '{separator}', '_')"
    return label
