"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

USABLE_BAR_PREDICATE = "isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND volume IS NOT NULL"

VENDOR_ROWS = rf"""
SELECT *,
       CASE WHEN regexp_full_match(date, '\d{{4}}-\d\d-\d\d')
            THEN TRY_CAST(date AS DATE) END AS day,
       coalesce(symbol = requested_symbol AND day IS NOT NULL AND {USABLE_BAR_PREDICATE}, false) AS valid
FROM vendor_history
"""


def cents(amount: str) -> str:
    """Build SQL that rounds an amount to cents based on its exact binary value."""
    return f"printf('%.2f', {amount})::DOUBLE"


def scaled_cents(amount: str) -> str:
    """Build SQL that multiplies an amount by 100, rounds half to even and divides by 100."""
    return f"(printf('%.0f', ({amount}) * 100)::DOUBLE / 100)"


def finite_or_null(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def new_york_date(timestamp_expr: str) -> str:
    """Build SQL that converts a timestamp to a date in the New York time zone."""
    return f"timezone('America/New_York', {timestamp_expr})::DATE"
