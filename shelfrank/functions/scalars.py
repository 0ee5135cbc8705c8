"""SQL expression builders for numbers, strings and TIMESTAMP_NTZ values."""

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def double_literal(value: float) -> str:
    """Build a double literal. Spark would parse a bare `0.1` as a decimal."""
    return f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Build a string literal. Dollar signs are also escaped to prevent Spark's `${...}` variable substitution."""
    return "'{}'".format(
        value.translate({ord(char): f"\\u{ord(char):04x}" for char in "\\'$"})
    )


def is_finite(expr: str) -> str:
    """Test whether `expr` is finite. Never true for null, NaN or infinity."""
    return f"abs({expr}) < double('inf')"


def to_fixed_point(expr: str, decimals: int) -> str:
    """Convert `expr` to a fixed-point comparison key with `decimals` places, rounding half away from zero.

    This sorts like `round(expr, decimals)` but avoids allocating a BigDecimal per row.
    """
    scaled = f"({expr}) * 1e{decimals}"
    return f"IF(abs({scaled}) < 1e15, signum({expr}) * floor(abs({scaled}) + 0.5D), {scaled})"


def meets_threshold(expr: str, threshold: float, decimals: int) -> str:
    """Test whether `expr`, rounded to `decimals`, is at least `threshold`. False for NaN."""
    return f"(NOT isnan({expr}) AND {to_fixed_point(expr, decimals)} / 1e{decimals} >= {double_literal(threshold)})"


def epoch_micros(timestamp: str) -> str:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch, regardless of the session time zone."""
    seconds = (
        f"CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(18, 6))"
    )
    return f"CAST({seconds} * {MICROS_PER_SECOND} AS BIGINT)"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour. `date_trunc` would convert through the session time zone."""
    return f"make_timestamp_ntz(year({timestamp}), month({timestamp}), day({timestamp}), hour({timestamp}), 0, 0)"


def floor_div(expr: str, divisor: int) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"((({expr}) - pmod({expr}, {divisor})) DIV {divisor})"
