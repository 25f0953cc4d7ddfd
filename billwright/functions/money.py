"""Exact arithmetic. Amounts stay decimal, and only final means and ratios are cast to double."""


def round_to_cents(amount: str) -> str:
    """Round an invoice-level amount to cents, with ties away from zero (``HALF_UP``)."""
    return f"CAST({amount} AS DECIMAL(18, 2))"


def total_usd(amount: str) -> str:
    """Cast an amount to the wider decimal type used for totals across invoices."""
    return f"CAST({amount} AS DECIMAL(28, 2))"


def sum_or_zero(amount: str) -> str:
    """Sum an amount, returning 0 for empty or all-null input."""
    return total_usd(f"coalesce(sum({amount}), 0)")


def ratio(numerator: str, divisor: str) -> str:
    """Divide amounts or counts, returning a double, or null if the divisor is not positive.

    Both operands are scaled to whole cents, which doubles represent exactly. Equal fractions
    therefore give equal doubles, so ranking by the result has no spurious ties or differences.
    """
    return (
        f"CASE WHEN ({divisor}) > 0 "
        f"THEN CAST(({numerator}) * 100 AS DOUBLE) / CAST(({divisor}) * 100 AS DOUBLE) END"
    )


def percent(numerator: str, divisor: str) -> str:
    """Return :func:`ratio` as a percentage."""
    return ratio(f"({numerator}) * 100", divisor)


def rounded_percent(numerator: str, divisor: str, scale: int) -> str:
    """Return a percentage rounded once (``HALF_UP``), or null if the divisor is not positive.

    Decimal division rounds implicitly, and double rounding can push the result across a threshold.
    To keep the division exact, the dividend is first reduced to an integer multiple of the divisor.
    """
    num = f"CAST({numerator} AS DECIMAL(38, 6))"
    denom = f"CAST({divisor} AS DECIMAL(38, 6))"
    shifted = f"(abs({num}) * {200 * 10**scale} + {denom})"
    magnitude = f"({shifted} - {shifted} % (2 * {denom})) / ({2 * 10**scale} * {denom})"
    signed = f"IF({num} < 0, -1, 1) * {magnitude}"
    return f"CASE WHEN {denom} > 0 THEN CAST({signed} AS DECIMAL(28, {scale})) END"


def wide_sum(value: str) -> str:
    """Return the exact sum of a bigint column as a decimal, even if it would overflow a bigint.

    The high and low bits are summed as plain bigints, which is much faster than a decimal sum.
    """
    high = f"sum(shiftright({value}, 20))"
    low = f"sum(({value}) & {2**20 - 1})"
    return f"CAST(CAST({high} AS DECIMAL(19, 0)) * {2**20} + {low} AS DECIMAL(22, 0))"
