"""Building blocks of the expected-result SQL (DuckDB dialect) that states what jobs return.

Money is handled in integer cents and rounded half-up (away from zero) with
integer division, so the statements are exact whatever the engine's decimal
division does.
"""

from __future__ import annotations


def latest(table: str) -> str:
    """Latest version per id of a change extract."""
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)"


def div_half_up(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half away from zero; ``den`` must be positive."""
    return (f"(CASE WHEN ({num}) >= 0 THEN (2 * ({num}) + ({den})) // (2 * ({den})) "
            f"ELSE -((2 * (-({num})) + ({den})) // (2 * ({den}))) END)")


def units(x: str, scale: int) -> str:
    """Exact integer of a decimal scaled by ``10**scale``."""
    return f"CAST(round(({x}) * {10 ** scale}) AS HUGEINT)"


def from_units(x: str, scale: int, precision: int) -> str:
    """Integer of ``10**-scale`` units back to ``decimal(precision, scale)``."""
    return f"CAST(CAST({x} AS DECIMAL(38,0)) * {1 / 10 ** scale:.{scale}f} AS DECIMAL({precision},{scale}))"


def cents_ratio(num_cents: str, den: str, precision: int = 15) -> str:
    """``num / den`` (num in cents, den a positive integer) rounded half-up to cents."""
    return from_units(div_half_up(num_cents, den), 2, precision)


def ratio(num: str, den: str, scale: int, precision: int = 10) -> str:
    """Non-negative integer ratio rounded half-up to ``scale`` places; null when ``den`` is 0."""
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"{from_units(div_half_up(f'({num}) * {10 ** scale}', den), scale, precision)} END)")


def simple_interest(p: str = "principal_amount", r: str = "interest_rate", n: str = "term_months") -> str:
    """``p * r * n / 1200`` rounded half-up to cents, exactly."""
    return cents_ratio(f"{units(p, 2)} * {units(r, 2)} * ({n})", "120000")


def date_key(*cols: str) -> str:
    parts = ", ".join(f"CAST(strftime({c}, '%Y%m%d') AS INTEGER)" for c in cols)
    return f"coalesce({parts}, 19700101)"


def clean(c: str) -> str:
    return f"lower(trim({c}))"


LOAN_STATUS_LIST = "('active', 'paid_off', 'defaulted', 'cancelled', 'pending', 'approved', 'rejected', 'withdrawn')"


def fx_snapshot(as_of: str = "2025-12-31") -> str:
    """``code, rate`` of the fx series at its latest date on or before ``as_of``."""
    return (
        "(SELECT code, max(rate) AS rate FROM market_rates WHERE series = 'fx' AND base_currency = 'USD' "
        "AND effective_date = (SELECT max(effective_date) FROM market_rates WHERE series = 'fx' "
        f"AND base_currency = 'USD' AND effective_date <= DATE '{as_of}') GROUP BY code)"
    )


def usd(amount: str, rate: str) -> str:
    """``round(amount / rate, 2)``, the amount unchanged when the rate is null, 0 or 1."""
    return (f"(CASE WHEN {rate} IS NULL OR {rate} = 0 OR {rate} = 1 THEN {amount} ELSE "
            f"{cents_ratio(f'{units(amount, 2)} * 1000000', units(rate, 6))} END)")
