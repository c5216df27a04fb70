"""Exact sums of monetary amounts stored as doubles.

Each amount is interpreted as its printed decimal value. Summing doubles would make the last cent
depend on row order, no single decimal type holds both large amounts and all 17 digits of small
ones, and summing decimals is about ten times slower than summing integers. Amounts are therefore
split into limbs (fixed-width digit groups) that are summed as integers, each with headroom for
hundreds of billions of rows. Amounts too small for the last limb (under 1e-32) form a residual,
stored as ``dust``. It can only break a rounding tie, and is summed as a double.

The sums are built as SQL strings, so that SQL statements and DataFrames share one definition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

# Digits per limb, most significant first. The first four limbs hold whole cents.
LIMB_DIGITS = (8, 9, 6, 6, 6, 8, 8, 8)
CENT_LIMBS = 4
# An exact sum holds the residual and two integers: coarse (first five limbs) and fine (last three).
COARSE_LIMBS = 5

_PARTS = ("coarse", "fine", "dust")
_PLACES = 2 + sum(LIMB_DIGITS[CENT_LIMBS:])
_COARSE_PLACES = 2 + sum(LIMB_DIGITS[CENT_LIMBS:COARSE_LIMBS])
_LOW_CENTS = 10 ** LIMB_DIGITS[CENT_LIMBS - 1]


def exact_sum(col_name: str) -> Column:
    """Aggregate a column into an unrounded sum, treating nulls, NaN and infinities as 0.

    Use ``add_exact`` to merge these sums and ``to_cents`` to round them. An amount of 1e27 or
    more raises a decimal overflow error.
    """
    return struct(
        *(expr(sql).alias(part) for part, sql in zip(_PARTS, _part_sums(col_name)))
    )


def add_exact(col_name: str) -> Column:
    """Aggregate a column of exact sums into a single exact sum."""
    return struct(*(sum_or_zero(col(col_name)[part]).alias(part) for part in _PARTS))


def money_sum(col_name: str) -> Column:
    """Combine ``exact_sum`` and ``as_money`` in one aggregate. Whole cents skip decimal math."""
    return expr(money_sum_sql(col_name))


def money_sum_sql(col_name: str) -> str:
    """Return ``money_sum`` as a SQL expression string."""
    sums = _limb_sums(col_name)
    high, low = sums[CENT_LIMBS - 2 : CENT_LIMBS]
    use_fast_path = (
        f"{sums[0]} IS NULL AND abs({high}) + abs({low}) / {_LOW_CENTS} < 9e9"
    )
    rounded = _round_to_cents_sql(*_part_sums(col_name))
    return (
        f"if({use_fast_path}, ({high} * {_LOW_CENTS} + {low}) / 100, double({rounded}))"
    )


def cents_sum(col_name: str) -> Column:
    """Combine ``exact_sum`` and ``to_cents`` in one aggregate."""
    return expr(_round_to_cents_sql(*_part_sums(col_name)))


def to_cents(col_name: str) -> Column:
    """Convert exact sums to decimals rounded to cents, rounding half away from zero."""
    return expr(_round_to_cents_sql(*(f"`{col_name}`.{part}" for part in _PARTS)))


def as_money(col_name: str) -> Column:
    """Convert exact sums to doubles rounded to cents, the format used in published tables."""
    return to_cents(col_name).cast("double")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def _limb_sums(col_name: str) -> list[str]:
    """Build the SQL sum of each limb, which is null if no amount contributes to that limb.

    Most amounts are whole cents that fit in two limbs and take an arithmetic fast path. Only the
    rest are split by string formatting.
    """
    amount = f"`{col_name}`"
    magnitude = f"abs({amount})"
    cents = f"rint({amount} * 100)"
    use_fast_path = f"{magnitude} < 1e10 AND {cents} / 100 = {amount}"
    fast_path_cents = f"if({use_fast_path}, bigint({cents}), NULL)"

    int_digits = sum(LIMB_DIGITS) - _PLACES
    range_checked = f"if({magnitude} < 1e{int_digits}, {magnitude}, cast({magnitude} AS decimal({int_digits}, 0)))"
    format_spec = f"%0{sum(LIMB_DIGITS) + 1}.{_PLACES}f"
    formatted = f"replace(format_string('{format_spec}', {range_checked}), '.')"
    has_digits = f"{magnitude} >= 1e-{_PLACES} AND {magnitude} < double('inf')"
    digits = f"if(NOT ({use_fast_path}) AND {has_digits}, {formatted}, NULL)"

    limbs = [
        f"bigint(substring({digits}, {sum(LIMB_DIGITS[:limb]) + 1}, {width}))"
        f" * if({amount} < 0, -1, 1)"
        for limb, width in enumerate(LIMB_DIGITS)
    ]
    for limb, operator in {CENT_LIMBS - 2: "div", CENT_LIMBS - 1: "%"}.items():
        limbs[limb] = (
            f"coalesce({fast_path_cents} {operator} {_LOW_CENTS}, {limbs[limb]})"
        )
    return [f"sum({limb})" for limb in limbs]


def _part_sums(col_name: str) -> tuple[str, str, str]:
    sums = _limb_sums(col_name)

    def combine_limbs(start: int, end: int) -> str:
        shifts = {limb: sum(LIMB_DIGITS[limb + 1 : end]) for limb in range(start, end)}
        terms = (
            f"coalesce({sums[limb]}, 0) * {10**shift}BD"
            for limb, shift in shifts.items()
        )
        return f"({' + '.join(terms)})"

    residual = f"coalesce(sum(if(abs(`{col_name}`) < 1e-{_PLACES}, double(`{col_name}`), NULL)), 0)"
    return (
        combine_limbs(0, COARSE_LIMBS),
        combine_limbs(COARSE_LIMBS, len(sums)),
        residual,
    )


def _round_to_cents_sql(coarse: str, fine: str, residual: str) -> str:
    """Build SQL that rounds an exact sum to cents.

    The remainder after carrying from the fine part can only break a tie, so only its sign is used.
    """
    carry_base = f"{10 ** (_PLACES - _COARSE_PLACES)}BD"
    remainder = f"{fine} % {carry_base} + {residual} * 1e{_PLACES}"
    unscaled = f"({coarse} + {fine} div {carry_base}) * 10 + int(sign({remainder}))"
    rounded = f"round({unscaled}, {1 - _COARSE_PLACES}) * 1e-{_COARSE_PLACES + 1}BD"
    return f"cast({rounded} AS decimal(31, 2))"
