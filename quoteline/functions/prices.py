"""Price expressions: exact cent rounding, 32-bit float widening and repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant 2**27 + 1, used to split a double into two
# halves whose products with 100 are exact.
_SPLITTER = 134217729.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a number that is neither NaN nor infinite; null stays null."""
    c = _col(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def is_positive_price(c) -> Column:
    """The ingest's validity rule: not null and above zero.

    Spark orders NaN above every number, so NaN and +Infinity pass, as they
    did in the original job.
    """
    c = _col(c)
    return c.isNotNull() & (c > F.lit(0.0))


def widen_float32(c) -> Column:
    """A 32-bit float as the double of exactly the same value."""
    return _col(c).cast("double")


def round_cents(c) -> Column:
    """Round a double to cents by its exact binary value, exact ties to even.

    This is what Python's ``round(x, 2)`` does: 2.675 (stored just below)
    gives 2.67, 0.125 gives 0.12. Spark's ``round`` and ``bround`` work on
    the decimal text of the double and disagree on such values.

    ``y = x * 100`` is rounded; Dekker's exact product gives the rounding
    error ``err`` of that multiplication, so ``x * 100 == y + err`` exactly.
    Only when ``y`` lies exactly halfway between two integers does ``err``
    decide the side; otherwise ``rint`` (ties to even) is already right.
    NaN, infinities, null and values too large to have cents pass through.
    """
    x = _col(c).cast("double")
    y = x * F.lit(100.0)
    split = x * F.lit(_SPLITTER)
    hi = split - (split - x)
    lo = x - hi
    err = (hi * F.lit(100.0) - y) + lo * F.lit(100.0)
    nearest = F.rint(y)
    is_tie = F.abs(y - nearest) == F.lit(0.5)
    corrected = F.when(is_tie & (err != F.lit(0.0)), y + F.signum(err) * F.lit(0.5)).otherwise(nearest)
    rounded = corrected / F.lit(100.0)
    return F.when(is_finite(x) & (F.abs(x) < F.lit(1e15)), rounded).otherwise(x)


# Decimal places tried, fewest first, when looking for the shortest decimal
# that identifies a 32-bit float. Prices never need more than twelve.
_REPAIR_SCALES = tuple(range(0, 13))


def repair_float32_noise(c) -> Column:
    """Undo 32-bit float noise: 19.40999984741211 becomes 19.41.

    A finite double that equals some 32-bit float is replaced by the double
    nearest to the shortest decimal that identifies that float; any other
    value is returned unchanged. The repair is idempotent. Among decimals of
    the fewest places, the nearest to the float wins, an exact tie going to
    the even last digit (16384.0625 gives 16384.062).
    """
    x = _col(c).cast("double")
    as_float = x.cast("float")
    exact_float = is_finite(x) & (as_float.cast("double") == x)
    shortest = F.coalesce(
        *[
            F.when(F.bround(x, s).cast("float") == as_float, F.bround(x, s))
            for s in _REPAIR_SCALES
        ],
        as_float.cast("string").cast("double"),
    )
    return F.when(exact_float, shortest).otherwise(x)
