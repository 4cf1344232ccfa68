"""Column-level feature expressions.

Every function returns a ``Column`` built from built-in Spark functions, so the work stays
inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_threshold(c: ColumnOrName, threshold: float, yes=1, no=0) -> Column:
    """``yes`` when the value is strictly above ``threshold``; ``no`` otherwise, null included."""
    return F.when(_col(c) > F.lit(threshold), F.lit(yes)).otherwise(F.lit(no))


def bucket_case(rules: Sequence[tuple[Column, object]], default) -> Column:
    """The value of the first rule whose predicate holds, else ``default`` (null fails a rule)."""
    expr = None
    for predicate, value in rules:
        expr = F.when(predicate, F.lit(value)) if expr is None else expr.when(predicate, F.lit(value))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def debit_bucket(c: ColumnOrName) -> Column:
    """1 for 5..6 debit transactions inclusive, 2 above 6, 3 otherwise (null included)."""
    x = _col(c)
    return bucket_case([(x.between(5, 6), 1), (x > 6, 2)], 3).cast("int")


def map_values(c: ColumnOrName, mapping: Mapping) -> Column:
    """Dictionary recode by exact match; unmapped values and null give null.

    The mapping becomes a literal map that Catalyst folds into the projection.
    """
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    x = _col(c)
    return F.when(x.isNotNull(), F.try_element_at(lookup, x))


def count_flags(cols: Iterable[ColumnOrName], truthy: str = "Yes") -> Column:
    """How many of ``cols`` equal ``truthy`` exactly; null counts as not equal."""
    terms = [F.when(_col(c) == F.lit(truthy), 1).otherwise(0) for c in cols]
    return reduce(lambda a, b: a + b, terms).cast("int")


def row_total(cols: Iterable[ColumnOrName]) -> Column:
    """Row sum with nulls as 0, truncated toward zero to a whole number."""
    terms = [F.coalesce(_col(c).cast("double"), F.lit(0.0)) for c in cols]
    return reduce(lambda a, b: a + b, terms).cast("long")


def share_of_total(c: ColumnOrName, total: ColumnOrName) -> Column:
    """Whole-percent share: ``trunc((value / total) * 100)``; 0 for a null value or zero total.

    The division happens before the multiplication, in double precision, so 29 of 100 gives 28.
    """
    ratio = F.try_divide(_col(c).cast("double"), _col(total).cast("double"))
    return F.coalesce((ratio * F.lit(100.0)).cast("long"), F.lit(0).cast("long"))


def nullable_total(cols: Iterable[ColumnOrName]) -> Column:
    """Row sum that is null when any member is null."""
    return reduce(lambda a, b: a + b, [_col(c).cast("double") for c in cols])


def share_fraction(c: ColumnOrName, total: ColumnOrName) -> Column:
    """``floor(value / total)``; 0 when the total is 0; null when either side is null."""
    t = _col(total).cast("double")
    return (
        F.when(t == 0, F.lit(0.0))
        .otherwise(F.floor(_col(c).cast("double") / t).cast("double"))
    )


def ratio_or_numerator(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den``, or ``num`` itself when ``den`` is 0; null when either is null."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d == 0, n).otherwise(n / d)


def parse_iso_date(c: ColumnOrName) -> Column:
    """ISO ``yyyy-mm-dd`` text to a date; any other text or null gives null."""
    x = _col(c)
    return F.when(
        x.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(x, "yyyy-MM-dd")
    )


def tenure_months(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Whole days from ``start`` to ``end`` divided by 30 (not calendar months)."""
    return F.datediff(_col(end), _col(start)) / F.lit(30.0)


def epoch_seconds(c: ColumnOrName) -> Column:
    """Seconds from 1970-01-01 UTC to midnight UTC of a date; independent of the session zone.

    The cast to long happens before multiplying so dates after 2038 do not overflow.
    """
    return F.unix_date(_col(c)).cast("long") * F.lit(86400).cast("long")


def clip_floor(c: ColumnOrName, floor: float) -> Column:
    """Values below ``floor`` become ``floor``; null stays null (unlike ``greatest``)."""
    x = _col(c)
    return F.when(x < F.lit(floor), F.lit(floor)).otherwise(x)


def cap_at(c: ColumnOrName, cap) -> Column:
    """Values above ``cap`` become ``cap``; null stays null; a null cap means no cap."""
    x = _col(c)
    cap_c = cap if isinstance(cap, Column) else F.lit(cap)
    return F.when(cap_c.isNotNull() & (x > cap_c), cap_c).otherwise(x)


def fill_midpoint(c: ColumnOrName, a: ColumnOrName, b: ColumnOrName) -> Column:
    """Keep the value, else ``(a + b) / 2`` (null when either is null)."""
    return F.coalesce(_col(c), (_col(a) + _col(b)) / F.lit(2.0))


def last_digit(c: ColumnOrName) -> Column:
    """Last character of the decimal form of an integer key (sign ignored)."""
    return F.substring(F.abs(_col(c)).cast("string"), -1, 1)
