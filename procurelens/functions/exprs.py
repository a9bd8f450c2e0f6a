"""Column expressions shared by the KPI, feature and report operators.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed exactly, as decimals: quantities below 10^14, prices with up to eight decimals.
_QUANTITY_TYPE = "decimal(14,0)"
_PRICE_TYPE = "decimal(20,8)"
AMOUNT_TYPE = "decimal(35,8)"

# Text shown for a missing percentage.
MISSING_TEXT = "—"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(d: str | Column) -> Column:
    """``YYYY-MM`` of a date; NULL stays NULL."""
    return F.date_format(col(d), "yyyy-MM")


def month_start(key: str | Column) -> Column:
    """First day of the month named by a ``YYYY-MM`` key."""
    return F.to_date(col(key), "yyyy-MM")


def transit_days(delivered: str | Column, shipped: str | Column) -> Column:
    """Days from shipping to delivery (negative when delivered first)."""
    return F.datediff(col(delivered), col(shipped))


def on_time_from_transit(transit: str | Column, lead_days: str | Column) -> Column:
    """1.0 when a shipment arrived within the lead time, else 0.0.

    ``delivered <= shipped + lead`` is ``transit <= lead``; any NULL gives 0.0.
    """
    return F.when(col(transit) <= col(lead_days), F.lit(1.0)).otherwise(F.lit(0.0))


def on_time_flag(delivered: str | Column, shipped: str | Column,
                 lead_days: str | Column) -> Column:
    """1.0 if delivered on or before shipped + lead days, else 0.0."""
    return on_time_from_transit(transit_days(delivered, shipped), lead_days)


def in_active_contract(contract_id: str | Column, order_date: str | Column,
                       start: str | Column, end: str | Column) -> Column:
    """1 when the order names a contract whose term (inclusive) holds its date.

    An unknown contract (NULL term) or any NULL in the test gives 0.
    """
    inside = col(contract_id).isNotNull() & col(order_date).between(col(start), col(end))
    return F.when(inside, F.lit(1)).otherwise(F.lit(0))


def order_value(qty: str | Column = "qty_ordered", price: str | Column = "unit_price") -> Column:
    """Unrounded ``qty * price`` as double; NULL when either is NULL."""
    return col(qty).cast("double") * col(price)


def exact_order_value(qty: str | Column = "qty_ordered",
                      price: str | Column = "unit_price") -> Column:
    """``qty * price`` as a decimal, for sums that do not depend on the order of rows."""
    return col(qty).cast(_QUANTITY_TYPE) * col(price).cast(_PRICE_TYPE)


def as_money(amount: str | Column) -> Column:
    """A decimal amount (e.g. an exact sum) as a double currency value."""
    return col(amount).cast("double")


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, NULL when ``den`` is 0 or NULL."""
    d = col(den)
    return F.when(d != 0, col(num).cast("double") / d.cast("double"))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, 0.0 when the divisor is 0 or NULL."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def clip_rate(x: str | Column, enabled: bool = True) -> Column:
    """Clamp to [0, 1]; NULL stays NULL."""
    c = col(x)
    if not enabled:
        return c
    return F.when(c < 0, F.lit(0.0)).when(c > 1, F.lit(1.0)).otherwise(c)


def percent_text(x: str | Column) -> Column:
    """``x * 100`` rounded half to even to one decimal, plus ``%``.

    The rounding works on the binary value (``rint``), as Python's and
    NumPy's formatting do; a missing value shows as an em dash.
    """
    c = col(x)
    tenths = F.rint(c * F.lit(100.0) * F.lit(10.0)) / F.lit(10.0)
    text = F.concat(tenths.cast("decimal(38,1)").cast("string"), F.lit("%"))
    return F.when(c.isNull(), F.lit(MISSING_TEXT)).otherwise(text)


def supplier_label(supplier_id: str | Column, name: str | Column) -> Column:
    """``"<id> — <name>"``; NULL when the name is NULL."""
    return F.concat(col(supplier_id).cast("string"), F.lit(" — "), col(name))
