"""The popularity score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default weights of recent clicks and all-time ordered units in the score.
DEFAULT_CLICK_WEIGHT = 0.7
DEFAULT_ORDER_WEIGHT = 0.3


def weighted_score(clicks: Column | str = "click_count", orders: Column | str = "total_orders",
                   click_weight: float = DEFAULT_CLICK_WEIGHT,
                   order_weight: float = DEFAULT_ORDER_WEIGHT) -> Column:
    """``click_weight * clicks + order_weight * orders`` in double precision.

    Literals are passed as doubles (not SQL decimals) so scores compare as
    they do in any double-based consumer: 7 clicks give 4.8999999999999995,
    while 4 clicks and 7 units give 4.9.
    """
    c = F.col(clicks) if isinstance(clicks, str) else clicks
    o = F.col(orders) if isinstance(orders, str) else orders
    return (F.lit(float(click_weight)) * c.cast("double")
            + F.lit(float(order_weight)) * o.cast("double"))
