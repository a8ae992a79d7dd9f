"""Column-level rules: dates, code repair and labels.

Each function maps Columns to a Column built only from ``pyspark.sql.functions``,
so the rules stay inside whole-stage codegen.
"""


from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as a decimal so totals and means are exact and do not
# depend on the order in which tasks combine partial sums.
MONEY = "decimal(38,10)"


def money_sum(c: Column | str) -> Column:
    """Exact, order-independent sum of an amount, as a double."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(MONEY)).cast("double")


def money_avg(c: Column | str) -> Column:
    """Order-independent mean of an amount: the exact sum, as a double,
    divided by the number of amounts."""
    c = F.col(c) if isinstance(c, str) else c
    return money_sum(c) / F.count(c)
