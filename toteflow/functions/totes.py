"""Column expressions for tote ids and weights."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    dayofmonth,
    lit,
    lpad,
    substr,
    substring,
    when,
)

from toteflow.config import CLASS_RULES, ClassRules
from toteflow.functions import ColumnOrName, as_column
from toteflow.functions.text import zero_pad

# Printed ids start with this prefix and abbreviate October to December as single letters.
ID_PREFIX = "D"
MONTH_LETTERS = {"10": "A", "11": "B", "12": "C"}


def raw_tote_id(
    day: ColumnOrName, store: ColumnOrName, box: ColumnOrName, category: ColumnOrName
) -> Column:
    """Build an id from month (2 digits), day (2), store (5), box (2) and category. Longer numbers widen the id."""
    month_and_day = lpad((F.month(day) * 100 + dayofmonth(day)).cast("string"), 4, "0")
    return concat(month_and_day, zero_pad(store, 5), zero_pad(box, 2), category)


def format_tote_id(raw_id: ColumnOrName) -> Column:
    """Format a raw id for the tote label: ``1004...`` becomes ``DA04...`` and ``0930...`` becomes ``D0930...``."""
    month = substring(raw_id, 1, 2)
    month_to_letter = create_map(
        *[lit(text) for pair in MONTH_LETTERS.items() for text in pair]
    )
    return concat(
        lit(ID_PREFIX), coalesce(month_to_letter[month], month), substr(raw_id, lit(3))
    )


def is_loose_shipment(tote_id: ColumnOrName, rules: ClassRules = CLASS_RULES) -> Column:
    """Check whether the goods ship without a crate, based on the category suffix of the tote id."""
    return as_column(tote_id).endswith(rules.loose_suffix)


def gross_weight(
    net_kg: ColumnOrName, tote_id: ColumnOrName, rules: ClassRules = CLASS_RULES
) -> Column:
    """Return the net weight plus the crate's tare weight, or just the net weight for loose shipments."""
    net_kg = as_column(net_kg)
    return when(is_loose_shipment(tote_id, rules), net_kg).otherwise(
        net_kg + lit(rules.tare_kg)
    )
