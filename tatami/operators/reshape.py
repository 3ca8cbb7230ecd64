"""Wide slots to long rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_slots(log: DataFrame, slots: list[str], value_name: str,
                  ids: tuple[str, ...] = ("member_id", "date", "class")) -> DataFrame:
    """One row per log row and filled slot, with the slot's 1-based number.

    A slot is filled when it is not null (a single space is a value). A
    skill listed in two slots of one row gives two rows, and repeated log
    rows give repeated output rows; nothing is deduplicated. The expansion
    is a generator inside the scan's stage, so it adds no shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(k).alias("slot"), F.col(c).alias(value_name))
                      for k, c in enumerate(slots, start=1)])
    return (log.select(*ids, F.inline(pairs))
            .where(F.col(value_name).isNotNull()))
