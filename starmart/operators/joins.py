"""Join helpers that keep the fact's grain and broadcast only bounded sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

# Largest dimension side, in rows, that is broadcast to every executor.
# Roll-ups keyed by state, month or date stay far below it; past it the join
# falls back to a shuffle join that adaptive execution can split on skew.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else leave it to a shuffle join.

    At most ``max_rows + 1`` rows of the side are computed once and checkpointed
    to the shared checkpoint folder. If that is all of them, the checkpointed
    rows are broadcast, so the side is neither recomputed for the join nor lost
    with an executor; otherwise the side is returned as it is, having written no
    more than the bound.
    """
    checkpoint_root(df.sparkSession)
    head = df.limit(max_rows + 1).checkpoint(eager=True)
    return F.broadcast(head) if head.count() <= max_rows else df
