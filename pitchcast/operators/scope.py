"""Filter large tables by a small set of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcast.operators.skew import broadcast_if_small
from pitchcast.runtime import snapshot
from pitchcast.sources.pruning import build_pruning_filter


class KeyScope:
    """A set of distinct, non-null `keys`, materialized and counted once for reuse across table lookups."""

    def __init__(self, keys: DataFrame) -> None:
        keys_snapshot = snapshot(keys.dropna().distinct(), count=F.count("*"))
        self.keys = keys_snapshot.rows
        self.count = keys_snapshot.metrics["count"]
        self._near = build_pruning_filter(self.keys) if self.count else F.lit(False)

    def of(self, df: DataFrame, key_column: str | None = None) -> DataFrame:
        """Return the rows matching the keys, using `key_column` if given. Scan pruning skips most non-matching rows."""
        pruned_df = df.withColumnsRenamed(
            {key_column: self.keys.columns[0]} if key_column else {}
        ).filter(self._near)
        matched_df = pruned_df.join(
            broadcast_if_small(self.keys, self.count), self.keys.columns, "left_semi"
        )
        return matched_df.select(*pruned_df.columns).toDF(*df.columns)
