"""Key skew detection. Other operators choose their plans based on whether any key is too large for one task."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden import settings
from tickwarden.storage.scratch import stage


@dataclass(frozen=True)
class Grouping:
    """Key columns, their group size statistics, and the row count above which a key is split.

    The statistics can be reused for any DataFrame with the same rows or a subset of them, and no null keys.
    Measuring a table before filtering it is cheapest, since only the key columns are scanned.
    """

    keys: tuple[str, ...]
    total_rows: int
    largest_group: int
    busy_rows: int

    @classmethod
    def measure(cls, df: DataFrame, *keys: str) -> "Grouping":
        """Compute group size statistics. This runs one aggregation, which shuffles only counts."""
        total, largest = (
            df.groupBy(*keys)
            .count()
            .dropna()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        return cls(
            keys,
            total or 0,
            largest or 0,
            settings.skew_threshold_rows(df.sparkSession, total or 0),
        )

    @property
    def needs_split(self) -> bool:
        """Whether any key exceeds the skew threshold."""
        return self.largest_group > self.busy_rows

    def refined(self, *extra_keys: str) -> "Grouping":
        """Return a grouping with additional key columns, keeping the measured sizes as upper bounds."""
        return replace(self, keys=(*self.keys, *extra_keys))

    def rereadable(self, df: DataFrame) -> DataFrame:
        """Stage an expensive DataFrame if splitting will scan it multiple times."""
        return stage(df, "split-input") if self.needs_split else df

    def thinned_to(self, subset_df: DataFrame) -> "Grouping":
        """Return the grouping for a small subset of the rows, re-measuring only if that might avoid a split."""
        return self.measure(subset_df, *self.keys) if self.needs_split else self
