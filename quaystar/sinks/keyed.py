"""Merge-on-read tables whose upsert cost scales with batch size rather than table size.

A merge reads no existing data. It appends the batch as a numbered partition of `<name>_parts`, and
the view `<name>` resolves the keys in later partitions at read time. The remaining rows of
partition 0, which holds most of the table, pass through unchanged. When there are too many
partitions, the newest are compacted into one. An older partition is included only once it is no
larger than their combined size, so each row is rewritten a logarithmic number of times.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quaystar.functions.quoting import identifier
from quaystar.runtime import estimate_size_bytes
from quaystar.sinks.store import Store

PART = "part"

MAX_PARTS_SETTING = "spark.quaystar.merge.maxParts"
MAX_PARTS = 16
# If enabled, each compaction deletes folders that this run wrote and earlier compactions replaced.
DISCARD_COMPACTED_SETTING = "spark.quaystar.merge.discardFolded"


@dataclass(frozen=True)
class KeyedTable:
    """A store table that supports upserts on `keys`; by default, the latest batch takes precedence.

    An optional `resolver` customizes conflict resolution. It is a SQL query that reads all existing
    and new rows for a set of keys from `{rivals}` and returns the rows to keep. Its result must not
    depend on duplicate rows or on how rows are batched, so that any batch can be replayed.
    """

    store: Store
    name: str
    keys: Sequence[str]
    resolver: str | None = None

    @property
    def parts_table(self) -> str:
        return f"{self.name}_parts"

    def exists(self) -> bool:
        return self.store.exists(self.parts_table)

    def read(self) -> DataFrame:
        return self.store.read(self.name)

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert `updates_df` in one catalog operation. Without a resolver, keys must be unique."""
        view_exists = self.store.exists(self.name)
        if view_exists and not self.exists():
            raise ValueError(
                f"{self.name} was not created for merges; use another store"
            )
        if self.resolver:
            updates_df = updates_df.sparkSession.sql(self.resolver, rivals=updates_df)
        partitions = self._parts()
        self._write(updates_df, max(partitions, default=-1) + 1)
        if not view_exists:
            view = self.store.qualified(self.name)
            self.store.spark.sql(f"CREATE VIEW {view} AS {self._resolved(first=0)}")
        if len(partitions) >= int(
            self.store.spark.conf.get(MAX_PARTS_SETTING, str(MAX_PARTS))
        ):
            self.fold(self._first_to_fold())

    def fold(self, first: int = 0) -> None:
        """Compact partitions `first` and later into partition `first`. Compacts all by default.

        The later partitions are then dropped, oldest first. Any left behind by an interruption
        hold only redundant data, so the view stays consistent throughout.
        """
        if self.store.spark.conf.get(DISCARD_COMPACTED_SETTING, "false") == "true":
            self.store.discard_superseded(self.parts_table)
        self._write(self.store.spark.sql(self._resolved(first)), first)
        for part in self._parts():
            if part > first:
                self.store.drop_partition(self.parts_table, PART, part)

    def _first_to_fold(self) -> int:
        parts_df = self.store.read(self.parts_table)
        sizes = {
            part: estimate_size_bytes(parts_df.filter(col(PART) == part))
            for part in self._parts()
        }
        *older_parts, first, _ = sizes
        while older_parts and sizes[older_parts[-1]] <= sum(
            sizes[part] for part in sizes if part >= first
        ):
            first = older_parts.pop()
        return first

    def _resolved(self, first: int) -> str:
        """Build the SQL query that merges partitions `first` and later by key."""
        source_table = self.store.qualified(self.parts_table)
        keys = ", ".join(map(identifier, self.keys))
        columns = ", ".join(
            map(identifier, self.store.read(self.parts_table).drop(PART).columns)
        )
        latest_sql = f"SELECT max_by(struct({columns}), {PART}) AS won FROM {{rivals}} GROUP BY {keys}"
        resolver = self.resolver or f"SELECT won.* FROM ({latest_sql})"
        return f"""
            WITH oldest AS (SELECT * FROM {source_table} WHERE {PART} = {first}),
            later AS (SELECT {columns}, {PART} FROM {source_table} WHERE {PART} > {first}),
            rivals AS (
                SELECT {columns}, {PART} FROM oldest SEMI JOIN later USING ({keys})
                UNION ALL SELECT * FROM later
            )
            SELECT {columns} FROM oldest ANTI JOIN later USING ({keys})
            UNION ALL
            SELECT {columns} FROM ({resolver.format(rivals="rivals" if self.resolver else "later")})
        """

    def _parts(self) -> list[int]:
        return sorted(map(int, self.store.partition_values(self.parts_table, PART)))

    def _write(self, df: DataFrame, part: int) -> None:
        self.store.replace_partitions(
            self.parts_table, df.withColumn(PART, lit(part)), PART
        )
