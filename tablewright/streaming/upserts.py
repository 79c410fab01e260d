"""Merge-on-read upserts for Parquet tables, at a cost per micro-batch independent of table size."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tablewright.operators.changes import latest_versions, upsert
from tablewright.operators.reshape import conform_to_schema, union_all
from tablewright.sources.files import (
    LOAD_COLUMN,
    append_idempotently,
    hadoop_path,
    is_saved,
    load,
    partition_values,
    save,
)
from tablewright.streaming.batches import create_empty_df

_NO_BATCH = -1


@dataclass
class ChangeLog:
    """A table's compacted changes (the latest per key), plus the batches awaiting compaction.

    Changes are scattered across the table, so applying each batch in place would require a full
    rewrite. Batches are appended to this log instead. Compaction alternates between two
    directories (slots), so a failed write leaves the previous result intact.

    Attributes:
        version: the ordering columns that determine the latest change for a key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    version: Sequence[str]
    _appended: set[int] = field(default_factory=set, init=False)

    def append(self, changes_df: DataFrame, batch_id: int) -> None:
        """Append a batch of changes idempotently."""
        append_idempotently(changes_df, f"{self.path}/batches", batch_id)
        self._appended.add(batch_id)

    def pending(self) -> list[str]:
        """Return the directories of committed batches not yet compacted by :meth:`fold`."""
        batch_ids = map(
            int, partition_values(self.spark, f"{self.path}/batches", LOAD_COLUMN)
        )
        last_compacted_id, _ = self._folded()
        batch_dirs = (
            self._batch(batch_id)
            for batch_id in sorted(batch_ids)
            if batch_id > last_compacted_id
        )
        return [
            batch_dir for batch_dir in batch_dirs if is_saved(self.spark, batch_dir)
        ]

    def newest(self) -> DataFrame:
        """Return the latest change per key. A late arrival never replaces a newer version."""
        last_compacted_id, slot = self._folded()
        compacted_df = create_empty_df(self.spark, self.schema)
        if last_compacted_id != _NO_BATCH:
            compacted_df = load(self.spark, self._slot(slot), self.schema).drop(
                LOAD_COLUMN
            )
        if not (pending_dirs := self.pending()):
            return compacted_df
        pending_df = self.spark.read.schema(self.schema).parquet(*pending_dirs)
        return latest_versions(
            union_all([compacted_df, pending_df]), self.key, self.version
        )

    def applied_to(self, base_df: DataFrame) -> DataFrame:
        """Return ``base_df`` with all changes upserted. Unchanged rows get null version columns."""
        return upsert(conform_to_schema(base_df, self.schema), self.newest(), self.key)

    def fold(self) -> None:
        """Compact the pending batches, then delete the batches appended by this instance."""
        if not (pending_dirs := self.pending()):
            return
        last_batch_id = lit(int(pending_dirs[-1].rpartition("=")[2]))
        inactive_slot_dir = self._slot(1 - self._folded()[1])
        save(
            self.newest().withColumn(LOAD_COLUMN, last_batch_id),
            inactive_slot_dir,
            by=LOAD_COLUMN,
        )
        while self._appended:
            fs, fs_path = hadoop_path(self.spark, self._batch(self._appended.pop()))
            fs.delete(fs_path, True)

    def _batch(self, batch_id: int) -> str:
        return f"{self.path}/batches/{LOAD_COLUMN}={batch_id}"

    def _slot(self, slot: int) -> str:
        return f"{self.path}/folded-{slot}"

    def _folded(self) -> tuple[int, int]:
        """Return the last batch ID and the slot of the latest successful compaction."""
        compactions = [
            (int(last_batch_id), slot)
            for slot in (0, 1)
            if is_saved(self.spark, self._slot(slot))
            for last_batch_id in partition_values(
                self.spark, self._slot(slot), LOAD_COLUMN
            )
        ]
        return max(compactions, default=(_NO_BATCH, 1))
