"""Model registry for the production forest. An interrupted job never exposes a partial model."""

from pyspark.sql import SparkSession

from whatif.model.forest import Forest
from whatif.schema import STRING, struct_of
from whatif.sources.batches import AppendTable
from whatif.sources.literals import literal_table

_PROMOTION_SCHEMA = struct_of(forest_id=STRING)


class ForestRegistry:
    """Immutable saved forests, with a versioned promotion log that identifies the production one.

    A forest is fully saved before the log references it, and incomplete log entries are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._log = AppendTable(
            spark, f"{path}/log", _PROMOTION_SCHEMA, file_format="json"
        )

    def forest_path(self, before: int | None = None) -> str | None:
        """Return the production forest's path, now or prior to version ``before``, or None."""
        versions = [v for v in self._log.batches() if before is None or v < before]
        if not versions:
            return None
        return f"{self.path}/forests/{self._log.read_batches(versions[-1:]).first().forest_id}"

    def appoint(self, forest: Forest, version: int) -> None:
        """Promote a forest to production by appending a log entry or overwriting the latest."""
        if version < self._log.next_batch() - 1:
            raise ValueError(
                f"entry {version} cannot be written, as later ones build on it"
            )
        model_path = f"{self.path}/forests/{forest.model.uid}"
        if not Forest.is_saved(self.spark, model_path):
            forest.save(self.spark, model_path)
        self._log.write(
            literal_table(self.spark, [(forest.model.uid,)], _PROMOTION_SCHEMA), version
        )
