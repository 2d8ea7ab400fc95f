"""Messages that wait for a reply, a fact or a decision, carried from batch to batch of a stream.

What arrived for a message (its text, replies and review answers) stays in this
table until the message is settled. Rows are kept in buckets by account. A batch
reads and rewrites only the buckets of the accounts it names; an index says which
folder holds the current rows of each bucket, so older ones stay as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.ledger_io import list_folders, path_exists
from ledgerlake.sources.tables import SCHEMAS

BUCKETS = 64
#: The kinds of rows, with the column that names their message.
KINDS = {"messages": "id", "model_replies": "message_id", "reviews": "receipt_id"}
ROW_SCHEMA = "account_id BIGINT, message_id BIGINT, " + ", ".join(f"{kind} STRUCT<{SCHEMAS[kind]}>" for kind in KINDS)


def as_events(rows: DataFrame, kind: str) -> DataFrame:
    """Rows of one of the KINDS in the common form of the waiting table."""
    columns = [F.struct(*rows.columns) if k == kind else F.lit(None) for k in KINDS]
    return rows.select("account_id", F.col(KINDS[kind]).alias("message_id"),
                       *(c.cast(f"struct<{SCHEMAS[k]}>").alias(k) for k, c in zip(KINDS, columns)))


def of_kind(events: DataFrame, kind: str) -> DataFrame:
    """The rows of one kind in their own form."""
    return events.filter(F.col(kind).isNotNull()).select(f"{kind}.*")


def bucket_of(account_id: Column) -> Column:
    return F.pmod(F.xxhash64(account_id), F.lit(BUCKETS)).cast("int")


class WaitingTable:
    """The table's folders under ``root``; a folder counts once its index is complete."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _write(self, rows: DataFrame, buckets: list[int], earlier: dict[int, str], name: str) -> None:
        folder = f"{self.root}/{name}"
        rows.withColumn("bucket", bucket_of(F.col("account_id"))).repartition("bucket").write.partitionBy("bucket").parquet(f"{folder}/rows")
        held = {int(b.split("=")[1]) for b in list_folders(self.spark, f"{folder}/rows") if b.startswith("bucket=")}
        index = {b: f for b, f in earlier.items() if b not in buckets} | {b: f"{folder}/rows/bucket={b}" for b in held}
        self.spark.createDataFrame(sorted(index.items()), "bucket int, folder string").coalesce(1).write.parquet(f"{folder}/index")

    def seed(self, rows: DataFrame) -> str:
        """Write the rows that wait before the first batch, once; a restarted stream finds them."""
        for name in sorted(list_folders(self.spark, self.root)):
            if name.startswith("seed-") and path_exists(self.spark, f"{self.root}/{name}/index/_SUCCESS"):
                return name
        name = f"seed-{uuid.uuid4().hex[:8]}"
        self._write(rows, [], {}, name)
        return name

    def _index(self, name: str | None) -> dict[int, str]:
        return dict(self.spark.read.parquet(f"{self.root}/{name}/index").collect()) if name else {}  # BUCKETS rows at most

    def read(self, name: str | None, buckets: list[int]) -> DataFrame:
        """The rows of some buckets as the folder ``name`` left them."""
        folders = [f for b, f in self._index(name).items() if b in buckets]
        reader = self.spark.read.schema(ROW_SCHEMA)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], ROW_SCHEMA)

    def replace(self, earlier: str | None, buckets: list[int], rows: DataFrame, name: str) -> None:
        """Write ``name``: like ``earlier``, but with ``rows`` in place of those of some buckets."""
        self._write(rows, buckets, self._index(earlier), name)
