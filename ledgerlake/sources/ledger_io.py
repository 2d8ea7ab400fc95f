"""Typed ledger scans with a problem report, and atomic ledger snapshots.

Parquet folders give no multi-table transaction, so a snapshot is a new folder
per snapshot id: the four tables are written first and a manifest last. Readers
open only snapshots whose manifest is complete, so they see the whole snapshot or
none of it, and no path that is being read is ever overwritten.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import CASH_MONTH_PATTERN, cash_month
from ledgerlake.session import checkpoint_root
from ledgerlake.sources.tables import LEDGER_SCHEMAS, read_table

LEDGER_TABLES = ("transactions", "transaction_items", "installments", "credit_cards")
MANIFEST = "_manifest"
#: Installments of a snapshot lie in folders ``cash_month=YYYY-MM``; those whose month text is no month, in a last one.
MONTH_FOLDER, OTHER_MONTHS = "cash_month", "other"


@dataclass
class Ledger:
    transactions: DataFrame
    transaction_items: DataFrame
    installments: DataFrame
    credit_cards: DataFrame
    problems: DataFrame


def ledger_problems(transactions: DataFrame, items: DataFrame, installments: DataFrame) -> DataFrame:
    """Rows breaking the month format or naming a missing parent, one row per problem."""
    parents = transactions.select("account_id", F.col("id").alias("transaction_id")).distinct()
    bad_month = installments.filter(
        F.col("month").isNull() | ~F.col("month").rlike(CASH_MONTH_PATTERN)
    ).select(F.lit("installments").alias("table_name"), "id", "account_id", F.lit("BAD_MONTH").alias("problem"))

    def orphans(df: DataFrame, name: str) -> DataFrame:
        return df.join(parents, ["account_id", "transaction_id"], "left_anti").select(
            F.lit(name).alias("table_name"), "id", "account_id", F.lit("ORPHAN").alias("problem")
        )

    return bad_month.unionByName(orphans(installments, "installments")).unionByName(
        orphans(items, "transaction_items")
    )


def load_ledger(spark: SparkSession, root: str) -> Ledger:
    """Typed scan of the four tables; installments expose ``month`` as a first-of-month date.

    Reported rows are kept out of the typed tables.
    """
    tx = read_table(spark, root, "transactions")
    items = read_table(spark, root, "transaction_items")
    inst = read_table(spark, root, "installments")
    cards = read_table(spark, root, "credit_cards")
    problems = ledger_problems(tx, items, inst)
    bad = problems.select(F.col("table_name").alias("_t"), F.col("id").alias("_id")).distinct()
    clean_inst = inst.join(bad.filter(F.col("_t") == "installments").select(F.col("_id").alias("id")), "id",
                           "left_anti").withColumn("month", cash_month(F.col("month")))
    clean_items = items.join(bad.filter(F.col("_t") == "transaction_items").select(F.col("_id").alias("id")), "id",
                             "left_anti")
    return Ledger(tx, clean_items, clean_inst, cards, problems)


def load_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    return load_ledger(spark, root).problems


def snapshot_root(spark: SparkSession) -> str:
    """Snapshots live under the cluster's shared checkpoint folder unless a caller names a root."""
    return checkpoint_root(spark).rstrip("/") + "/ledger-snapshots"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def list_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly under ``root`` (none when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def append_rows(ledger: dict[str, DataFrame], new: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ledger's tables with new rows added to those named in ``new``."""
    return {n: t.unionByName(new[n].select(*t.columns)) if n in new else t for n, t in ledger.items()}


def _month_folder(month: Column) -> Column:
    """``YYYY-MM`` for a readable cash month, OTHER_MONTHS for any other text."""
    return F.when(month.rlike(CASH_MONTH_PATTERN), F.concat(F.substring(month, 4, 4), F.lit("-"), F.substring(month, 1, 2))) \
        .otherwise(OTHER_MONTHS)


def write_ledger(tables: dict[str, DataFrame], root: str, snapshot_id: str | None = None, by_month: bool = True) -> DataFrame:
    """Write the ledger tables as one snapshot under ``root/snapshot_id``; return what was written.

    With ``by_month``, installments lie in one folder per cash month, so that a
    month's report reads that month's files alone.

    Each table is written once; its row count is read back from the written
    files, and the manifest holding those counts is written last.
    """
    spark = next(iter(tables.values())).sparkSession
    snapshot_id = snapshot_id or f"snapshot-{uuid.uuid4().hex}"
    base = f"{root.rstrip('/')}/{snapshot_id}"
    if path_exists(spark, base):
        raise FileExistsError(f"snapshot {snapshot_id} already exists; snapshots are never overwritten")
    counts = []
    for name in LEDGER_TABLES:
        if name not in tables:
            continue
        rows, writer = tables[name], tables[name].write
        if by_month and name == "installments":
            writer = rows.withColumn(MONTH_FOLDER, _month_folder(F.col("month"))).hint("rebalance", MONTH_FOLDER).write.partitionBy(MONTH_FOLDER)
        writer.mode("errorifexists").parquet(f"{base}/{name}")
        counts.append((snapshot_id, name, read_folder(spark, name, f"{base}/{name}").count()))
    manifest = spark.createDataFrame(counts, "snapshot_id string, table_name string, rows bigint")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{base}/{MANIFEST}")
    return spark.read.parquet(f"{base}/{MANIFEST}")


def read_folder(spark: SparkSession, name: str, *folders: str) -> DataFrame:
    """One ledger table from folders that ``write_ledger`` wrote, whether they are laid out by month or not."""
    return spark.read.schema(LEDGER_SCHEMAS[name]).option("recursiveFileLookup", "true").parquet(*folders)


def read_snapshot(spark: SparkSession, root: str, snapshot_id: str, cash_months: list[str] | None = None) -> dict[str, DataFrame]:
    """Open a complete snapshot; an incomplete one (no manifest) is refused.

    ``cash_months`` (``MM/YYYY``) limits the installments to those months, and Spark to their files.
    """
    base = f"{root.rstrip('/')}/{snapshot_id}"
    if not path_exists(spark, f"{base}/{MANIFEST}/_SUCCESS"):
        raise FileNotFoundError(f"snapshot {snapshot_id} is not complete")
    names = [r.table_name for r in spark.read.parquet(f"{base}/{MANIFEST}").collect()]
    tables = {n: read_folder(spark, n, f"{base}/{n}") for n in names}
    if cash_months is not None:
        held = list_folders(spark, f"{base}/installments")
        wanted = [f"{MONTH_FOLDER}={m[3:]}-{m[:2]}" for m in cash_months]
        if any(f.startswith(MONTH_FOLDER) for f in held):
            found = [f"{base}/installments/{f}" for f in wanted if f in held]
            tables["installments"] = read_folder(spark, "installments", *found) if found else tables["installments"].limit(0)
        else:
            tables["installments"] = tables["installments"].filter(F.col("month").isin(cash_months))
    return tables


def write_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    tables = {n: read_table(spark, root, n) for n in LEDGER_TABLES}
    return write_ledger(tables, snapshot_root(spark))


LOAD_LEDGER_SQL = """
SELECT 'installments' AS table_name, id, account_id, 'BAD_MONTH' AS problem FROM installments
WHERE month IS NULL OR NOT regexp_full_match(month, '(0[1-9]|1[0-2])/[0-9]{4}')
UNION ALL
SELECT 'installments', i.id, i.account_id, 'ORPHAN' FROM installments i
WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.account_id = i.account_id AND t.id = i.transaction_id)
UNION ALL
SELECT 'transaction_items', i.id, i.account_id, 'ORPHAN' FROM transaction_items i
WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.account_id = i.account_id AND t.id = i.transaction_id)
"""
