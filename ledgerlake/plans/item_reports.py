"""Item-level spending reports over the item (accrual) view.

All reports filter the view by purchase month or year first, so Catalyst pushes
the date predicate down to the transactions scan and the join only carries the
period's lines. Distinct counts are exact hash aggregates; the ``approx_*``
variants merge HyperLogLog sketches in the partial aggregate instead, so a
large account's distinct values are never shuffled row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import as_date, in_year, month_start
from ledgerlake.functions.text import report_name, report_name_sql, strict_name, strict_name_sql
from ledgerlake.operators.ranking import position_within, top_k_within
from ledgerlake.operators.views import ITEM_VIEW_SQL, filled_name, item_ledger, item_lines
from ledgerlake.plans import defaults
from ledgerlake.sources.tables import read_table

ITEM_SUM = "decimal(38,5)"

# Weekday labels, Monday first.
WEEKDAY_LABELS = ("Seg", "Ter", "Qua", "Qui", "Sex", "Sáb", "Dom")


def _items(spark: SparkSession, root: str) -> DataFrame:
    return item_ledger(read_table(spark, root, "transaction_items"), read_table(spark, root, "transactions"))


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return item_lines(read_table(spark, root, "transaction_items"), read_table(spark, root, "transactions"))


def in_period(day: Column, period) -> Column:
    """Whether a date lies in a year (an int) or month, as a range the transactions scan can use to skip row groups."""
    if isinstance(period, int):
        return in_year(day, period)
    first = as_date(period)
    return (day >= first) & (day < F.add_months(first, 1))


def _in_month(items: DataFrame, month) -> DataFrame:
    return _in_period(items, month)


def _in_period(items: DataFrame, period) -> DataFrame:
    return items.filter(in_period(F.col("transaction_date"), period))


def item_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    return _items(spark, root)


def item_kpis(items: DataFrame, month) -> DataFrame:
    """Item spend, receipts with items, spend per receipt and distinct item names."""
    out = _in_month(items, month).groupBy("account_id").agg(
        F.sum("item_total").cast(ITEM_SUM).alias("item_spend"),
        F.count_distinct("transaction_id").alias("receipts"),
        F.count_distinct("item_name").alias("distinct_items"),
    )
    return out.select("account_id", "item_spend", "receipts",
                      F.try_divide(F.col("item_spend").cast("double"), F.col("receipts")).alias("per_receipt"), "distinct_items")


def item_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return item_kpis(_items(spark, root), defaults.PURCHASE_MONTH)


def _hll_count(c: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), 12))


def approx_item_kpis(items: DataFrame) -> DataFrame:
    """item_kpis for every account and purchase month, with sketch-based distinct counts."""
    out = items.groupBy("account_id", "purchase_month").agg(
        F.sum("item_total").cast(ITEM_SUM).alias("item_spend"),
        _hll_count("transaction_id").alias("receipts"),
        _hll_count("item_name").alias("distinct_items"),
    )
    return out.select("account_id", "purchase_month", "item_spend", "receipts", "distinct_items",
                      F.try_divide(F.col("item_spend").cast("double"), F.col("receipts")).alias("per_receipt"))


def approx_item_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_item_kpis(_items(spark, root))


def merchant_frequency(items: DataFrame, month) -> DataFrame:
    """Distinct visits, item spend and spend per visit per merchant in a purchase month."""
    rows = _in_month(items, month).filter(F.col("location_name").isNotNull())
    out = rows.groupBy("account_id", "location_name").agg(
        F.count_distinct("transaction_id").alias("visits"),
        F.sum("item_total").cast(ITEM_SUM).alias("spend"),
    )
    return out.withColumn("per_visit", F.try_divide(F.col("spend").cast("double"), F.col("visits")))


def merchant_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    return merchant_frequency(_items(spark, root), defaults.PURCHASE_MONTH)


def approx_merchant_frequency(items: DataFrame) -> DataFrame:
    """merchant_frequency over all months with sketch-based visit counts."""
    rows = items.filter(F.col("location_name").isNotNull())
    out = rows.groupBy("account_id", "purchase_month", "location_name").agg(
        _hll_count("transaction_id").alias("visits"),
        F.sum("item_total").cast(ITEM_SUM).alias("spend"),
    )
    return out.withColumn("per_visit", F.try_divide(F.col("spend").cast("double"), F.col("visits")))


def approx_merchant_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_merchant_frequency(_items(spark, root))


def category_rollup(items: DataFrame, month) -> DataFrame:
    """Positive item spend rolled up subcategory → category → macro → account total."""
    rows = _in_month(items, month).filter(F.col("item_total") > 0)
    a, m, c, s = "account_id", "cat_macro", "cat_category", "cat_subcategory"
    out = rows.groupingSets([[a], [a, m], [a, m, c], [a, m, c, s]], a, m, c, s).agg(
        F.sum("item_total").cast(ITEM_SUM).alias("amount"),
        (3 - F.grouping(m) - F.grouping(c) - F.grouping(s)).cast("int").alias("level"),
    )
    return out.select(a, "level", m, c, s, "amount")


def category_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return category_rollup(_items(spark, root), defaults.PURCHASE_MONTH)


def category_drilldown(items: DataFrame, month, macro: str, category: str | None = None) -> DataFrame:
    """Inside one macro: spend by category, subcategory and item name (zero prices kept)."""
    rows = _in_month(items, month).filter(F.col("cat_macro") == F.lit(macro))
    if category is not None:
        rows = rows.filter(F.col("cat_category") == F.lit(category))
    a, c, s, n = "account_id", "cat_category", "cat_subcategory", "item_name"
    out = rows.groupingSets([[a, c], [a, c, s], [a, c, s, n]], a, c, s, n).agg(
        F.sum("item_total").cast(ITEM_SUM).alias("amount"),
        (3 - F.grouping(s) - F.grouping(n)).cast("int").alias("level"),
    )
    return out.select(a, "level", c, s, n, "amount")


DRILLDOWN_MACRO = "Mercado"


def category_drilldown_job(spark: SparkSession, root: str) -> DataFrame:
    return category_drilldown(_items(spark, root), defaults.PURCHASE_MONTH, DRILLDOWN_MACRO)


def daily_heatmap(items: DataFrame, month) -> DataFrame:
    """Spend per account, macro and day for every day of the month; empty or zero cells NULL."""
    first = as_date(month)
    rows = _in_month(items, month)
    sums = rows.groupBy("account_id", "cat_macro", F.dayofmonth("transaction_date").alias("day")).agg(
        F.sum("item_total").cast(ITEM_SUM).alias("_amount")
    )
    grid = rows.select("account_id", "cat_macro").distinct().select(
        "account_id", "cat_macro", F.explode(F.sequence(F.lit(1), F.dayofmonth(F.last_day(first)))).alias("day")
    )
    out = grid.join(sums, ["account_id", "cat_macro", "day"], "left")
    return out.select("account_id", "cat_macro", F.col("day").cast("int"),
                      F.when(F.col("_amount") != 0, F.col("_amount")).alias("amount"))


def daily_heatmap_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_heatmap(_items(spark, root), defaults.PURCHASE_MONTH)


def _named(items: DataFrame, by: str, period) -> DataFrame:
    """Rows of the period with their ``name`` (cleaned item name or brand), blank names included.

    Callers group by the name and drop blank groups with :func:`_nonblank`
    afterwards: a row filter on the cleaned name would be pushed below the join
    and evaluate the name cleaning twice.
    """
    if by not in ("item", "brand"):
        raise ValueError("by must be 'item' or 'brand'")
    name = F.col("item_name") if by == "item" else F.col("brand")
    return _in_period(items, period).withColumn("name", name)


def _nonblank(name: str = "name") -> Column:
    """Aggregate flag: the group's name is set and not blank (all rows of a group share it)."""
    return F.max(F.col(name).isNotNull() & (F.trim(F.col(name)) != "")).alias("_nonblank")


def price_history(lines: DataFrame, by: str = "item", period=defaults.YEAR) -> DataFrame:
    """Unit-price history per item or brand of ``item_lines``: count, extremes, mean and first date of each extreme."""
    if by not in ("item", "brand"):
        raise ValueError("by must be 'item' or 'brand'")
    low = F.struct("unit_price", "transaction_date", "item_id", "location_name")
    high = F.struct((-F.col("unit_price")).alias("neg_price"), "transaction_date", "item_id", "location_name", "unit_price")
    spellings = _in_period(lines, period).groupBy("account_id", F.col("description" if by == "item" else "brand").alias("raw")).agg(
        F.count("*").alias("n"), F.min(low).alias("low"), F.min(high).alias("high"), F.sum(F.col("unit_price").cast("double")).alias("total"))
    out = spellings.withColumn("name", report_name(F.col("raw"))).groupBy("account_id", "name").agg(
        F.sum("n").alias("n"), F.min("low").alias("_low"), F.min("high").alias("_high"), (F.sum("total") / F.sum("n")).alias("mean_price"), _nonblank(),
    ).filter(F.col("_nonblank"))
    return out.select(
        "account_id", "name", "n",
        F.col("_low.unit_price").alias("min_price"), F.col("_high.unit_price").alias("max_price"), "mean_price",
        F.col("_low.transaction_date").alias("min_date"), F.col("_high.transaction_date").alias("max_date"),
        report_name(F.col("_low.location_name")).alias("min_merchant"), report_name(F.col("_high.location_name")).alias("max_merchant"),
    )


def price_history_job(spark: SparkSession, root: str) -> DataFrame:
    return price_history(_lines(spark, root), "item", defaults.YEAR)


def weekday_prices(items: DataFrame, by: str = "item", period=defaults.YEAR) -> DataFrame:
    """Mean unit price per weekday (0 = Monday) for each item or brand."""
    rows = _named(items, by, period).withColumn("weekday", F.weekday("transaction_date"))
    out = rows.groupBy("account_id", "name", "weekday").agg(
        F.avg(F.col("unit_price").cast("double")).alias("mean_price"), _nonblank()
    ).filter(F.col("_nonblank"))
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return out.select("account_id", "name", F.col("weekday").cast("int"),
                      F.element_at(labels, F.col("weekday") + 1).alias("label"), "mean_price")


def weekday_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return weekday_prices(_items(spark, root), "item", defaults.YEAR)


def top_items(lines: DataFrame, month, k: int = 15) -> DataFrame:
    """Each account's top ``k`` (item, subcategory) pairs of ``item_lines`` by spend."""
    spellings = _in_month(lines, month).groupBy("account_id", "description", "cat_subcategory").agg(F.sum("item_total").alias("spend"))
    groups = spellings.groupBy(
        "account_id", report_name(F.col("description")).alias("item_name"),
        filled_name(F.col("cat_subcategory"), "Sem Subcategoria").alias("cat_subcategory"),
    ).agg(F.sum("spend").cast(ITEM_SUM).alias("spend"))
    ranked = top_k_within(groups, ["account_id"], [F.col("spend").desc(), F.col("item_name"), F.col("cat_subcategory")], k)
    return ranked.select("account_id", "item_name", "cat_subcategory", "spend", F.col("rank").cast("int"))


def top_items_job(spark: SparkSession, root: str) -> DataFrame:
    return top_items(_lines(spark, root), defaults.PURCHASE_MONTH)


def top_brands(items: DataFrame, month, k: int = 10) -> DataFrame:
    """Each account's top ``k`` non-blank brands by spend."""
    groups = _in_month(items, month).groupBy("account_id", "brand").agg(
        F.sum("item_total").cast(ITEM_SUM).alias("spend"), _nonblank("brand")
    ).filter(F.col("_nonblank")).drop("_nonblank")
    ranked = top_k_within(groups, ["account_id"], [F.col("spend").desc(), F.col("brand")], k)
    return ranked.select("account_id", "brand", "spend", F.col("rank").cast("int"))


def top_brands_job(spark: SparkSession, root: str) -> DataFrame:
    return top_brands(_items(spark, root), defaults.PURCHASE_MONTH)


def item_audit(items: DataFrame, month=None, macro: str | None = None, category: str | None = None,
               merchant: str | None = None) -> DataFrame:
    """Matching item rows newest first, numbered per account, with the account's count and total."""
    rows = items
    if month is not None:
        rows = _in_month(rows, month)
    for col, value in (("cat_macro", macro), ("cat_category", category), ("location_name", merchant)):
        if value is not None:
            rows = rows.filter(F.col(col) == F.lit(value))
    # Line totals are worked out again after numbering, so that they are not dealt out with the rows.
    line_total = F.col("unit_price") * F.col("quantity")
    rows = rows.select("account_id", "item_id", "transaction_date", "location_name", "item_name", "quantity", "unit_price")
    out = position_within(rows, ["account_id"], -F.unix_date("transaction_date"),
                          [F.col("transaction_date").desc(), F.col("item_id").desc()], "row_no",
                          totals={"n_rows": F.count("*"), "total": F.sum(line_total)})
    return out.select(*rows.columns, line_total.alias("item_total"), "n_rows", F.col("total").cast(ITEM_SUM).alias("total"), "row_no")


def item_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return item_audit(_items(spark, root))


def price_index(transaction_items: DataFrame, transactions: DataFrame) -> DataFrame:
    """Monthly price change of the same items in each macro category, over all accounts, and the index it adds up to.

    Prices are averaged by month and raw spelling first, so only distinct spellings
    are cleaned. An item counts in a month if it also has a price in the month before;
    the change is the geometric mean of their price ratios.
    """
    bought = transactions.filter("transaction_type = 'DESPESA' AND transaction_date IS NOT NULL").select(
        "account_id", F.col("id").alias("transaction_id"), month_start(F.col("transaction_date")).alias("month"))
    raw = transaction_items.filter("unit_price > 0").join(bought, ["account_id", "transaction_id"]).groupBy(
        "cat_macro", "description", "month").agg(F.sum(F.col("unit_price").cast("double")).alias("total"), F.count("*").alias("n"))
    macro = F.coalesce(F.nullif(report_name(F.col("cat_macro")), F.lit("")), F.lit("Sem Categoria"))
    # Unnamed items are told by an aggregate: a filter on the cleaned name itself would be pushed down and clean every receipt line.
    named = F.max(~F.col("item").isin("", "Produto Desconhecido")).alias("_named")
    prices = raw.select(macro.alias("cat_macro"), strict_name(F.col("description")).alias("item"), "month", "total", "n") \
        .groupBy("cat_macro", "item", "month").agg((F.sum("total") / F.sum("n")).alias("price"), named).filter("_named")
    before = Window.partitionBy("cat_macro", "item").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    ratios = prices.withColumn("ratio", F.when(follows, F.ln(F.col("price") / F.lag("price").over(before))))
    found = ratios.groupBy("cat_macro", "month").agg(F.count("ratio").alias("n_matched"), F.avg("ratio").alias("log_change"))
    # Each month found also gives the months without items up to the next one found; the index stands still in them.
    by_month = Window.partitionBy("cat_macro").orderBy("month")
    last = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.col("month"))
    so_far = F.sum(F.coalesce("log_change", F.lit(0.0))).over(by_month)
    rows = found.withColumns({"last": last, "so_far": so_far}).select(
        "cat_macro", "n_matched", "log_change", "so_far", F.posexplode(F.sequence("month", "last", F.expr("interval 1 month"))).alias("gap", "month"))
    return rows.select("cat_macro", "month", F.when(F.col("gap") == 0, F.col("n_matched")).otherwise(0).alias("n_matched"),
                       F.when(F.col("gap") == 0, F.exp("log_change") - 1).alias("change"), (F.exp("so_far") * 100).alias("price_index"))


def price_index_job(spark: SparkSession, root: str) -> DataFrame:
    return price_index(read_table(spark, root, "transaction_items"), read_table(spark, root, "transactions"))


# ---------------------------------------------------------------------------
# DuckDB reference SQL at the default parameters.
# ---------------------------------------------------------------------------

_PM = defaults.PURCHASE_MONTH.isoformat()
_Y = defaults.YEAR
_ITEMS = f"WITH items AS ({ITEM_VIEW_SQL}), im AS (SELECT * FROM items WHERE purchase_month = DATE '{_PM}')"

ITEM_KPIS_SQL = f"""
{_ITEMS}
SELECT account_id, CAST(sum(item_total) AS DECIMAL(38,5)) AS item_spend, count(DISTINCT transaction_id) AS receipts,
  CAST(sum(item_total) AS DOUBLE) / count(DISTINCT transaction_id) AS per_receipt,
  count(DISTINCT item_name) AS distinct_items
FROM im GROUP BY 1
"""

MERCHANT_FREQUENCY_SQL = f"""
{_ITEMS}
SELECT account_id, location_name, count(DISTINCT transaction_id) AS visits, CAST(sum(item_total) AS DECIMAL(38,5)) AS spend,
  CAST(sum(item_total) AS DOUBLE) / count(DISTINCT transaction_id) AS per_visit
FROM im WHERE location_name IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_ROLLUP_SQL = f"""
{_ITEMS}
SELECT account_id, CAST(3 - grouping(cat_macro) - grouping(cat_category) - grouping(cat_subcategory) AS INT) AS level,
  cat_macro, cat_category, cat_subcategory, CAST(sum(item_total) AS DECIMAL(38,5)) AS amount
FROM im WHERE item_total > 0
GROUP BY GROUPING SETS ((account_id), (account_id, cat_macro), (account_id, cat_macro, cat_category),
  (account_id, cat_macro, cat_category, cat_subcategory))
"""

CATEGORY_DRILLDOWN_SQL = f"""
{_ITEMS}
SELECT account_id, CAST(3 - grouping(cat_subcategory) - grouping(item_name) AS INT) AS level,
  cat_category, cat_subcategory, item_name, CAST(sum(item_total) AS DECIMAL(38,5)) AS amount
FROM im WHERE cat_macro = '{DRILLDOWN_MACRO}'
GROUP BY GROUPING SETS ((account_id, cat_category), (account_id, cat_category, cat_subcategory),
  (account_id, cat_category, cat_subcategory, item_name))
"""

DAILY_HEATMAP_SQL = f"""
{_ITEMS},
s AS (SELECT account_id, cat_macro, day(transaction_date) AS day, sum(item_total) AS a FROM im GROUP BY 1, 2, 3),
g AS (SELECT DISTINCT account_id, cat_macro FROM im),
d AS (SELECT CAST(unnest(generate_series(1, day(last_day(DATE '{_PM}')))) AS INT) AS day)
SELECT g.account_id, g.cat_macro, d.day, CAST(CASE WHEN s.a <> 0 THEN s.a END AS DECIMAL(38,5)) AS amount
FROM g CROSS JOIN d LEFT JOIN s ON s.account_id = g.account_id AND s.cat_macro = g.cat_macro AND s.day = d.day
"""

PRICE_HISTORY_SQL = f"""
{_ITEMS}, r AS (SELECT *, item_name AS name FROM items WHERE year(purchase_month) = {_Y} AND trim(item_name) <> '')
SELECT account_id, name, count(*) AS n, min(unit_price) AS min_price, max(unit_price) AS max_price,
  avg(CAST(unit_price AS DOUBLE)) AS mean_price,
  arg_min(transaction_date, (unit_price, transaction_date, item_id)) AS min_date,
  arg_min(transaction_date, (-unit_price, transaction_date, item_id)) AS max_date,
  arg_min({{'m': location_name}}, (unit_price, transaction_date, item_id)).m AS min_merchant,
  arg_min({{'m': location_name}}, (-unit_price, transaction_date, item_id)).m AS max_merchant
FROM r GROUP BY 1, 2
"""

WEEKDAY_PRICES_SQL = f"""
{_ITEMS}, r AS (SELECT *, item_name AS name, CAST((dayofweek(transaction_date) + 6) % 7 AS INT) AS weekday
  FROM items WHERE year(purchase_month) = {_Y} AND trim(item_name) <> '')
SELECT account_id, name, weekday, ['Seg', 'Ter', 'Qua', 'Qui', 'Sex', 'Sáb', 'Dom'][weekday + 1] AS label,
  avg(CAST(unit_price AS DOUBLE)) AS mean_price
FROM r GROUP BY 1, 2, 3
"""

TOP_ITEMS_SQL = f"""
{_ITEMS},
g AS (SELECT account_id, item_name, cat_subcategory, CAST(sum(item_total) AS DECIMAL(38,5)) AS spend FROM im GROUP BY 1, 2, 3)
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY spend DESC, item_name, cat_subcategory) AS INT) AS rank FROM g)
WHERE rank <= 15
"""

TOP_BRANDS_SQL = f"""
{_ITEMS},
g AS (SELECT account_id, brand, CAST(sum(item_total) AS DECIMAL(38,5)) AS spend FROM im WHERE trim(brand) <> '' GROUP BY 1, 2)
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY spend DESC, brand) AS INT) AS rank FROM g)
WHERE rank <= 10
"""

ITEM_AUDIT_SQL = f"""
{_ITEMS}
SELECT account_id, item_id, transaction_date, location_name, item_name, quantity, unit_price, item_total,
  CAST(row_number() OVER (PARTITION BY account_id ORDER BY transaction_date DESC, item_id DESC) AS INT) AS row_no,
  count(*) OVER (PARTITION BY account_id) AS n_rows,
  CAST(sum(item_total) OVER (PARTITION BY account_id) AS DECIMAL(38,5)) AS total
FROM items
"""

ITEM_LEDGER_SQL = ITEM_VIEW_SQL

PRICE_INDEX_SQL = f"""
WITH p AS (SELECT coalesce(nullif({report_name_sql('i.cat_macro')}, ''), 'Sem Categoria') AS cat_macro, {strict_name_sql('i.description')} AS item,
    CAST(date_trunc('month', t.transaction_date) AS DATE) AS month, avg(CAST(i.unit_price AS DOUBLE)) AS price
  FROM transaction_items i JOIN transactions t ON t.account_id = i.account_id AND t.id = i.transaction_id
  WHERE t.transaction_type = 'DESPESA' AND i.unit_price > 0 GROUP BY 1, 2, 3),
q AS (SELECT * FROM p WHERE item NOT IN ('', 'Produto Desconhecido')),
c AS (SELECT a.cat_macro, a.month, count(b.price) AS n_matched, avg(ln(a.price / b.price)) AS l
  FROM q a LEFT JOIN q b ON b.cat_macro = a.cat_macro AND b.item = a.item AND b.month = a.month - INTERVAL 1 MONTH GROUP BY 1, 2),
m AS (SELECT cat_macro, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM c GROUP BY 1)
SELECT m.cat_macro, m.month, coalesce(n_matched, 0) AS n_matched, exp(l) - 1 AS change,
  100 * exp(sum(coalesce(l, 0)) OVER (PARTITION BY m.cat_macro ORDER BY m.month)) AS price_index
FROM m LEFT JOIN c ON c.cat_macro = m.cat_macro AND c.month = m.month
"""
