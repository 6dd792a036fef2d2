"""Online-store invoice lines: monthly KPIs, invoice distributions and RFM customer segmentation.

The largest input. One wholesale customer holds about a tenth of all lines
and about a fifth have no customer, so every per-customer measure is built
from aggregations with map-side partial steps (never a window or a
``collect_list`` over a customer). Distinct counts are computed one column at
a time, which avoids the row expansion Spark uses for several distinct
aggregates in one pass, and frequency is counted from a per-(customer,
invoice) table that is already much smaller than the lines.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.dates import elapsed_days, parse_timestamp_ntz, year_month
from lakeloom.operators.ranking import bins_from_edges, exact_quantiles, number_rows, quantile_edges, rank_bins, running_count
from lakeloom.operators.relational import label_when, period_change, top_groups
from lakeloom.session import materialize

RAW_NAMES = {
    "Invoice": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}


def prepare_transactions(raw: DataFrame) -> DataFrame:
    """Typed lines with parsed time, exact line amount, YYYYMM key and cancellation flag."""
    df = raw
    for r, ours in RAW_NAMES.items():
        if r in df.columns:
            df = df.withColumnRenamed(r, ours)
    ts = parse_timestamp_ntz("invoice_date")
    return df.select(
        "invoice_no", "stock_code", "description", "quantity",
        ts.alias("invoice_date"),
        "price", "customer_id", "country",
        (F.col("quantity") * F.col("price")).cast("decimal(21,2)").alias("line_amount"),
        year_month(ts).cast("int").alias("year_month"),
        F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False)).alias("is_canceled"),
    )


def retail_overview(tx: DataFrame) -> DataFrame:
    """Headline figures in one row; each distinct count is its own two-stage aggregation."""
    def distinct(col: str) -> Column:
        return tx.agg(F.count_distinct(col).cast("bigint")).scalar()

    base = tx.agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
        F.sum("line_amount").cast("decimal(38,2)").alias("net_revenue"),
    )
    return base.select(
        "lines",
        distinct("customer_id").alias("customers"),
        distinct("stock_code").alias("products"),
        distinct("invoice_no").alias("invoices"),
        "first_date", "last_date", "net_revenue",
    )


def invoice_totals(tx: DataFrame) -> DataFrame:
    return tx.groupBy("invoice_no").agg(F.sum("line_amount").alias("total"))


def average_invoice(tx: DataFrame) -> DataFrame:
    """Mean of invoice totals (all lines) over invoices whose total is positive."""
    return invoice_totals(tx).where(F.col("total") > 0).agg(
        F.avg(F.col("total").cast("double")).alias("avg_invoice_amount")
    )


def invoice_amounts(tx: DataFrame) -> DataFrame:
    """Per-invoice sum of the lines with a positive amount."""
    return (
        tx.where(F.col("line_amount") > 0)
        .groupBy("invoice_no")
        .agg(F.sum("line_amount").cast("decimal(38,2)").alias("invoice_amount"))
    )


def central_summary(values: DataFrame, col: str) -> DataFrame:
    """min, max, mean, interpolated median and smallest most-frequent value of one column (one row)."""
    v = F.col(col)
    base = values.agg(
        F.min(v).cast("double").alias("min"),
        F.max(v).cast("double").alias("max"),
        F.avg(v).cast("double").alias("mean"),
    )
    median = exact_quantiles(values, col, [0.5], names=["median"]).select("median").scalar()
    # Mode: the most frequent value, smallest on ties, from per-value counts (partial aggregation).
    counts = values.where(v.isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    mode = counts.agg(F.min(F.struct((-F.col("_n")).alias("k"), v.alias("v"))).getField("v")).scalar()
    return base.select("min", "max", "mean", median.alias("median"), mode.cast("double").alias("mode"))


def invoice_distribution(amounts: DataFrame, q: float = 0.85) -> DataFrame:
    """Central summary of invoice amounts, for all invoices and for those at or below the q quantile.

    Amounts are reduced to one row per distinct value and ranked once. Those up
    to the cut are the start of that ranking, so both medians, the cut and all
    other figures are read from it.
    """
    v, n = F.col("v"), F.col("_n")
    values = amounts.select(F.col("invoice_amount").cast("double").alias("v")).where(v.isNotNull())
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("_n"))
    ranked = materialize(running_count(counts, ["v"], weight="_n", before="_before", total="_total"))

    def quantile(share: float, size: int) -> Column:
        """The interpolated quantile of the first ``size`` ranked amounts."""
        place = share * max(size - 1, 0)
        low, high = (F.max(F.when((F.col("_before") <= k) & (F.col("_before") + n > k), v)) for k in (math.floor(place), math.ceil(place)))
        return low + (high - low) * F.lit(place - math.floor(place))

    total = ranked.agg(F.sum("_n")).first()[0] or 0
    cut = ranked.agg(quantile(q, total)).first()[0]
    inside = v <= F.lit(cut).cast("double")
    size_in = ranked.where(inside).agg(F.sum("_n")).first()[0] or 0
    # Min over (-count, value) is the smallest of the most frequent amounts.
    mode = F.struct((-n).alias("k"), v.alias("v"))
    s = ranked.agg(
        F.min("v").alias("min_all"), F.max("v").alias("max_all"), (F.sum(v * n) / F.sum(n)).alias("mean_all"),
        F.min(mode).getField("v").alias("mode_all"), quantile(0.5, total).alias("median_all"),
        F.min(F.when(inside, v)).alias("min_in"), F.max(F.when(inside, v)).alias("max_in"),
        (F.sum(F.when(inside, v * n)) / F.sum(F.when(inside, n))).alias("mean_in"),
        F.min(F.when(inside, mode)).getField("v").alias("mode_in"), quantile(0.5, size_in).alias("median_in"),
    )
    rows = F.array(
        F.struct(F.lit("all").alias("population"), F.col("min_all").alias("min"), F.col("max_all").alias("max"),
                 F.col("mean_all").alias("mean"), F.col("median_all").alias("median"),
                 F.col("mode_all").alias("mode")),
        F.struct(F.lit("upto_p85").alias("population"), F.col("min_in").alias("min"), F.col("max_in").alias("max"),
                 F.col("mean_in").alias("mean"), F.col("median_in").alias("median"),
                 F.col("mode_in").alias("mode")),
    )
    return s.select(F.inline(rows))


def invoice_quantiles_approx(amounts: DataFrame, qs=(0.25, 0.5, 0.75, 0.85), accuracy: int = 10000) -> DataFrame:
    """One-pass approximate quantiles: the rank error is at most n / accuracy."""
    arr = amounts.agg(
        F.percentile_approx(F.col("invoice_amount").cast("double"), list(qs), accuracy).alias("vals")
    )
    return arr.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("vals").alias("value")))
    ).select(F.col("col.q").alias("q"), F.col("col.value").alias("value"))


def monthly_orders(tx: DataFrame) -> DataFrame:
    pairs = tx.select("invoice_no", "invoice_date", "year_month").distinct()
    counted = pairs.groupBy("year_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_if(F.col("invoice_no").startswith("C")).cast("bigint").alias("canceled"),
    )
    return counted.withColumn("placed", F.col("orders") - 2 * F.col("canceled"))


def monthly_sales(tx: DataFrame) -> DataFrame:
    return tx.groupBy("year_month").agg(F.sum("line_amount").cast("decimal(38,2)").alias("sales"))


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Percent change from the previous month present.

    The window has no partition key, but it runs over the monthly totals:
    one row per month, bounded by the calendar, not by the data.
    """
    growth = period_change("sales", [], ["year_month"]) * 100
    return sales.select("year_month", "sales", growth.alias("growth_pct"))


def monthly_active_customers(tx: DataFrame) -> DataFrame:
    return tx.groupBy("year_month").agg(F.count_distinct("customer_id").cast("bigint").alias("active_customers"))


def new_vs_existing(tx: DataFrame) -> DataFrame:
    """Distinct customers per month split by whether the month is their first; zero-filled."""
    active = tx.where(F.col("customer_id").isNotNull()).select("customer_id", "year_month").distinct()
    # After the distinct a customer has at most one row per month, so this window's partitions are bounded by
    # the calendar; it replaces a second scan and a join back.
    tagged = active.withColumn("first_month", F.min("year_month").over(Window.partitionBy("customer_id")))
    counts = tagged.groupBy("year_month").agg(
        F.count_if(F.col("year_month") == F.col("first_month")).alias("new_customers"),
        F.count_if(F.col("year_month") > F.col("first_month")).alias("existing_customers"),
    )
    months = tx.select("year_month").distinct()
    return months.join(counts, "year_month", "left").select(
        "year_month",
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
        F.coalesce("existing_customers", F.lit(0)).cast("bigint").alias("existing_customers"),
    )


def month_number(year_month: str) -> Column:
    """Months since year 0 of a YYYYMM key, so that the difference of two counts calendar months."""
    return F.expr(f"CAST({year_month} div 100 * 12 + {year_month} % 100 - 1 AS INT)")


def customer_retention(tx: DataFrame) -> DataFrame:
    """Customers of each month's newcomers who are active 0, 1, 2 ... months later, up to the latest month of any line.

    Lines shrink to one row per customer and month before anything else, so a
    customer's window holds at most one row per calendar month.
    """
    active = tx.where("customer_id IS NOT NULL AND year_month IS NOT NULL").select("customer_id", "year_month").distinct()
    active = active.withColumn("cohort", F.min("year_month").over(Window.partitionBy("customer_id")))
    since = (month_number("year_month") - month_number("cohort")).alias("months_since")
    counts = active.groupBy("cohort", since).agg(F.count(F.lit(1)).alias("customers"))
    counts = materialize(counts)
    latest = tx.agg(F.max("year_month").alias("latest")).select(month_number("latest")).scalar()
    # At most one row per pair of calendar months from here on.
    sizes = counts.where("months_since = 0").select("cohort", F.col("customers").alias("size"), latest.alias("latest"))
    months = F.explode(F.sequence(F.lit(0), F.col("latest") - month_number("cohort")))
    grid = sizes.select("cohort", "size", months.alias("months_since"))
    customers = F.coalesce("customers", F.lit(0)).cast("bigint")
    return grid.join(counts, ["cohort", "months_since"], "left").select(
        "cohort", "months_since", customers.alias("customers"), (customers / F.col("size")).alias("share")
    )


def customer_returns(tx: DataFrame) -> DataFrame:
    """Purchases, cancellations and their ratio per customer who has lines of both kinds."""
    canceled = F.col("is_canceled")
    sums = tx.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.sum(F.when(~canceled, F.col("line_amount"))).cast("decimal(38,2)").alias("bought"),
        (-F.sum(F.when(canceled, F.col("line_amount")))).cast("decimal(38,2)").alias("returned"),
        F.count_if(canceled).alias("_canceled"),
        F.count_if(~canceled).alias("_placed"),
    )
    rate = F.try_divide(F.col("returned").cast("double"), F.col("bought").cast("double"))
    both = sums.where("_canceled > 0 AND _placed > 0")
    return both.select("customer_id", "bought", "returned", rate.alias("return_rate"))


def _rfm(lines: DataFrame, reference: Column) -> DataFrame:
    """Recency (whole days from the last purchase to ``reference``), distinct invoices and spend.

    Lines are first reduced per (customer, invoice); the second aggregation
    works on that smaller table and counts invoices without a distinct.
    """
    per_invoice = lines.groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_date").alias("last"), F.sum("line_amount").alias("amount")
    )
    per_customer = per_invoice.groupBy("customer_id").agg(
        F.max("last").alias("last"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.sum("amount").cast("decimal(38,2)").alias("monetary"),
    )
    return per_customer.select(
        "customer_id",
        elapsed_days(F.col("last"), reference).cast("int").alias("recency"),
        "frequency",
        "monetary",
    )


def rfm_all(tx: DataFrame) -> DataFrame:
    """RFM over all lines; the reference instant is the latest invoice time overall plus one day."""
    latest = tx.agg(F.max("invoice_date")).scalar()
    reference = latest + F.expr("INTERVAL 1 DAY")
    return _rfm(tx.where(F.col("customer_id").isNotNull()), reference)


def clean_lines(tx: DataFrame) -> DataFrame:
    """Complete lines with positive quantity and amount."""
    return tx.dropna().where((F.col("quantity") > 0) & (F.col("line_amount") > 0))


def rfm_clean(tx: DataFrame, as_of: str = "2012-01-01 00:00:00") -> DataFrame:
    """RFM over clean lines, against a fixed instant."""
    return _rfm(clean_lines(tx), F.lit(as_of).cast("timestamp_ntz"))


def rfm_scores(rfm: DataFrame) -> DataFrame:
    """Quintile scores: recency reversed, frequency by unique rank, monetary direct, and their code.

    The recency and monetary edges come from one exact-quantile pass over both
    columns; they enter the scoring as literals.
    """
    rfm = materialize(rfm)
    edges = quantile_edges(rfm, ["recency", "monetary"], 5)
    scored = rfm.withColumns(
        {
            "r_score": bins_from_edges("recency", edges["recency"], reverse=True),
            "m_score": bins_from_edges("monetary", edges["monetary"]),
        }
    )
    order = [F.col("frequency").asc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    scored = running_count(scored, order, before="_before", total="_customers")
    scored = scored.withColumn("f_score", rank_bins(F.col("_before") + 1, "_customers", 5))
    code = F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    return scored.select(
        "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", code.alias("rfm_code")
    )


# Segment names over (recency score, frequency score); the grid covers all 25 pairs once.
SEGMENT_RULES = [
    ((5, 5), (1, 1), "New Customers"),
    ((5, 5), (2, 3), "Potential Loyalists"),
    ((5, 5), (4, 5), "Champions"),
    ((4, 4), (1, 1), "Promising"),
    ((4, 4), (2, 3), "Potential Loyalists"),
    ((4, 4), (4, 5), "Loyal Customers"),
    ((3, 3), (1, 2), "About to Sleep"),
    ((3, 3), (3, 3), "Need Attention"),
    ((3, 3), (4, 5), "Loyal Customers"),
    ((1, 2), (1, 2), "Hibernating"),
    ((1, 2), (3, 4), "At Risk"),
    ((1, 2), (5, 5), "Can't Lose"),
]


def segment_of(r: Column, f: Column) -> Column:
    cases = [
        (r.between(r_lo, r_hi) & f.between(f_lo, f_hi), name) for (r_lo, r_hi), (f_lo, f_hi), name in SEGMENT_RULES
    ]
    return label_when(cases, None)


def rfm_segments(scores: DataFrame) -> DataFrame:
    return scores.select(
        "customer_id", "r_score", "f_score", "m_score", "rfm_code",
        segment_of(F.col("r_score"), F.col("f_score")).alias("segment"),
    )


def segment_summary(scores: DataFrame) -> DataFrame:
    """Customers and mean recency, frequency and spend per segment (scores must carry ``segment``)."""
    return scores.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg("recency").cast("double").alias("avg_recency"),
        F.avg("frequency").cast("double").alias("avg_frequency"),
        F.avg("monetary").cast("double").alias("avg_monetary"),
    )


def top_products_by_quantity(raw: DataFrame, k: int = 5) -> DataFrame:
    lines = raw.where(F.col("description").isNotNull())
    top = top_groups(lines, "description", F.sum("quantity").cast("bigint"), k, "total_quantity")
    return top.select("rank", "description", "total_quantity")


def top_lines_by_price(raw: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("price").desc_nulls_last(), F.col("invoice_no"), F.col("stock_code"), F.col("invoice_date")]
    return raw.orderBy(*order).limit(k).select("invoice_no", "stock_code", "description", "quantity", "price")


def country_line_counts(raw: DataFrame) -> DataFrame:
    return (
        raw.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
        .orderBy(F.col("lines").desc(), F.col("country"))
    )


def top_countries_by_revenue(tx: DataFrame, k: int = 5) -> DataFrame:
    top = top_groups(tx, "country", F.sum("line_amount").cast("decimal(38,2)"), k, "revenue")
    return top.select("rank", "country", "revenue")


def null_profile(df: DataFrame) -> DataFrame:
    """Type, missing and present counts per column, all from one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        miss = F.col(f.name).isNull()
        if f.dataType.typeName() in ("double", "float"):
            miss = miss | F.isnan(f.name)
        aggs.append(F.count_if(miss).alias(f"_m{i}"))
    one = df.agg(*aggs)
    rows = ", ".join(
        f"'{f.name}', '{f.dataType.simpleString()}', _m{i}" for i, f in enumerate(df.schema.fields)
    )
    stacked = one.selectExpr("_rows", f"stack({len(df.schema.fields)}, {rows}) as (column_name, data_type, missing)")
    return stacked.select(
        "column_name", "data_type", F.col("missing").cast("bigint"), (F.col("_rows") - F.col("missing")).cast("bigint").alias("present")
    )


def customers_with_code(scores: DataFrame, code: str) -> DataFrame:
    """Customers whose three-digit RFM code equals ``code`` ('555' are the best, '111' the least engaged)."""
    return scores.where(F.col("rfm_code") == code)


def rfm_code_counts(scores: DataFrame) -> DataFrame:
    """Customers per RFM code, largest first."""
    return (
        scores.groupBy("rfm_code")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
        .orderBy(F.col("customers").desc(), F.col("rfm_code"))
    )


def customers_per_country(tx: DataFrame) -> DataFrame:
    """Distinct identified customers per country (a customer buying from two countries counts in both)."""
    return (
        tx.where(F.col("customer_id").isNotNull())
        .groupBy("country")
        .agg(F.count_distinct("customer_id").cast("bigint").alias("customers"))
    )


# Blocks into which products are divided, and scores (customers times products) that one task holds for a block.
PRODUCT_BLOCKS = 32
SCORES_PER_TASK = 8_000_000


def count_pairs(baskets: DataFrame) -> DataFrame:
    """(block, product, other, invoices): how many baskets hold both products; ``other`` may be the product itself.

    ``baskets`` has an array of distinct product numbers per invoice. A basket
    travels once to every block in which it has products, and the task of a
    block makes and counts its pairs, so no pair is shuffled.
    """
    blocks = F.array_distinct(F.transform("products", lambda p: p % PRODUCT_BLOCKS))
    # More partitions than blocks, so that few blocks share a task.
    dealt = baskets.select("products", F.explode(blocks).alias("block")).repartition(4 * PRODUCT_BLOCKS, "block")
    own = F.filter("products", lambda p: p % PRODUCT_BLOCKS == F.col("block"))
    pairs = dealt.select("block", "products", F.explode(own).alias("product"))
    pairs = pairs.select("block", "product", F.explode("products").alias("other"))
    return pairs.groupBy("block", "product", "other").agg(F.count(F.lit(1)).alias("invoices"))


def _best_of_block(k: int):
    """Adds up the scores of some customers for one block of products and keeps the k best of each customer."""

    def add(rows: pa.Table) -> pa.Table:
        owners, pairs = rows["customers"].combine_chunks(), rows["pairs"].combine_chunks()
        customers, products = np.unique(owners.flatten()), np.unique(pairs.flatten().field("product"))
        scores = np.zeros((len(customers), len(products)), np.int64)
        held = np.zeros(scores.shape, bool)
        for other, who, pair in zip(rows["other"].to_numpy(), owners, pairs, strict=True):
            at = np.searchsorted(customers, who.values)
            to = np.searchsorted(products, pair.values.field("product"))
            scores[np.ix_(at, to)] += pair.values.field("invoices").to_numpy()
            held[np.ix_(at, np.flatnonzero(products == other))] = True
        scores[held] = 0
        # A stable sort leaves equal scores in the order of the products.
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        found = np.take_along_axis(scores, best, 1)
        who = np.repeat(customers, best.shape[1])[found.ravel() > 0]
        best, found = best[found > 0], found[found > 0]
        return pa.table({"customer_id": who, "product": products[best], "score": found})

    return add


def recommend_products(tx: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """The k products most often bought together with those of each customer, who holds none of them yet.

    Two products' pair count is the number of invoices that hold both. Pairs
    and scores are added up block by block, as in a product of large matrices:
    a task gets what its block of products needs and holds its sums, so what
    is shuffled follows the baskets and not their pairs. Postage and fees,
    whose codes do not start with a digit, are no products.
    """
    lines = clean_lines(tx).where(F.col("stock_code").rlike("^[0-9]"))
    # Numbers in the order of the codes, so that ties are broken alike.
    products = number_rows(lines.select("stock_code").distinct(), ["stock_code"], "product")
    products = materialize(products.select("stock_code", F.col("product").cast("int").alias("product")))
    lines = lines.join(products, "stock_code").select("customer_id", "invoice_no", "product")
    held = lines.join(customers.select("customer_id"), "customer_id", "left_semi").select("customer_id", F.col("product").alias("other"))
    held = materialize(held.distinct())
    shares = held.select("customer_id").distinct().count() * products.count() // (PRODUCT_BLOCKS * SCORES_PER_TASK) + 1
    share = F.pmod(F.hash("customer_id"), F.lit(shares)).alias("share")
    owners = held.groupBy("other", share).agg(F.collect_list("customer_id").alias("customers"))

    pairs = count_pairs(lines.groupBy("invoice_no").agg(F.collect_set("product").alias("products")))
    pairs = pairs.groupBy("block", "other").agg(F.collect_list(F.struct("product", "invoices")).alias("pairs"))
    scores = owners.join(pairs, "other").groupBy("share", "block")
    best = scores.applyInArrow(_best_of_block(k), "customer_id bigint, product int, score bigint")
    order = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("product"))
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(products, "product").select("customer_id", "rank", "stock_code", "score")


def monthly_report(tx: DataFrame) -> DataFrame:
    """Orders, sales, growth and customers per month, from one pass over the lines.

    Lines are first reduced to one row per order and customer, on which every
    figure can be taken. The figures are tables of one row per month.
    """
    orders = materialize(
        tx.groupBy("year_month", "invoice_no", "invoice_date", "customer_id").agg(F.sum("line_amount").alias("line_amount"))
    )
    figures = monthly_orders(orders)
    for more in [monthly_growth(monthly_sales(orders)), monthly_active_customers(orders), new_vs_existing(orders)]:
        figures = figures.unionByName(more, allowMissingColumns=True)
    # Grouping, unlike a join, also brings the rows without a month together.
    columns = [c for c in figures.columns if c != "year_month"]
    return figures.groupBy("year_month").agg(*[F.max(c).alias(c) for c in columns])


def customer_sketches(lines: DataFrame) -> DataFrame:
    """One row per calendar month (yyyy-MM) with a sketch of the distinct customers in its lines.

    Sketches have a fixed size and can be united, so longer periods never need
    the lines again. The standard error of an estimate is below one percent.
    """
    month = F.date_format("invoice_date", "yyyy-MM").alias("month")
    return lines.groupBy(month).agg(F.hll_sketch_agg("customer_id", 14).alias("customers"))


def customers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers per month, quarter and year, from monthly sketches alone."""
    first = F.to_date("month", "yyyy-MM")
    period = lambda name: F.struct(F.lit(name).alias("period"), F.trunc(first, name).alias("period_start"))
    each = sketches.select(F.explode(F.array(*map(period, ("month", "quarter", "year")))).alias("in"), "customers")
    united = each.groupBy("in").agg(F.hll_union_agg("customers").alias("customers"))
    return united.select("in.*", F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).cast("double").alias("customers"))
