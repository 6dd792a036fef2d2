"""Runnable retail queries over a folder of input tables, with DuckDB SQL stating what each returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.plans import retail as R
from lakeloom.session import new_run_id
from lakeloom.sources.catalog import replace_partitions, save_table, write_partition_files
from lakeloom.tables import load


def _raw(spark, d):
    return load(spark, d, "retail_lines")


def _tx(spark, d):
    return R.prepare_transactions(_raw(spark, d))


def prepare_transactions(spark: SparkSession, d: str) -> DataFrame:
    return _tx(spark, d)


def retail_overview(spark: SparkSession, d: str) -> DataFrame:
    return R.retail_overview(_tx(spark, d))


def average_invoice(spark: SparkSession, d: str) -> DataFrame:
    return R.average_invoice(_tx(spark, d))


def invoice_amounts(spark: SparkSession, d: str) -> DataFrame:
    return R.invoice_amounts(_tx(spark, d))


def invoice_distribution(spark: SparkSession, d: str) -> DataFrame:
    return R.invoice_distribution(R.invoice_amounts(_tx(spark, d)), 0.85)


def invoice_quantiles_approx(spark: SparkSession, d: str) -> DataFrame:
    return R.invoice_quantiles_approx(R.invoice_amounts(_tx(spark, d)))


def monthly_orders(spark: SparkSession, d: str) -> DataFrame:
    return R.monthly_orders(_tx(spark, d))


def monthly_sales(spark: SparkSession, d: str) -> DataFrame:
    return R.monthly_sales(_tx(spark, d))


def monthly_growth(spark: SparkSession, d: str) -> DataFrame:
    return R.monthly_growth(R.monthly_sales(_tx(spark, d)))


def monthly_active_customers(spark: SparkSession, d: str) -> DataFrame:
    return R.monthly_active_customers(_tx(spark, d))


def new_vs_existing(spark: SparkSession, d: str) -> DataFrame:
    return R.new_vs_existing(_tx(spark, d))


def retail_null_profile(spark: SparkSession, d: str) -> DataFrame:
    return R.null_profile(_raw(spark, d))


def rfm_all(spark: SparkSession, d: str) -> DataFrame:
    return R.rfm_all(_tx(spark, d))


def rfm_clean(spark: SparkSession, d: str) -> DataFrame:
    return R.rfm_clean(_tx(spark, d), "2012-01-01 00:00:00")


def rfm_scores(spark: SparkSession, d: str) -> DataFrame:
    return R.rfm_scores(R.rfm_all(_tx(spark, d)))


def rfm_clean_scores(spark: SparkSession, d: str) -> DataFrame:
    """Quintile scores of each customer over complete, positive lines, against a fixed date."""
    return R.rfm_scores(R.rfm_clean(_tx(spark, d)))


def rfm_segments(spark: SparkSession, d: str) -> DataFrame:
    return R.rfm_segments(R.rfm_scores(R.rfm_all(_tx(spark, d))))


def segment_summary(spark: SparkSession, d: str) -> DataFrame:
    scores = R.rfm_scores(R.rfm_all(_tx(spark, d)))
    return R.segment_summary(scores.withColumn("segment", R.segment_of(scores["r_score"], scores["f_score"])))


def retail_segmentation_job(spark: SparkSession, d: str) -> DataFrame:
    """Lines to RFM scores and segments (published), then the per-segment summary (published)."""
    scores = R.rfm_scores(R.rfm_all(_tx(spark, d)))
    segmented = scores.withColumn("segment", R.segment_of(scores["r_score"], scores["f_score"]))
    saved = save_table(segmented, "retail.customer_segments")
    summary = R.segment_summary(saved)
    return save_table(summary, "retail.segment_summary").select(
        "segment", "customers", "avg_recency", "avg_frequency", "avg_monetary"
    )


def winback_recommendations(spark: SparkSession, d: str) -> DataFrame:
    """Five products to offer to each valuable customer who stopped buying."""
    tx = _tx(spark, d)
    scores = R.rfm_scores(R.rfm_clean(tx))
    lost = scores.where(R.segment_of(scores["r_score"], scores["f_score"]) == "Can't Lose")
    return R.recommend_products(tx, lost)


def customers_per_period(spark: SparkSession, d: str) -> DataFrame:
    """Approximate distinct customers per month, quarter and year.

    Monthly summaries are stored one partition each, so a new month adds its own and the rest stays.
    """
    table = f"retail.customer_sketches_{new_run_id()}"
    path, sketches = write_partition_files(R.customer_sketches(_tx(spark, d)), table, "month")
    replace_partitions(spark, table, "month", path, sketches)
    return R.customers_per_period(spark.table(table))


def top_products_by_quantity(spark: SparkSession, d: str) -> DataFrame:
    return R.top_products_by_quantity(_raw(spark, d))


def top_lines_by_price(spark: SparkSession, d: str) -> DataFrame:
    return R.top_lines_by_price(_raw(spark, d))


def country_line_counts(spark: SparkSession, d: str) -> DataFrame:
    return R.country_line_counts(_raw(spark, d))


def top_countries_by_revenue(spark: SparkSession, d: str) -> DataFrame:
    return R.top_countries_by_revenue(_tx(spark, d))


def customer_retention(spark: SparkSession, d: str) -> DataFrame:
    return R.customer_retention(_tx(spark, d))


def customer_returns(spark: SparkSession, d: str) -> DataFrame:
    return R.customer_returns(_tx(spark, d))


def champion_customers(spark: SparkSession, d: str) -> DataFrame:
    """Customers scoring 5 on recency, frequency and monetary value (code '555')."""
    scores = R.rfm_scores(R.rfm_all(_tx(spark, d)))
    return R.customers_with_code(scores, "555").select("customer_id", "recency", "frequency", "monetary")


def rfm_code_counts(spark: SparkSession, d: str) -> DataFrame:
    return R.rfm_code_counts(R.rfm_scores(R.rfm_all(_tx(spark, d))))


def clean_segment_summary(spark: SparkSession, d: str) -> DataFrame:
    """Segment summary over the clean-line RFM measures (fixed as-of date) instead of all lines."""
    scores = R.rfm_scores(R.rfm_clean(_tx(spark, d), "2012-01-01 00:00:00"))
    return R.segment_summary(scores.withColumn("segment", R.segment_of(scores["r_score"], scores["f_score"])))


def customers_per_country(spark: SparkSession, d: str) -> DataFrame:
    return R.customers_per_country(_tx(spark, d))


# ------------------------------------------- the same results stated in DuckDB SQL

PREPARE_TRANSACTIONS_SQL = """
SELECT invoice_no, stock_code, description, quantity,
       CAST(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS invoice_date,
       price, customer_id, country,
       CAST(quantity * price AS DECIMAL(21,2)) AS line_amount,
       CAST(year(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')) * 100
            + month(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS year_month,
       coalesce(starts_with(invoice_no, 'C'), false) AS is_canceled
FROM retail_lines
"""

_TX = f"({PREPARE_TRANSACTIONS_SQL}) tx"

RETAIL_OVERVIEW_SQL = f"""
SELECT count(*) AS lines, count(DISTINCT customer_id) AS customers, count(DISTINCT stock_code) AS products,
       count(DISTINCT invoice_no) AS invoices, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
       CAST(sum(line_amount) AS DECIMAL(38,2)) AS net_revenue
FROM {_TX}
"""

AVERAGE_INVOICE_SQL = f"""
SELECT avg(CAST(total AS DOUBLE)) AS avg_invoice_amount
FROM (SELECT invoice_no, sum(line_amount) AS total FROM {_TX} GROUP BY invoice_no) t WHERE total > 0
"""

INVOICE_AMOUNTS_SQL = f"""
SELECT invoice_no, CAST(sum(line_amount) AS DECIMAL(38,2)) AS invoice_amount
FROM {_TX} WHERE line_amount > 0 GROUP BY invoice_no
"""

INVOICE_DISTRIBUTION_SQL = f"""
WITH v AS (SELECT CAST(invoice_amount AS DOUBLE) AS v FROM ({INVOICE_AMOUNTS_SQL}) a),
cut AS (SELECT quantile_cont(v, 0.85) AS c FROM v),
pops AS (SELECT 'all' AS population, v FROM v
         UNION ALL SELECT 'upto_p85', v FROM v WHERE v <= (SELECT c FROM cut)),
modes AS (SELECT population, v, count(*) AS n FROM pops GROUP BY population, v)
SELECT population, min(v) AS min, max(v) AS max, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
       (SELECT m.v FROM modes m WHERE m.population = p.population ORDER BY m.n DESC, m.v LIMIT 1) AS mode
FROM pops p GROUP BY population
"""

MONTHLY_ORDERS_SQL = f"""
SELECT year_month, count(*) AS orders, count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS canceled,
       count(*) - 2 * count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS placed
FROM (SELECT DISTINCT invoice_no, invoice_date, year_month FROM {_TX}) p GROUP BY year_month
"""

MONTHLY_SALES_SQL = f"""
SELECT year_month, CAST(sum(line_amount) AS DECIMAL(38,2)) AS sales FROM {_TX} GROUP BY year_month
"""

MONTHLY_GROWTH_SQL = f"""
SELECT year_month, sales,
       (CAST(sales AS DOUBLE) / nullif(CAST(lag(sales) OVER (ORDER BY year_month) AS DOUBLE), 0) - 1) * 100
         AS growth_pct
FROM ({MONTHLY_SALES_SQL}) s
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
SELECT year_month, count(DISTINCT customer_id) AS active_customers FROM {_TX} GROUP BY year_month
"""

NEW_VS_EXISTING_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, year_month FROM {_TX} WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(year_month) AS first_month FROM a GROUP BY customer_id),
months AS (SELECT DISTINCT year_month FROM {_TX})
SELECT m.year_month,
       count(a.customer_id) FILTER (WHERE a.year_month = f.first_month) AS new_customers,
       count(a.customer_id) FILTER (WHERE a.year_month > f.first_month) AS existing_customers
FROM months m LEFT JOIN a ON a.year_month = m.year_month LEFT JOIN f ON f.customer_id = a.customer_id
GROUP BY m.year_month
"""

RETAIL_NULL_PROFILE_SQL = """
SELECT 'invoice_no' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE invoice_no IS NULL) AS missing,
       count(invoice_no) AS present FROM retail_lines
UNION ALL SELECT 'stock_code', 'string', count(*) FILTER (WHERE stock_code IS NULL), count(stock_code) FROM retail_lines
UNION ALL SELECT 'description', 'string', count(*) FILTER (WHERE description IS NULL), count(description) FROM retail_lines
UNION ALL SELECT 'quantity', 'int', count(*) FILTER (WHERE quantity IS NULL), count(quantity) FROM retail_lines
UNION ALL SELECT 'invoice_date', 'string', count(*) FILTER (WHERE invoice_date IS NULL), count(invoice_date)
          FROM retail_lines
UNION ALL SELECT 'price', 'decimal(10,2)', count(*) FILTER (WHERE price IS NULL), count(price) FROM retail_lines
UNION ALL SELECT 'customer_id', 'bigint', count(*) FILTER (WHERE customer_id IS NULL), count(customer_id)
          FROM retail_lines
UNION ALL SELECT 'country', 'string', count(*) FILTER (WHERE country IS NULL), count(country) FROM retail_lines
"""

RFM_ALL_SQL = f"""
SELECT customer_id,
       CAST(floor((epoch((SELECT max(invoice_date) FROM {_TX}) + INTERVAL 1 DAY) - epoch(max(invoice_date)))
                  / 86400) AS INTEGER) AS recency,
       count(DISTINCT invoice_no) AS frequency, CAST(sum(line_amount) AS DECIMAL(38,2)) AS monetary
FROM {_TX} WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

RFM_CLEAN_SQL = f"""
SELECT customer_id,
       CAST(floor((epoch(TIMESTAMP '2012-01-01 00:00:00') - epoch(max(invoice_date))) / 86400) AS INTEGER)
         AS recency,
       count(DISTINCT invoice_no) AS frequency, CAST(sum(line_amount) AS DECIMAL(38,2)) AS monetary
FROM {_TX}
WHERE quantity > 0 AND line_amount > 0 AND invoice_no IS NOT NULL AND stock_code IS NOT NULL
  AND description IS NOT NULL AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL
  AND customer_id IS NOT NULL AND country IS NOT NULL
GROUP BY customer_id
"""

RFM_SCORES_SQL = f"""
WITH r AS ({RFM_ALL_SQL}),
e AS (SELECT quantile_cont(CAST(recency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS re,
             quantile_cont(CAST(monetary AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS me, count(*) AS n FROM r),
k AS (SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS rk FROM r)
SELECT customer_id, recency, frequency, monetary,
       CAST(6 - (1 + len(list_filter(e.re, lambda x: x < recency))) AS INTEGER) AS r_score,
       CAST(CASE WHEN e.n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * (rk - 1) / (e.n - 1))) END AS INTEGER) AS f_score,
       CAST(1 + len(list_filter(e.me, lambda x: x < CAST(monetary AS DOUBLE))) AS INTEGER) AS m_score,
       CAST(6 - (1 + len(list_filter(e.re, lambda x: x < recency))) AS VARCHAR)
         || CAST(CASE WHEN e.n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * (rk - 1) / (e.n - 1))) END AS INTEGER)
         || CAST(1 + len(list_filter(e.me, lambda x: x < CAST(monetary AS DOUBLE))) AS VARCHAR) AS rfm_code
FROM k, e
"""

_SEGMENT_CASE = """
CASE WHEN r_score = 5 AND f_score = 1 THEN 'New Customers'
     WHEN r_score = 5 AND f_score IN (2, 3) THEN 'Potential Loyalists'
     WHEN r_score = 5 AND f_score IN (4, 5) THEN 'Champions'
     WHEN r_score = 4 AND f_score = 1 THEN 'Promising'
     WHEN r_score = 4 AND f_score IN (2, 3) THEN 'Potential Loyalists'
     WHEN r_score = 4 AND f_score IN (4, 5) THEN 'Loyal Customers'
     WHEN r_score = 3 AND f_score IN (1, 2) THEN 'About to Sleep'
     WHEN r_score = 3 AND f_score = 3 THEN 'Need Attention'
     WHEN r_score = 3 AND f_score IN (4, 5) THEN 'Loyal Customers'
     WHEN r_score IN (1, 2) AND f_score IN (1, 2) THEN 'Hibernating'
     WHEN r_score IN (1, 2) AND f_score IN (3, 4) THEN 'At Risk'
     WHEN r_score IN (1, 2) AND f_score = 5 THEN 'Can''t Lose' END
"""

RFM_SEGMENTS_SQL = f"""
SELECT customer_id, r_score, f_score, m_score, rfm_code, {_SEGMENT_CASE} AS segment FROM ({RFM_SCORES_SQL}) s
"""

SEGMENT_SUMMARY_SQL = f"""
SELECT {_SEGMENT_CASE} AS segment, count(*) AS customers, avg(recency) AS avg_recency,
       avg(frequency) AS avg_frequency, avg(CAST(monetary AS DOUBLE)) AS avg_monetary
FROM ({RFM_SCORES_SQL}) s GROUP BY 1
"""

RETAIL_SEGMENTATION_JOB_SQL = SEGMENT_SUMMARY_SQL

TOP_PRODUCTS_BY_QUANTITY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, description) AS INTEGER) AS rank, description,
       total_quantity
FROM (SELECT description, sum(quantity) AS total_quantity FROM retail_lines WHERE description IS NOT NULL
      GROUP BY description) t
ORDER BY total_quantity DESC, description LIMIT 5
"""

TOP_LINES_BY_PRICE_SQL = """
SELECT invoice_no, stock_code, description, quantity, price FROM retail_lines
ORDER BY price DESC, invoice_no, stock_code, invoice_date LIMIT 5
"""

COUNTRY_LINE_COUNTS_SQL = """
SELECT country, count(*) AS lines FROM retail_lines WHERE country IS NOT NULL GROUP BY country
ORDER BY lines DESC, country
"""

TOP_COUNTRIES_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country) AS INTEGER) AS rank, country, revenue
FROM (SELECT country, CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue FROM {_TX} GROUP BY country) t
ORDER BY revenue DESC, country LIMIT 5
"""

CHAMPION_CUSTOMERS_SQL = f"""
SELECT customer_id, recency, frequency, monetary FROM ({RFM_SCORES_SQL}) s WHERE rfm_code = '555'
"""

RFM_CODE_COUNTS_SQL = f"""
SELECT rfm_code, count(*) AS customers FROM ({RFM_SCORES_SQL}) s GROUP BY rfm_code ORDER BY customers DESC, rfm_code
"""

CUSTOMERS_PER_COUNTRY_SQL = f"""
SELECT country, count(DISTINCT customer_id) AS customers FROM {_TX} WHERE customer_id IS NOT NULL GROUP BY country
"""

RFM_CLEAN_SCORES_SQL = RFM_SCORES_SQL.replace(RFM_ALL_SQL, RFM_CLEAN_SQL)

CLEAN_SEGMENT_SUMMARY_SQL = f"""
SELECT {_SEGMENT_CASE} AS segment, count(*) AS customers, avg(recency) AS avg_recency,
       avg(frequency) AS avg_frequency, avg(CAST(monetary AS DOUBLE)) AS avg_monetary
FROM ({RFM_CLEAN_SCORES_SQL}) s GROUP BY 1
"""

WINBACK_RECOMMENDATIONS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT customer_id, invoice_no, stock_code FROM {_TX}
  WHERE quantity > 0 AND line_amount > 0 AND invoice_no IS NOT NULL AND regexp_matches(stock_code, '^[0-9]')
    AND description IS NOT NULL AND invoice_date IS NOT NULL AND customer_id IS NOT NULL AND country IS NOT NULL),
baskets AS (SELECT DISTINCT invoice_no, stock_code FROM lines),
pairs AS (SELECT a.stock_code AS owned, b.stock_code, count(*) AS n
          FROM baskets a JOIN baskets b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code GROUP BY ALL),
held AS (SELECT DISTINCT l.customer_id, l.stock_code FROM lines l JOIN ({RFM_CLEAN_SCORES_SQL}) s
         ON l.customer_id = s.customer_id WHERE s.r_score <= 2 AND s.f_score = 5),
scored AS (SELECT h.customer_id, p.stock_code, CAST(sum(p.n) AS BIGINT) AS score FROM held h JOIN pairs p
           ON h.stock_code = p.owned GROUP BY ALL)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS INTEGER) AS rank,
       stock_code, score
FROM scored s WHERE NOT EXISTS (FROM held h WHERE h.customer_id = s.customer_id AND h.stock_code = s.stock_code)
QUALIFY rank <= 5
"""

MONTHLY_REPORT_SQL = f"""
SELECT o.year_month, o.orders, o.canceled, o.placed, g.sales, g.growth_pct, a.active_customers, n.new_customers,
       n.existing_customers
FROM ({MONTHLY_ORDERS_SQL}) o JOIN ({MONTHLY_GROWTH_SQL}) g ON o.year_month IS NOT DISTINCT FROM g.year_month
JOIN ({MONTHLY_ACTIVE_CUSTOMERS_SQL}) a ON o.year_month IS NOT DISTINCT FROM a.year_month
JOIN ({NEW_VS_EXISTING_SQL}) n ON o.year_month IS NOT DISTINCT FROM n.year_month
"""

CUSTOMER_RETENTION_SQL = f"""
WITH tx AS (SELECT customer_id, year_month, year_month // 100 * 12 + year_month % 100 AS month FROM {_TX}),
firsts AS (SELECT customer_id, min(year_month) AS cohort, min(month) AS first FROM tx WHERE customer_id IS NOT NULL GROUP BY 1),
sizes AS (SELECT cohort, first, count(*) AS size FROM firsts GROUP BY ALL),
grid AS (SELECT *, unnest(range((SELECT max(month) FROM tx) - first + 1)) AS months_since FROM sizes)
SELECT g.cohort, CAST(g.months_since AS INTEGER) AS months_since, count(DISTINCT a.customer_id) AS customers,
       count(DISTINCT a.customer_id) / g.size AS share
FROM grid g LEFT JOIN (SELECT f.cohort, tx.month - f.first AS months_since, customer_id FROM tx JOIN firsts f USING (customer_id)) a
  ON a.cohort = g.cohort AND a.months_since = g.months_since
GROUP BY g.cohort, g.months_since, g.size
"""

CUSTOMER_RETURNS_SQL = f"""
WITH sums AS (
  SELECT customer_id, sum(line_amount) FILTER (WHERE NOT is_canceled) AS bought, -sum(line_amount) FILTER (WHERE is_canceled) AS returned
  FROM {_TX} WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT is_canceled) = 2)
SELECT customer_id, CAST(bought AS DECIMAL(38,2)) AS bought, CAST(returned AS DECIMAL(38,2)) AS returned,
       CAST(returned AS DOUBLE) / nullif(CAST(bought AS DOUBLE), 0) AS return_rate
FROM sums
"""
