"""Runnable equity queries over a folder of input tables, with DuckDB SQL stating what each returns.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. The
``*_SQL`` constants are independent statements of the same results in DuckDB
SQL over views named after the input tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.plans import equity as E
from lakeloom.tables import load

RAW_COMPANY_COLUMNS = [
    "ticker", "company_name", "short_name", "sector", "industry", "exchange", "market_cap", "website",
]


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.ingest_price_files(load(spark, tables_dir, "price_bars"))


def _raw_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "company_profiles").select(*RAW_COMPANY_COLUMNS)


def _silver(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return E.clean_prices(_bronze(spark, tables_dir)), E.clean_companies(_raw_companies(spark, tables_dir))


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    prices, companies = _silver(spark, tables_dir)
    return E.enrich_prices(prices, companies)


def ingest_price_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze price rows, published as a table partitioned by ticker."""
    from lakeloom.sources.catalog import save_table_partitioned

    bronze = _bronze(spark, tables_dir)
    saved = save_table_partitioned(bronze, "equity.bronze_prices", ["ticker"])
    return saved.select(*bronze.columns)


def clean_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    from lakeloom.sources.catalog import save_table_partitioned

    prices = E.clean_prices(_bronze(spark, tables_dir))
    return save_table_partitioned(prices, "equity.silver_prices", ["ticker"]).select(*prices.columns)


def clean_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    from lakeloom.sources.catalog import save_table

    companies = E.clean_companies(_raw_companies(spark, tables_dir))
    return save_table(companies, "equity.silver_companies").select(*companies.columns)


def enrich_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    from lakeloom.sources.catalog import save_table_partitioned

    gold = _gold(spark, tables_dir)
    return save_table_partitioned(gold, "equity.gold_enriched", ["ticker"]).select(*gold.columns)


def returns_from_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily returns with their companies, from silver tables stored by ticker: later reads join and rank them without a shuffle."""
    from lakeloom.sources.catalog import save_table_bucketed

    prices, companies = _silver(spark, tables_dir)
    by_ticker = lambda df, name: save_table_bucketed(df, f"equity.{name}_by_ticker", ["ticker"], buckets=32)
    return E.enrich_prices(by_ticker(prices, "prices"), by_ticker(companies, "companies"))


def sector_daily_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily return per sector and date, published as a gold table."""
    from lakeloom.sources.catalog import save_table

    return save_table(E.sector_daily_return(_gold(spark, tables_dir)), "equity.gold_sector_returns")


def industry_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average 20-day volatility per industry, published as a gold table."""
    from lakeloom.sources.catalog import save_table

    return save_table(E.industry_volatility(_gold(spark, tables_dir)), "equity.gold_industry_volatility")


def stock_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.stock_performance(_gold(spark, tables_dir))


def stock_drawdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.stock_drawdowns(_gold(spark, tables_dir))


def stock_sector_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.stock_sector_beta(_gold(spark, tables_dir))


def ticker_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    prices = E.validate_prices(_bronze(spark, tables_dir))
    companies = E.normalize_companies(_raw_companies(spark, tables_dir))
    return E.ticker_coverage(prices, companies)


def latest_prices_per_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    prices, _ = _silver(spark, tables_dir)
    return E.latest_prices(prices, 5)


def bronze_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.bronze_gate(_bronze(spark, tables_dir), load(spark, tables_dir, "company_profiles")).drop("rule_order")


def silver_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    prices, companies = _silver(spark, tables_dir)
    return E.silver_gate(prices, companies).drop("rule_order")


def gold_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.gold_gate(_gold(spark, tables_dir)).drop("rule_order")


def analytics_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    gold = _gold(spark, tables_dir)
    return E.analytics_gate(E.sector_daily_return(gold), E.industry_volatility(gold)).drop("rule_order")


def return_null_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.return_null_budget(_gold(spark, tables_dir))


def equity_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole gated daily job; returns the published gold enriched rows."""
    return E.run_daily_job(load(spark, tables_dir, "price_bars"), load(spark, tables_dir, "company_profiles"))


def flatten_quote_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.flatten_quote_bodies(load(spark, tables_dir, "quote_bodies"))


def weekly_max_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.weekly_max_close(E.flatten_quote_bodies(load(spark, tables_dir, "quote_bodies")))


def weekly_max_close_calendar_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.weekly_max_close(E.flatten_quote_bodies(load(spark, tables_dir, "quote_bodies")), calendar_year=True)


def quote_weekly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.run_quote_job(load(spark, tables_dir, "quote_bodies"))


# ------------------------------------------- the same results stated in DuckDB SQL

INGEST_PRICE_FILES_SQL = r"""
SELECT upper(trim(url_decode(replace(regexp_replace(file_name, '\.csv$', ''), '+', '%2B')), ' \t\n\r')) AS ticker,
       date, open, high, low, close, adj_close, volume
FROM price_bars
"""

CLEAN_PRICES_SQL = rf"""
SELECT ticker, date, open, high, low, close, adj_close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
           ORDER BY volume DESC, adj_close DESC, close DESC, open DESC, high DESC, low DESC) AS rn
  FROM (
    SELECT ticker,
           CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
           CASE WHEN regexp_full_match(trim(volume), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(trunc(TRY_CAST(trim(volume) AS DECIMAL(38,10))) AS BIGINT) END AS volume
    FROM ({INGEST_PRICE_FILES_SQL}) bronze
  ) typed
  WHERE ticker IS NOT NULL AND date IS NOT NULL AND open >= 0 AND high >= 0 AND low >= 0 AND close >= 0
    AND adj_close > 0 AND volume > 0 AND high >= low
) ranked WHERE rn = 1
"""

CLEAN_COMPANIES_SQL = r"""
SELECT ticker, company_name, short_name, sector, industry, exchange, market_cap, website FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY company_name ASC NULLS LAST, short_name ASC NULLS LAST,
           sector ASC NULLS LAST, industry ASC NULLS LAST, exchange ASC NULLS LAST, market_cap ASC NULLS LAST,
           website ASC NULLS LAST) AS rn
  FROM (
    SELECT upper(trim(ticker)) AS ticker, trim(company_name) AS company_name, trim(short_name) AS short_name,
           trim(sector) AS sector, trim(industry) AS industry, trim(exchange) AS exchange,
           CASE WHEN regexp_full_match(replace(market_cap, ',', ''), '[0-9]+(\.[0-9]+)?')
                THEN CAST(replace(market_cap, ',', '') AS DOUBLE) END AS market_cap,
           website
    FROM company_profiles
  ) t WHERE ticker IS NOT NULL AND sector IS NOT NULL AND industry IS NOT NULL
) r WHERE rn = 1
"""

ENRICH_PRICES_SQL = f"""
SELECT p.ticker, p.date, p.open, p.high, p.low, p.close, p.adj_close, p.volume,
       c.company_name, c.short_name, c.sector, c.industry, c.exchange, c.market_cap, c.website,
       p.adj_close / lag(p.adj_close) OVER (PARTITION BY p.ticker ORDER BY p.date) - 1 AS daily_return
FROM ({CLEAN_PRICES_SQL}) p JOIN ({CLEAN_COMPANIES_SQL}) c ON p.ticker = c.ticker
WHERE c.sector IS NOT NULL
"""

SECTOR_DAILY_RETURN_SQL = f"""
SELECT date, sector, avg(daily_return) AS avg_daily_return
FROM ({ENRICH_PRICES_SQL}) g WHERE daily_return IS NOT NULL GROUP BY date, sector
"""

INDUSTRY_VOLATILITY_SQL = f"""
SELECT industry, avg(vol) AS avg_20d_volatility FROM (
  SELECT industry, stddev_samp(daily_return) OVER (PARTITION BY ticker ORDER BY date
         ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol
  FROM ({ENRICH_PRICES_SQL}) g WHERE daily_return IS NOT NULL
) v GROUP BY industry
"""

TICKER_COVERAGE_SQL = f"""
SELECT (SELECT count(DISTINCT ticker) FROM ({CLEAN_PRICES_SQL}) p) AS price_tickers,
       (SELECT count(DISTINCT ticker) FROM ({CLEAN_COMPANIES_SQL}) c) AS company_tickers,
       (SELECT count(DISTINCT ticker) FROM ({CLEAN_PRICES_SQL}) p
         WHERE ticker NOT IN (SELECT ticker FROM ({CLEAN_COMPANIES_SQL}) c)) AS unmatched_price_tickers
"""

LATEST_PRICES_PER_TICKER_SQL = f"""
SELECT ticker, date, open, high, low, close, adj_close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM ({CLEAN_PRICES_SQL}) p
) r WHERE rn <= 5
"""

RETURN_NULL_BUDGET_SQL = f"""
SELECT count(*) FILTER (WHERE daily_return IS NULL) AS null_returns, count(DISTINCT ticker) AS tickers,
       count(*) FILTER (WHERE daily_return IS NULL) <= count(DISTINCT ticker) AS passes
FROM ({ENRICH_PRICES_SQL}) g
"""

GOLD_GATE_SQL = f"""
SELECT 'gold_enriched' AS dataset, rule, violations FROM (
  SELECT 0::BIGINT AS columns,
         count(*) FILTER (WHERE sector IS NULL) AS sector_null,
         count(*) FILTER (WHERE industry IS NULL) AS industry_null,
         count(*) FILTER (WHERE daily_return < -0.9 OR daily_return > 0.9) AS return_out_of_range
  FROM ({ENRICH_PRICES_SQL}) g
) UNPIVOT (violations FOR rule IN (columns, sector_null, industry_null, return_out_of_range))
"""

FLATTEN_QUOTE_BODIES_SQL = r"""
SELECT symbol AS company, TRY_CAST(d.key AS DATE) AS date,
       TRY_CAST(json_extract_string(d.value, '$."4. close"') AS DOUBLE) AS close
FROM quote_bodies,
     LATERAL (SELECT unnest(map_entries(CAST(json_extract(body, '$."Time Series (Daily)"')
                                             AS MAP(VARCHAR, JSON)))) AS e) t,
     LATERAL (SELECT t.e.key AS key, t.e.value AS value) d
WHERE json_valid(body) AND json_type(json_extract(body, '$."Time Series (Daily)"')) = 'OBJECT'
"""

WEEKLY_MAX_CLOSE_SQL = f"""
SELECT company, CAST(isoyear(date) AS INTEGER) AS year, CAST(week(date) AS INTEGER) AS week,
       max(close) AS max_closing_price
FROM ({FLATTEN_QUOTE_BODIES_SQL}) q GROUP BY ALL
"""

WEEKLY_MAX_CLOSE_CALENDAR_YEAR_SQL = f"""
SELECT company, CAST(year(date) AS INTEGER) AS year, CAST(week(date) AS INTEGER) AS week,
       max(close) AS max_closing_price
FROM ({FLATTEN_QUOTE_BODIES_SQL}) q GROUP BY ALL
"""

BRONZE_GATE_SQL = """
SELECT 'bronze_prices' AS dataset, 'prices_columns' AS rule, 0::BIGINT AS violations
UNION ALL SELECT 'bronze_prices', 'prices_not_empty', CASE WHEN (SELECT count(*) FROM price_bars) = 0 THEN 1 ELSE 0 END
UNION ALL SELECT 'bronze_companies', 'companies_columns', 0
UNION ALL SELECT 'bronze_companies', 'companies_not_empty',
          CASE WHEN (SELECT count(*) FROM company_profiles) = 0 THEN 1 ELSE 0 END
"""

SILVER_GATE_SQL = f"""
WITH p AS ({CLEAN_PRICES_SQL}), c AS ({CLEAN_COMPANIES_SQL})
SELECT 'silver_prices' AS dataset, rule, violations FROM (
  SELECT 0::BIGINT AS columns,
         count(*) FILTER (WHERE date IS NULL) AS date_null,
         count(*) FILTER (WHERE ticker IS NULL) AS ticker_null,
         count(*) FILTER (WHERE adj_close IS NULL OR isnan(adj_close)) AS adj_close_missing,
         count(*) FILTER (WHERE volume IS NULL) AS volume_missing,
         count(*) FILTER (WHERE open < 0 OR high < 0 OR low < 0 OR close < 0 OR adj_close < 0) AS negative_price,
         count(*) FILTER (WHERE volume < 0) AS negative_volume,
         count(*) FILTER (WHERE high < low) AS high_below_low,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT ticker, date FROM p)) AS duplicate_key
  FROM p) UNPIVOT (violations FOR rule IN (columns, date_null, ticker_null, adj_close_missing, volume_missing,
                                          negative_price, negative_volume, high_below_low, duplicate_key))
UNION ALL
SELECT 'silver_companies', rule, violations FROM (
  SELECT 0::BIGINT AS columns, count(*) FILTER (WHERE ticker IS NULL) AS ticker_null,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT ticker FROM c)) AS duplicate_key
  FROM c) UNPIVOT (violations FOR rule IN (columns, ticker_null, duplicate_key))
"""

ANALYTICS_GATE_SQL = f"""
SELECT 'gold_sector_returns' AS dataset, 'columns' AS rule, 0::BIGINT AS violations
UNION ALL SELECT 'gold_sector_returns', 'metric_missing',
  (SELECT count(*) FROM ({SECTOR_DAILY_RETURN_SQL}) s WHERE avg_daily_return IS NULL OR isnan(avg_daily_return))
UNION ALL SELECT 'gold_industry_volatility', 'columns', 0
UNION ALL SELECT 'gold_industry_volatility', 'metric_missing',
  (SELECT count(*) FROM ({INDUSTRY_VOLATILITY_SQL}) i WHERE avg_20d_volatility IS NULL OR isnan(avg_20d_volatility))
"""

STOCK_PERFORMANCE_SQL = f"""
SELECT ticker, any_value(company_name) AS company_name, any_value(sector) AS sector, any_value(industry) AS industry,
       min(date) AS first_date, max(date) AS last_date, count(*) AS trading_days,
       arg_max(adj_close, date) / arg_min(adj_close, date) - 1 AS total_return, stddev_samp(daily_return) AS volatility
FROM ({ENRICH_PRICES_SQL}) e GROUP BY ticker
"""

STOCK_DRAWDOWNS_SQL = f"""
WITH e AS (SELECT ticker, date, adj_close, max(adj_close) OVER (PARTITION BY ticker ORDER BY date) AS high FROM ({ENRICH_PRICES_SQL}) g),
low AS (SELECT *, adj_close / high - 1 AS fall FROM e
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY adj_close / high - 1, date) = 1)
SELECT ticker, fall AS max_drawdown,
       (SELECT max(e.date) FROM e WHERE e.ticker = low.ticker AND e.date <= low.date AND e.adj_close = low.high) AS peak_date,
       date AS trough_date,
       CASE WHEN fall < 0 THEN (SELECT min(e.date) FROM e WHERE e.ticker = low.ticker AND e.date > low.date AND e.adj_close >= low.high)
       END AS recovered_date
FROM low
"""

STOCK_SECTOR_BETA_SQL = f"""
WITH pairs AS (SELECT e.ticker, e.sector, e.daily_return AS y, s.avg_daily_return AS x
               FROM ({ENRICH_PRICES_SQL}) e LEFT JOIN ({SECTOR_DAILY_RETURN_SQL}) s
               ON e.date = s.date AND e.sector = s.sector AND e.daily_return IS NOT NULL)
SELECT ticker, sector, count(y) AS days, CASE WHEN min(x) < max(x) THEN covar_pop(y, x) / var_pop(x) END AS beta,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM pairs GROUP BY ticker, sector
"""
