"""Equity prices: bronze ingestion, silver cleaning, gold enrichment, aggregates and quality gates.

Data flow of the daily job (``run_daily_job``):

    raw price files ──ingest──► bronze prices ─┐           ┌─► silver prices ─┐
    raw company listing ──────► bronze companies┴─ gate ──┴─► silver companies┴─ gate ─► gold enriched ─ gate ─► publish
                                                                                         └─► sector returns, industry volatility

Partitioning: prices are deduplicated per (ticker, date) by an aggregation
with a map-side partial step, then shuffled once by ticker for the return
window. After deduplication a ticker holds at most one row per trading day,
so a window partition is bounded by the calendar (about 2,600 rows for ten
years), not by the size of the input. The join to companies is left to
adaptive execution, which broadcasts the company side only when its measured
size is below the broadcast threshold and otherwise shuffles both sides.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeloom.functions.dates import parse_date_strict
from lakeloom.functions.numbers import nan_to_null, parse_grouped_number, parse_whole_number
from lakeloom.functions.text import percent_decode, strip_space
from lakeloom.operators import quality as Q
from lakeloom.operators.relational import dedup_by_key, missing_keys, period_change, rolling_stddev, top_per_group

PRICE_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "adj_close", "volume"]
COMPANY_COLUMNS = ["ticker", "company_name", "short_name", "sector", "industry", "exchange", "market_cap", "website"]
ENRICHED_COLUMNS = PRICE_COLUMNS + COMPANY_COLUMNS[1:] + ["daily_return"]

# Raw column names as they appear in a downloaded listing, mapped to ours.
RAW_COMPANY_NAMES = {
    "company name": "company_name",
    "short name": "short_name",
    "market cap": "market_cap",
}
RAW_PRICE_NAMES = {
    "Date": "date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": "adj_close",
    "Volume": "volume",
}


# ------------------------------------------------------------------- bronze


def ticker_of_file(col: str) -> Column:
    """The ticker that a price file is named for."""
    stem = F.regexp_replace(F.col(col), r"\.csv$", "")
    return F.upper(strip_space(percent_decode(stem)))


def ingest_price_files(bars: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze prices: one row per raw row, with the ticker taken from the source file name.

    The ticker is the file stem before '.csv', percent-decoded (a literal '+'
    stays), trimmed and upper-cased. All-digit stems stay text. Nothing is
    dropped or altered. A column that the files lack is missing here too, for
    the bronze gate to report. Columns named in ``keep`` pass through.
    """
    df = bars
    for raw, ours in RAW_PRICE_NAMES.items():
        if raw in df.columns and ours not in df.columns:
            df = df.withColumnRenamed(raw, ours)
    types = {"date": "string"} | dict.fromkeys(["open", "high", "low", "close", "adj_close"], "double") | {"volume": "string"}
    return df.select(ticker_of_file("file_name").alias("ticker"), *[F.col(c).cast(t).alias(c) for c, t in types.items() if c in df.columns], *keep)


# ------------------------------------------------------------------- silver


def validate_prices(bronze: DataFrame) -> DataFrame:
    """Typed bronze rows that pass every price rule; repeated (ticker, date) rows are still present.

    date must read strictly as yyyy-MM-dd; volume is a decimal number with
    the fraction dropped; NaN prices count as NULL. A row needs ticker, date,
    adj_close and volume, non-negative open/high/low/close, positive
    adj_close and volume, and high >= low.
    """
    typed = bronze.select(
        F.col("ticker"),
        parse_date_strict("date").alias("date"),
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in ["open", "high", "low", "close", "adj_close"]],
        parse_whole_number("volume", "bigint").alias("volume"),
    )
    return typed.where(
        F.col("ticker").isNotNull()
        & F.col("date").isNotNull()
        & (F.col("open") >= 0)
        & (F.col("high") >= 0)
        & (F.col("low") >= 0)
        & (F.col("close") >= 0)
        & (F.col("adj_close") > 0)
        & (F.col("volume") > 0)
        & (F.col("high") >= F.col("low"))
    )


# Among valid rows of one (ticker, date) the greatest by these columns, in order, is kept.
PRICE_PREFERENCE = [(c, "desc") for c in ["volume", "adj_close", "close", "open", "high", "low"]]


def dedup_prices(valid: DataFrame) -> DataFrame:
    return dedup_by_key(valid, ["ticker", "date"], PRICE_PREFERENCE)


def clean_prices(bronze: DataFrame) -> DataFrame:
    """Silver prices: typed, validated, one row per (ticker, date)."""
    return dedup_prices(validate_prices(bronze))


def normalize_companies(raw: DataFrame) -> DataFrame:
    """Renamed, trimmed and typed company rows with ticker, sector and industry present (repeats kept)."""
    df = raw
    for r, ours in RAW_COMPANY_NAMES.items():
        if r in df.columns:
            df = df.withColumnRenamed(r, ours)
    return df.select(
        F.upper(F.trim(F.col("ticker"))).alias("ticker"),
        *[F.trim(F.col(c)).alias(c) for c in ["company_name", "short_name", "sector", "industry", "exchange"]],
        parse_grouped_number("market_cap").alias("market_cap"),
        F.col("website").cast("string").alias("website"),
    ).where(F.col("ticker").isNotNull() & F.col("sector").isNotNull() & F.col("industry").isNotNull())


def clean_companies(raw: DataFrame) -> DataFrame:
    """Silver companies: trimmed, typed, one row per upper-cased ticker.

    Rows without ticker, sector or industry are dropped. Among rows of one
    ticker the smallest by the remaining columns (NULLs last) is kept.
    """
    order = [(c, "asc") for c in COMPANY_COLUMNS[1:]]
    return dedup_by_key(normalize_companies(raw), ["ticker"], order)


# --------------------------------------------------------------------- gold


def enrich_prices(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Gold: prices with their company and the daily return against the previous surviving date."""
    comp = companies.where(F.col("sector").isNotNull())
    joined = prices.join(comp, "ticker", "inner")
    ret = period_change("adj_close", ["ticker"], ["date"])
    return joined.withColumn("daily_return", ret).select(*ENRICHED_COLUMNS)


def sector_daily_return(enriched: DataFrame) -> DataFrame:
    """Unweighted mean daily return per (date, sector)."""
    return (
        enriched.where(F.col("daily_return").isNotNull())
        .groupBy("date", "sector")
        .agg(F.avg("daily_return").alias("avg_daily_return"))
    )


def industry_volatility(enriched: DataFrame, n: int = 20) -> DataFrame:
    """Mean over ticker-days of the n-row rolling sample deviation of daily returns, per industry."""
    rows = enriched.where(F.col("daily_return").isNotNull())
    vol = rows.withColumn("volatility", rolling_stddev("daily_return", ["ticker"], ["date"], n))
    return vol.groupBy("industry").agg(F.avg("volatility").alias("avg_20d_volatility"))


def stock_drawdowns(enriched: DataFrame) -> DataFrame:
    """The deepest fall of each ticker below its high so far, with the dates of that high, the low and the recovery.

    A day is a record if its price equals the high so far. The peak is then the
    last record up to the low, and the recovery the next record after it. A
    window holds one ticker's trading days.
    """
    days = Window.partitionBy("ticker").orderBy("date")
    until = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = days.rowsBetween(1, Window.unboundedFollowing)
    highs = enriched.select("ticker", "date", "adj_close", F.max("adj_close").over(until).alias("high"))
    record = F.when(F.col("adj_close") == F.col("high"), F.col("date"))
    falls = highs.select(
        "ticker", "date", (F.col("adj_close") / F.col("high") - 1).alias("fall"),
        F.max(record).over(until).alias("peak"), F.min(record).over(after).alias("recovered"),
    )
    deepest = falls.groupBy("ticker").agg(F.min(F.struct("fall", "date", "peak", "recovered")).alias("low"))
    recovered = F.when(F.col("low.fall") < 0, F.col("low.recovered"))
    return deepest.select(
        "ticker", F.col("low.fall").alias("max_drawdown"), F.col("low.peak").alias("peak_date"),
        F.col("low.date").alias("trough_date"), recovered.alias("recovered_date"),
    )


def stock_sector_beta(enriched: DataFrame) -> DataFrame:
    """Slope and correlation of each ticker's daily returns against the mean return of its sector.

    The sector's mean is taken in a window over one sector's tickers on one
    date, which spares a second run of the enrichment and a join.
    """
    sector = F.avg("daily_return").over(Window.partitionBy("date", "sector"))
    paired = enriched.select("ticker", "sector", "daily_return", F.when(F.col("daily_return").isNotNull(), sector).alias("market"))
    sums = paired.groupBy("ticker", "sector").agg(
        F.count("daily_return").alias("days"),
        F.covar_pop("daily_return", "market").alias("_covariance"),
        F.var_pop("market").alias("_variance"),
        F.corr("daily_return", "market").alias("_correlation"),
        (F.min("market") < F.max("market")).alias("_market_moves"),
        (F.min("daily_return") < F.max("daily_return")).alias("_stock_moves"),
    )
    return sums.select(
        "ticker", "sector", "days",
        F.when(F.col("_market_moves"), F.try_divide("_covariance", "_variance")).alias("beta"),
        F.when(F.col("_market_moves") & F.col("_stock_moves"), F.col("_correlation")).alias("correlation"),
    )


def ticker_coverage(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Distinct tickers on each side and the priced tickers without a company (one row).

    Deduplication keeps every key, so the inputs may be the validated rows
    before it (``validate_prices``, ``normalize_companies``), which spares
    the deduplicating aggregations.
    """
    p = prices.agg(F.count_distinct("ticker").alias("price_tickers"))
    c = companies.agg(F.count_distinct("ticker").alias("company_tickers"))
    u = missing_keys(prices, companies, "ticker").agg(F.count(F.lit(1)).alias("unmatched_price_tickers"))
    return p.select(
        F.col("price_tickers").cast("bigint"),
        c.select(F.col("company_tickers").cast("bigint")).scalar().alias("company_tickers"),
        u.select(F.col("unmatched_price_tickers").cast("bigint")).scalar().alias("unmatched_price_tickers"),
    )


def stock_performance(enriched: DataFrame) -> DataFrame:
    """Total return and volatility of daily returns per ticker over all its dates: one partial aggregation."""
    first, last = F.min_by("adj_close", "date"), F.max_by("adj_close", "date")
    return enriched.groupBy("ticker").agg(
        *[F.max(c).alias(c) for c in ["company_name", "sector", "industry"]],
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("trading_days"),
        (last / first - 1).alias("total_return"),
        F.stddev_samp("daily_return").alias("volatility"),
    )


def latest_prices(prices: DataFrame, k: int = 5) -> DataFrame:
    """The k most recent rows of every ticker."""
    return top_per_group(prices, ["ticker"], [F.col("date").desc()], k)


# -------------------------------------------------------------------- gates


def bronze_gate(prices: DataFrame, companies: DataFrame) -> DataFrame:
    return Q.report(
        [
            Q.check_columns(prices, "bronze_prices", PRICE_COLUMNS[1:] + ["ticker"], "prices_columns"),
            Q.check_not_empty(prices, "bronze_prices", "prices_not_empty"),
            Q.check_columns(companies, "bronze_companies", ["ticker", "sector", "industry"], "companies_columns"),
            Q.check_not_empty(companies, "bronze_companies", "companies_not_empty"),
        ]
    )


def silver_price_rules() -> dict[str, Column]:
    c = F.col
    return {
        "date_null": c("date").isNull(),
        "ticker_null": c("ticker").isNull(),
        "adj_close_missing": c("adj_close").isNull() | F.isnan("adj_close"),
        "volume_missing": c("volume").isNull(),
        "negative_price": (c("open") < 0) | (c("high") < 0) | (c("low") < 0) | (c("close") < 0) | (c("adj_close") < 0),
        "negative_volume": c("volume") < 0,
        "high_below_low": c("high") < c("low"),
    }


def silver_gate(prices: DataFrame, companies: DataFrame, counted: Mapping[str, int] | None = None) -> DataFrame:
    """``counted``: violations of ``silver_price_rules`` if they were observed while the prices were written."""
    company_rules = {"ticker_null": F.col("ticker").isNull()}
    return Q.report(
        [
            Q.check_columns(prices, "silver_prices", PRICE_COLUMNS),
            Q.check_rows(prices, "silver_prices", silver_price_rules(), PRICE_COLUMNS, counted),
            Q.check_unique(prices, "silver_prices", ["ticker", "date"]),
            Q.check_columns(companies, "silver_companies", ["ticker", "sector", "industry"]),
            Q.check_rows(companies, "silver_companies", company_rules, ["ticker"]),
            Q.check_unique(companies, "silver_companies", ["ticker"]),
        ]
    )


def gold_rules() -> dict[str, Column]:
    c = F.col
    return {
        "sector_null": c("sector").isNull(),
        "industry_null": c("industry").isNull(),
        "return_out_of_range": (c("daily_return") < -0.9) | (c("daily_return") > 0.9),
    }


def gold_gate(enriched: DataFrame, counted: Mapping[str, int] | None = None) -> DataFrame:
    """``counted``: violations of ``gold_rules`` if they were observed while the rows were written."""
    return Q.report(
        [
            Q.check_columns(
                enriched, "gold_enriched", ["ticker", "date", "adj_close", "daily_return", "sector", "industry"]
            ),
            Q.check_rows(enriched, "gold_enriched", gold_rules(), ["sector", "industry", "daily_return"], counted),
        ]
    )


def analytics_gate(sector: DataFrame, industry: DataFrame) -> DataFrame:
    c = F.col
    return Q.report(
        [
            Q.check_columns(sector, "gold_sector_returns", ["date", "sector", "avg_daily_return"]),
            Q.check_rows(
                sector,
                "gold_sector_returns",
                {"metric_missing": c("avg_daily_return").isNull() | F.isnan("avg_daily_return")},
                ["avg_daily_return"],
            ),
            Q.check_columns(industry, "gold_industry_volatility", ["industry", "avg_20d_volatility"]),
            Q.check_rows(
                industry,
                "gold_industry_volatility",
                {"metric_missing": c("avg_20d_volatility").isNull() | F.isnan("avg_20d_volatility")},
                ["avg_20d_volatility"],
            ),
        ]
    )


def return_null_budget(enriched: DataFrame) -> DataFrame:
    return Q.null_budget(enriched, "daily_return", "ticker")


# ------------------------------------------------------------------- quotes


def flatten_quote_bodies(quotes: DataFrame) -> DataFrame:
    """One (company, date, close) row per entry of each body's daily series."""
    from lakeloom.functions.documents import quote_close, quote_series

    exploded = quotes.select(
        F.col("symbol").alias("company"),
        F.explode(quote_series("body")).alias("day", "fields"),
    )
    return exploded.select(
        "company",
        F.try_to_date(F.col("day"), "yyyy-MM-dd").alias("date"),
        quote_close("fields").alias("close"),
    )


def weekly_max_close(daily: DataFrame, calendar_year: bool = False) -> DataFrame:
    """Largest close per company and ISO week.

    The year is the ISO week-numbering year, so 2024-12-30 is week 1 of
    2025; ``calendar_year`` pairs the calendar year with the ISO week instead.
    """
    year = F.year("date") if calendar_year else F.extract(F.lit("YEAROFWEEK"), F.col("date"))
    return (
        daily.groupBy(F.col("company"), year.cast("int").alias("year"), F.weekofyear("date").cast("int").alias("week"))
        .agg(F.max("close").alias("max_closing_price"))
    )


# ---------------------------------------------------------------- daily job


def _stage(df: DataFrame, name: str, root: str, run_id: str, partition_by=(), watch=None) -> tuple[str, DataFrame]:
    """Write a layer to its snapshot directory and read it back under its declared schema.

    Reading the written files back cuts the lineage: later stages and gates
    start from the stored layer, and a lost executor costs at most the
    current stage.
    """
    from lakeloom.sources.catalog import snapshot_path
    from lakeloom.sources.files import write_parquet

    path = snapshot_path(df.sparkSession, name, root, run_id)
    write_parquet(df, path, partition_by, watch)
    back = df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
    return path, back


def run_daily_job(
    raw_prices: DataFrame,
    raw_companies: DataFrame,
    root: str | None = None,
    database: str = "equity",
    run_id: str | None = None,
) -> DataFrame:
    """Bronze, silver and gold layers with a gate after each; returns the published gold rows.

    Each layer is written to a new snapshot directory and gated; only when
    its gate passes is the catalog table repointed at it. A failing gate
    raises ``DataQualityError`` and leaves every later table as it was.
    Row rules are counted while a layer is written, not in a scan of their own.
    Reruns publish new snapshots of identical content, so tables are
    replaced, never appended to.
    """
    from lakeloom.session import new_run_id, table_root
    from lakeloom.sources.catalog import repoint_table

    spark = raw_prices.sparkSession
    root = root or table_root(spark)
    run_id = run_id or new_run_id()

    def publish(name, path, df, by=()):
        repoint_table(spark, f"{database}.{name}", path, df.schema, "parquet", by)

    bronze_prices = ingest_price_files(raw_prices)
    bp_path, bronze_prices = _stage(bronze_prices, "bronze_prices", root, run_id, ["ticker"])
    bc_path, bronze_companies = _stage(raw_companies, "bronze_companies", root, run_id)
    Q.enforce(bronze_gate(bronze_prices, bronze_companies))
    publish("bronze_prices", bp_path, bronze_prices, ["ticker"])
    publish("bronze_companies", bc_path, bronze_companies)

    bad_prices, bad_gold = Observation(), Observation()
    watch = lambda rows: rows.observe(bad_prices, *Q.violations(silver_price_rules()))
    sp_path, silver_prices = _stage(clean_prices(bronze_prices), "silver_prices", root, run_id, ["ticker"], watch)
    sc_path, silver_companies = _stage(clean_companies(bronze_companies), "silver_companies", root, run_id)
    Q.enforce(silver_gate(silver_prices, silver_companies, bad_prices.get))
    publish("silver_prices", sp_path, silver_prices, ["ticker"])
    publish("silver_companies", sc_path, silver_companies)

    watch = lambda rows: rows.observe(bad_gold, *Q.violations(gold_rules()))
    ge_path, gold = _stage(enrich_prices(silver_prices, silver_companies), "gold_enriched", root, run_id, ["ticker"], watch)
    Q.enforce(gold_gate(gold, bad_gold.get))
    sr_path, sector = _stage(sector_daily_return(gold), "gold_sector_returns", root, run_id)
    iv_path, industry = _stage(industry_volatility(gold), "gold_industry_volatility", root, run_id)
    publish("gold_enriched", ge_path, gold, ["ticker"])
    publish("gold_sector_returns", sr_path, sector)
    publish("gold_industry_volatility", iv_path, industry)
    return spark.table(f"{database}.gold_enriched").select(*ENRICHED_COLUMNS)


RAW_PRICE_SCHEMA = (
    "`Date` string, `Open` double, `High` double, `Low` double, `Close` double, `Adj Close` double, `Volume` string"
)


def run_daily_job_from_files(spark: SparkSession, prices_dir: str, companies_file: str, **job) -> DataFrame:
    """The daily job over a folder of price files, one per ticker and named for it, and one company listing.

    Files whose header differs from the declared columns stop the job instead
    of being read by position. A price file is read by one task, which its
    number of trading days bounds; many small files share a task.
    """
    from lakeloom.sources.files import EXACT_CSV, read_csv_keyed_by_file

    strict = EXACT_CSV | {"enforceSchema": "false"}
    prices = read_csv_keyed_by_file(spark, prices_dir, RAW_PRICE_SCHEMA, options=strict)
    companies = spark.read.options(**EXACT_CSV).csv(companies_file)
    companies = companies.toDF(*[c.replace(" ", "_") for c in companies.columns])
    return run_daily_job(prices, companies, **job)


def run_quote_job(quotes: DataFrame, table: str = "quotes.weekly_max_close", root: str | None = None) -> DataFrame:
    """Flatten fetched quote bodies, combine all companies and publish weekly maxima partitioned by company."""
    from lakeloom.sources.catalog import save_table_partitioned

    weekly = weekly_max_close(flatten_quote_bodies(quotes))
    # A company has one row a week, however many responses it had.
    saved = save_table_partitioned(weekly, table, ["company"], root=root, small_partitions=True)
    return saved.select("company", "year", "week", "max_closing_price")
