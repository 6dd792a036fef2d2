"""Daily-quote responses from an external price service, fetched in parallel by the executors.

One request per symbol. The symbol table is a DataFrame, so requests are
spread over its partitions and each task runs a few requests at a time;
the bodies are kept raw for the flattening step. The ``fetch`` callable is
injected (a URL template client in production, anything else in tests), so
no network access or credential is built in.
"""

from __future__ import annotations

import datetime as _dt
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.session import materialize
from lakeloom.sources.catalog import append_table

FETCHED_SCHEMA = "symbol string, fetched_at timestamp_ntz, body string, error string"


def url_fetcher(url_template: str, timeout: float = 30.0) -> Callable[[str], str]:
    """A fetch function for a URL template such as 'https://host/query?symbol={symbol}&apikey=KEY'."""

    def fetch(symbol: str) -> str:
        url = url_template.format(symbol=urllib.parse.quote(symbol, safe=""))
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.read().decode("utf-8")

    return fetch


def fetch_daily_quotes(symbols: DataFrame, fetch: Callable[[str], str], parallel_per_task: int = 4,
                       symbol_col: str = "symbol", tasks: int | None = None, per_second: float | None = None) -> DataFrame:
    """One row per symbol with its raw response body; a failed request keeps its error text.

    ``tasks`` spreads the symbols over that many tasks (a small symbol list
    is often a single partition); each task runs ``parallel_per_task``
    requests at a time, which bounds the load put on the service. With
    ``per_second`` and ``tasks``, all tasks together start no more requests a second.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def one(sym):
            if per_second and tasks:
                time.sleep(tasks * parallel_per_task / per_second)
            when = _dt.datetime.now(_dt.UTC).replace(tzinfo=None)
            try:
                return sym, when, fetch(sym), None
            except Exception as err:
                return sym, when, None, f"{type(err).__name__}: {err}"

        with ThreadPoolExecutor(max_workers=parallel_per_task) as pool:
            for pdf in batches:
                rows = list(pool.map(one, pdf[symbol_col].tolist()))
                yield pd.DataFrame(rows, columns=["symbol", "fetched_at", "body", "error"])

    todo = symbols.select(symbol_col)
    if tasks:
        todo = todo.repartition(tasks)
    return todo.mapInPandas(run, FETCHED_SCHEMA)


def fetch_until_answered(symbols: DataFrame, fetch: Callable[[str], str], usable: Callable[[str], Column], ledger: str,
                         most_requests: int = 4, first_wait: float = 1.0, **fetching) -> DataFrame:
    """(symbol, requests, succeeded, body): every symbol requested until its answer is usable, or ``most_requests`` times.

    All symbols are asked in rounds, with a wait between rounds that doubles.
    Table ``ledger`` keeps every request and its outcome once its round is
    done, so a job that was stopped goes on where it was and asks no symbol
    again that succeeded. ``usable`` tells from the column of bodies which
    answers count; a refusal has a null body and never does.
    """
    spark = symbols.sparkSession
    wanted = materialize(symbols.select("symbol").where("symbol IS NOT NULL").distinct())

    def state() -> DataFrame:
        last = F.max_by(F.struct("succeeded", "body"), "request")
        done = spark.table(ledger).groupBy("symbol").agg(F.max("request").alias("requests"), last.alias("last"))
        return wanted.join(done, "symbol", "left").select("symbol", F.coalesce("requests", F.lit(0)).alias("requests"), "last.*")

    if not spark.catalog.tableExists(ledger):
        append_table(spark.createDataFrame([], "symbol string, request int, succeeded boolean, body string"), ledger)
    wait = 0.0
    while True:
        due = state().where((F.col("requests") < most_requests) & ~F.coalesce("succeeded", F.lit(False)))
        due = materialize(due.select("symbol", (F.col("requests") + 1).alias("request")))
        if due.isEmpty():
            return state()
        if not due.where("request > 1").isEmpty():
            wait = wait * 2 or first_wait
            time.sleep(wait)
        answers = materialize(fetch_daily_quotes(due.select("symbol"), fetch, **fetching).select("symbol", "body"))
        outcome = answers.join(due, "symbol").select("symbol", "request", F.coalesce(usable(F.col("body")), F.lit(False)).alias("succeeded"), "body")
        append_table(outcome, ledger)
