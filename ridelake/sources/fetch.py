"""Executor-side fetching of the bus feed.

Keys (search terms or line codes) stay in a DataFrame; ``mapInPandas`` sends
each partition's keys to the feed through a *transport*, so the number of
partitions sets the concurrency and no key list passes through the driver.
Each partition builds its own transport (one login per partition).  Every
call yields one row in the shape of the recorded replies (status, body,
elapsed time), failures included, so one bad key never loses the run.

Fetching is a side effect: a retried task or a second action would call the
feed again.  ``fetch_and_land`` therefore writes the replies once and returns
them read back from storage; everything downstream parses the landed replies.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from http.cookiejar import CookieJar

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake import schemas

# A transport answers one call: (endpoint, key) -> (status or None on timeout, body or None, elapsed ms).
Transport = Callable[[str, str], tuple]
TransportFactory = Callable[[], Transport]

# Query parameter carrying the key, per endpoint of the feed.
KEY_PARAMETER = {
    schemas.LINE_SEARCH: "termosBusca",
    schemas.STOPS_BY_LINE: "codigoLinha",
    schemas.POSITIONS_BY_LINE: "codigoLinha",
}

CALL_SCHEMA = T.StructType([f for f in schemas.FEED_REPLIES.fields if f.name != "reply_id"])


def fetch_calls(keys: DataFrame, endpoint: str, transport_factory: TransportFactory, key_col: str = "key", partitions: int | None = None) -> DataFrame:
    """One feed call per key, made on the executors; one row per call."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            out = []
            for key in pdf["key"]:
                at = dt.datetime.now(dt.timezone.utc)
                status, body, elapsed = transport(endpoint, key)
                out.append((at, endpoint, key, status, body, elapsed))
            yield pd.DataFrame(out, columns=[f.name for f in CALL_SCHEMA.fields]).astype(
                {"status": "Int32", "elapsed_ms": "Int32"}
            )

    df = keys.select(F.col(key_col).cast("string").alias("key")).where(F.col("key").isNotNull())
    if partitions:
        df = df.repartition(partitions)
    calls = df.mapInPandas(run, CALL_SCHEMA)
    reply_id = F.xxhash64("endpoint", "request_key", "requested_at")
    return calls.select(reply_id.alias("reply_id"), *[f.name for f in CALL_SCHEMA.fields])


def fetch_and_land(keys: DataFrame, endpoint: str, transport_factory: TransportFactory, replies_path: str, **kw) -> DataFrame:
    """Fetch once, append the raw replies to ``replies_path``, and return them read back."""
    calls = fetch_calls(keys, endpoint, transport_factory, **kw)
    run_marker = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    tagged = calls.withColumn("fetch_run", F.lit(run_marker))
    tagged.write.mode("append").partitionBy("fetch_run").parquet(replies_path)
    spark = keys.sparkSession
    landed = spark.read.schema(T.StructType(list(schemas.FEED_REPLIES.fields) + [T.StructField("fetch_run", T.StringType())]))
    return landed.parquet(replies_path).where(F.col("fetch_run") == run_marker).drop("fetch_run")


def http_transport(
    base_url: str,
    token: Callable[[], str],
    timeout_s: float = 10.0,
    retries: int = 2,
    backoff_s: float = 0.5,
    handlers: Callable[[], list] | None = None,
) -> TransportFactory:
    """Transport over HTTPS: logs in once per partition, then GETs each key.

    ``token`` is called on the executor to obtain the credential, so it never
    enters a DataFrame, a plan or an error text.  Timeouts give a null status;
    server errors and timeouts are retried up to ``retries`` times with linear
    backoff.  ``handlers`` builds extra urllib handlers (proxies, custom
    schemes) on the executor.
    """

    def make() -> Transport:
        jar = CookieJar()
        extra = handlers() if handlers else []
        opener = urllib.request.build_opener(urllib.request.HTTPCookieProcessor(jar), *extra)
        login = f"{base_url}/Login/Autenticar?token={urllib.parse.quote(token())}"
        try:
            opener.open(urllib.request.Request(login, method="POST"), timeout=timeout_s).read()
        except (urllib.error.URLError, TimeoutError):
            pass  # each call below then reports its own failure

        def call(endpoint: str, key: str) -> tuple:
            url = f"{base_url}{endpoint}?{KEY_PARAMETER[endpoint]}={urllib.parse.quote(key)}"
            status, body = None, None
            start = time.monotonic()
            for attempt in range(retries + 1):
                try:
                    with opener.open(url, timeout=timeout_s) as reply:
                        status, body = reply.status, reply.read().decode("utf-8", "replace")
                except urllib.error.HTTPError as err:
                    status, body = err.code, err.read().decode("utf-8", "replace")
                except (urllib.error.URLError, TimeoutError):
                    status, body = None, None
                if status is not None and status < 500:
                    break
                time.sleep(backoff_s * (attempt + 1))
            return status, body, int((time.monotonic() - start) * 1000)

        return call

    return make
