"""ERP HTTP endpoint as a Spark data source: one partition per month.

The requests run on executors, in parallel across months.  Each request asks for
one month (``stdate``/``enddate`` as yyyyMMdd and ``csttp=fact`` unless the
caller passes its own parameters) with HTTP basic authentication; an HTTP error
fails the task, so Spark's task retry is the request retry.  An endpoint that answers
in pages is asked for one page after another until a page is empty.  The result is one
row per response page (month, status, body); ``salesmart.sources.api.parse_pages``
turns bodies into stage records.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import urllib.parse
import urllib.request
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from salesmart.functions.periods import next_month
from salesmart.session import ship_package

SCHEMA = ("request_id bigint, requested_at timestamp_ntz, period_start date, period_end date, page int, "
          "status int, body string")


def month_bounds(month: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of a month."""
    return month.replace(day=1), next_month(month) - dt.timedelta(days=1)


def build_request(options: dict, first: dt.date, last: dt.date, page: int = 1) -> urllib.request.Request:
    """The GET request for one page of a month: default or caller parameters, basic auth, extra headers."""
    params = options.get("params")
    query = json.loads(params) if params else {
        "stdate": first.strftime("%Y%m%d"), "enddate": last.strftime("%Y%m%d"), "csttp": "fact"}
    if options.get("page_param"):
        query[options["page_param"]] = page
    request = urllib.request.Request(options["url"] + "?" + urllib.parse.urlencode(query))
    user, password = options.get("user"), options.get("password")
    if user is not None:
        token = base64.b64encode(f"{user}:{password or ''}".encode()).decode()
        request.add_header("Authorization", "Basic " + token)
    for name, value in json.loads(options.get("headers", "{}")).items():
        request.add_header(name, value)
    return request


def send(request: urllib.request.Request, timeout: float) -> tuple[int, str]:
    """Status and body of the response; an HTTP error is raised."""
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.status, response.read().decode("utf-8")


class MonthPartition(InputPartition):
    def __init__(self, month: str):
        super().__init__(month)
        self.month = month


class ErpApiReader(DataSourceReader):
    def __init__(self, options: dict, transport: Callable[[urllib.request.Request, float], tuple[int, str]] = send):
        self.options, self.transport = options, transport

    def partitions(self):
        months = [m.strip() for m in self.options.get("months", "").split(",") if m.strip()]
        return [MonthPartition(m) for m in months]

    def read(self, partition: MonthPartition):
        first, last = month_bounds(dt.date.fromisoformat(partition.month + "-01"))
        paged, timeout = bool(self.options.get("page_param")), float(self.options.get("timeout", "300"))
        for page in count(1):
            status, body = self.transport(build_request(self.options, first, last, page), timeout)
            if paged and not json.loads(body.removeprefix("\ufeff")).get("result"):
                return
            yield (None, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), first, last, page, status, body)
            if not paged:
                return


class ErpApiDataSource(DataSource):
    """``spark.read.format("erp_months").option("months", "2025-01,2025-02")...``"""

    @classmethod
    def name(cls):
        return "erp_months"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return ErpApiReader(self.options)


def read_http_months(spark: SparkSession, months: list[str], url: str, user: str | None = None,
                     password: str | None = None, params: dict | None = None, headers: dict | None = None,
                     page_param: str | None = None) -> DataFrame:
    """Response pages of the given months (``yyyy-MM``), fetched in parallel across months.

    ``page_param`` names the request parameter that takes the page number, for an
    endpoint that answers in pages; without it, one response is the whole month.
    """
    ship_package(spark)
    spark.dataSource.register(ErpApiDataSource)
    reader = spark.read.format("erp_months").option("months", ",".join(months)).option("url", url)
    for key, value in (("user", user), ("password", password), ("page_param", page_param)):
        if value is not None:
            reader = reader.option(key, value)
    if params is not None:
        reader = reader.option("params", json.dumps(params))
    if headers is not None:
        reader = reader.option("headers", json.dumps(headers))
    return reader.load()
