"""Sources: API request shape, recorded replay, page parsing edge cases, JDBC month predicates."""

import datetime as dt
import os

from salesmart.sources import erp_api, jdbc


def test_request_for_a_month():
    # made-up endpoint and credentials, for the test only
    req = erp_api.build_request({"url": "https://erp.example/api", "user": "u", "password": "p"},
                                dt.date(2023, 2, 1), dt.date(2023, 2, 28))
    assert req.full_url == "https://erp.example/api?stdate=20230201&enddate=20230228&csttp=fact"
    assert req.get_header("Authorization") == "Basic dTpw"


def test_caller_parameters_replace_the_default_query():
    req = erp_api.build_request({"url": "https://erp.example/api", "params": '{"x": "1"}'},
                                dt.date(2023, 2, 1), dt.date(2023, 2, 28))
    assert req.full_url == "https://erp.example/api?x=1" and req.get_header("Authorization") is None


def test_month_bounds():
    assert erp_api.month_bounds(dt.date(2024, 2, 10)) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert erp_api.month_bounds(dt.date(2023, 12, 31)) == (dt.date(2023, 12, 1), dt.date(2023, 12, 31))


def test_one_request_for_a_month_or_one_for_each_page():
    # a made-up endpoint with three pages, the last of them empty
    bodies, asked = ['{"result": [{"ApplicationID": "a"}]}', '\ufeff{"result": [{"ApplicationID": "b"}]}', '{"result": []}'], []

    def answer(request, timeout):
        asked.append(request.full_url)
        return 200, bodies[len(asked) - 1]

    options = {"url": "https://erp.example/api", "months": "2025-01", "page_param": "page"}
    reader = erp_api.ErpApiReader(options, answer)
    assert [(r[4], r[6]) for r in reader.read(reader.partitions()[0])] == [(1, bodies[0]), (2, bodies[1])]
    assert [u.rsplit("=", 1)[1] for u in asked] == ["1", "2", "3"]
    asked.clear()
    del options["page_param"]
    assert [r[6] for r in reader.read(reader.partitions()[0])] == bodies[:1] and "page" not in asked[0]


def response_log(spark, rows):
    """Responses (request id, day of February, month, page, status, body)."""
    return spark.createDataFrame([(i, dt.datetime(2025, 2, d), dt.date(2025, m, 1), dt.date(2025, m, 28), p, st, b) for i, d, m, p, st, b in rows],
                                 erp_api.SCHEMA)


def test_jdbc_month_predicates():
    preds = jdbc.month_predicates([dt.date(2023, 1, 1), dt.date(2023, 2, 1)], "ship_date")
    assert preds == ["ship_date >= '2023-01-01' AND ship_date <= '2023-01-31'",
                     "ship_date >= '2023-02-01' AND ship_date <= '2023-02-28'"]
