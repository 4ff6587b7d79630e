"""Every job against its DuckDB statement, on the smallest folder and on the odd-rows folder."""

import os

import pytest

import salesmart.queries as q
from salesmart.queries.oracles import ORACLES
from tests.compare import diff, duck_connection, duck_rows, spark_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def ducks(data_root):
    return {f: duck_connection(os.path.join(data_root, f)) for f in FOLDERS if os.path.isdir(os.path.join(data_root, f))}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_oracle(spark, data_root, ducks, folder, name):
    path = os.path.join(data_root, folder)
    if folder not in ducks:
        pytest.skip(f"{path} is absent")
    got = spark_rows(getattr(q, name)(spark, path))
    want = duck_rows(ducks[folder], ORACLES[name])
    assert got == want, diff(got, want)
