"""Golden cases for the column functions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions import classify, cleanse, periods
from salesmart.operators.measures import allocate_weeks

NBSP = "\u00a0"


def one_column(spark, values, expr_fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_clean_integer(spark):
    got = one_column(spark, ["1 200", f"1{NBSP}200", "", "1.5", "-5", "+5", "99999999999999999999", None, "#ЗНАЧ!"],
                     cleanse.clean_integer)
    assert got == [1200, 1200, None, None, -5, None, None, None, None]


def test_clean_decimal(spark):
    got = one_column(spark, ["1 234,5", "1,2345", "100000000", "99999999,9994", "1,2,3", "-0,0005", "12.5"],
                     lambda c: cleanse.clean_decimal(c, 11, 3))
    assert got == [Decimal("1234.500"), Decimal("1.235"), None, Decimal("99999999.999"), None, Decimal("-0.001"),
                   Decimal("12.500")]


def test_clean_date(spark):
    got = one_column(spark, ["01.03.2023", "01:03:2023", "01.03.2023 0:00:00", "1.03.2023 0:00:00", "",
                             "31.02.2023", None, "2023-03-01"], cleanse.clean_date)
    d = dt.date(2023, 3, 1)
    assert got == [d, d, d, d, None, None, None, None]


def test_clean_month(spark):
    got = one_column(spark, ["03.2022", "3.2022", "13.2022", ""], cleanse.clean_month)
    assert got == [dt.date(2022, 3, 1), dt.date(2022, 3, 1), None, None]


def test_fold_leading_homoglyphs(spark):
    # Cyrillic А and С at the start and inside
    got = one_column(spark, ["АА1", "С41R13-0012345", "XА", None], cleanse.fold_leading_homoglyphs)
    assert got == ["AА1", "C41R13-0012345", "XА", None]
    only_a = one_column(spark, ["С41", "А41"], lambda c: cleanse.fold_leading_homoglyphs(c, "А"))
    assert only_a == ["С41", "A41"]


def test_drawing_code_and_kit_name(spark):
    from salesmart.rules import DRAWING_CODE_PATTERN
    values = ["А21R23-1000010 Kit one", "С41R13-0012345", "no code"]
    codes = one_column(spark, values, cleanse.extract_drawing_code)
    names = one_column(spark, values, lambda c: cleanse.strip_prefix(c, DRAWING_CODE_PATTERN + " "))
    assert codes == ["А21R23-1000010", "С41R13-0012345", None]
    assert names == ["Kit one", "С41R13-0012345", "no code"]


def test_title_case(spark):
    got = one_column(spark, ["ШРИ-ЛАНКА ", "КОТ-Д'ИВУАР", "россия", "ГВИНЕЯ-БИСАУ", None], cleanse.title_case)
    assert got == ["Шри-Ланка ", "Кот-Д'ивуар", "Россия", "Гвинея-Бисау", None]


def test_month_slices(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 9),)], "run_date date")
    rows = df.select(F.inline(periods.month_slices(F.col("run_date")))).orderBy("offset").collect()
    assert [r.month_start for r in rows] == [dt.date(2023, 1, 1), dt.date(2022, 12, 1), dt.date(2022, 11, 1),
                                            dt.date(2022, 10, 1), dt.date(2022, 9, 1), dt.date(2022, 8, 1)]
    assert rows[0].month_end == dt.date(2023, 1, 31) and rows[0].stdate == "20230101" and rows[0].enddate == "20230131"


@pytest.mark.parametrize("day,normal,close", [
    (dt.date(2023, 1, 9), dt.date(2023, 1, 1), dt.date(2022, 12, 20)),
    (dt.date(2023, 6, 10), dt.date(2023, 6, 10), dt.date(2023, 5, 20)),
    (dt.date(2023, 6, 19), dt.date(2023, 6, 10), dt.date(2023, 5, 20)),
    (dt.date(2024, 2, 20), dt.date(2024, 2, 20), dt.date(2024, 1, 20)),
])
def test_plan_checkpoint(spark, day, normal, close):
    df = spark.createDataFrame([(day,)], "d date")
    r = df.select(periods.plan_checkpoint("d"), periods.plan_checkpoint("d", close_month=True)).first()
    assert (r[0], r[1]) == (normal, close)


def test_completion_pct(spark):
    df = spark.createDataFrame([(1, Decimal("8.000")), (1, Decimal("0.000")), (3, None)], "done long, total decimal(6,3)")
    got = [r[0] for r in df.select(periods.completion_pct("done", "total")).collect()]
    assert got == [Decimal("13"), None, None]


def test_allocate_weeks(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 10, 45, 100, None]], "plan long")
    got = [tuple(r) for r in df.select(*allocate_weeks("plan")).collect()]
    assert got == [(1, 0, 0, 0), (1, 0, 0, 1), (7, 2, 1, 0), (32, 9, 2, 2), (70, 20, 5, 5), (None, None, None, None)]


def test_sales_direction(spark):
    rows = [
        ("THANH LAM MOTOR TRADING CO", None, None),
        ("THANH LAM MOTOR TRADING CO", None, ""),   # a blank code is not NULL
        ("Firm", "РОССИЯ", "643"),
        ("Firm", "ВЬЕТНАМ ", "704"),
        ("Firm", None, "112"),
        ("АО Кранмаш-Комплект", "КАЗАХСТАН", None),
    ]
    df = spark.createDataFrame(rows, "cp string, country string, code string")
    got = [r[0] for r in df.select(classify.sales_direction("cp", "country", "code")).collect()]
    assert got == ["БЗ-Вьетнам", None, "СНГ-Россия", "БЗ-Вьетнам ", None, "РФ-комплекты"]


def test_market_group_and_plant(spark):
    groups = one_column(spark, ["РФ-комплекты", "СНГ-Россия", "ДРКП -x", "БЗ-Куба", None], classify.market_group)
    assert groups == ["РФ", "СНГ", "ДРКП", "Прочее", None]
    plants = one_column(spark, ["ГАЗ ПАО ", "ПАЗ", "КАВЗ", None, "other", "газ"], classify.plant)
    assert plants == ["ГАЗ", "ПАЗ", "КАВЗ", "Прочее", "Прочее", "Прочее"]
