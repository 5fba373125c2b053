"""Parser and account-rule cases, each table of cases evaluated in one Spark job."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ksiega.functions import (
    account_parent, clean_tax_id, fold_name, nip_checksum_ok, parse_decimal, parse_timestamp,
    tax_id, tax_id_kind,
)


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates_day_first(spark):
    cases = {
        "03.04.2021": dt.datetime(2021, 4, 3),
        "3.4.2021 07:05": dt.datetime(2021, 4, 3, 7, 5),
        "2021-04-03": dt.datetime(2021, 4, 3),
        "2021-4-3 7:05": dt.datetime(2021, 4, 3, 7, 5),
        "28.03.2021 02:30": dt.datetime(2021, 3, 28, 2, 30),
        "31.02.2021": None, "32.05.2024": None, "": None, "n/a": None, "03.04.21": None,
        "03.04.2021 24:00": None, " 03.04.2021": None, None: None,
    }
    assert _eval(spark, list(cases), parse_timestamp) == list(cases.values())


def test_dates_month_first(spark):
    cases = {"03.04.2021": dt.datetime(2021, 3, 4), "25.04.2021": dt.datetime(2021, 4, 25),
             "12.31.2021": dt.datetime(2021, 12, 31), "13.13.2021": None,
             "2021-04-03": dt.datetime(2021, 4, 3)}
    assert _eval(spark, list(cases), lambda c: parse_timestamp(c, day_first=False)) == list(
        cases.values())


def test_amounts(spark):
    cases = {"1.234,56": D("1234.5600"), "-7,5": D("-7.5000"), "9.75": D("975.0000"),
             "1e3": D("1000.0000"), "+5": D("5.0000"), "0,00005": D("0.0001"),
             "-0,00005": D("-0.0001"), "1 234,56": None, "1,2,3": None, "abc": None, "": None,
             "inf": None, "NaN": None, "1e30": None, None: None}
    assert _eval(spark, list(cases), parse_decimal) == list(cases.values())


def test_rate_scale(spark):
    assert _eval(spark, ["4,27155", "4,2715549"], lambda c: parse_decimal(c, 18, 6)) == [
        D("4.271550"), D("4.271555")]


def test_clean_tax_id(spark):
    assert _eval(spark, ["AB-12.3", "Żó-1 2_3", "PL 101-000-00-77", ""], clean_tax_id) == [
        "AB123", "Żó1 2_3", "PL 1010000077", ""]


def test_account_parent(spark):
    cases = {"210-DOSTAWCA-9": "210", "220-ZUS": "220", "200-KLIENT-X": "200", "222-1": "222-1",
             "401": "401", "": "", "401-07": None, "404-1": "404-1"}
    assert _eval(spark, list(cases), account_parent) == list(cases.values())


def test_tax_id_normalisation_and_checksum(spark):
    # Made-up identifiers; 1234563218 satisfies the NIP checksum, 1234563219 does not.
    values = ["PL 123-456-32-18", "123-456-32-19", "DE123456789", "", None, "PL", "X-1"]
    ids = _eval(spark, values, tax_id)
    assert ids == ["1234563218", "1234563219", "DE123456789", "", "", "", "X1"]
    kinds = _eval(spark, ids, tax_id_kind)
    assert kinds == ["pl_nip", "pl_nip", "eu_vat", "blank", "blank", "blank", "other"]
    assert _eval(spark, ids, nip_checksum_ok) == [True, False, None, None, None, None, None]


def test_fold_name(spark):
    assert _eval(spark, ["  Świerk   Media\tS.A. ", "ŚWIERK MEDIA S.A."], fold_name) == [
        "świerk media s.a.", "świerk media s.a."]
