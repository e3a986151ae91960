"""Column functions: emails, dates, statuses, text rules, amounts and CSV lines."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from orderlens.config import STATUS_SPELLINGS
from orderlens.functions import (
    clean_text,
    email_is_valid,
    normalize_email,
    normalize_status,
    null_if_missing,
    parse_amount,
    parse_date,
    region_or_unknown,
    split_csv_line,
    strip_carriage_return,
    strip_outer,
)
from tests.helpers import one_column


def values(spark, column_fn, inputs):
    df = one_column(spark, inputs).select(column_fn(F.col("value")).alias("out"))
    return [r.out for r in df.collect()]


def test_email_flag_needs_both_signs_anywhere(spark):
    cases = {"maria@shop.pt": True, "@.": True, ".@": True, "kontakt(at)laden.de": False, "root@localhost": False, "@": False, None: False}
    assert values(spark, email_is_valid, list(cases)) == list(cases.values())


def test_dates_follow_the_layout_that_their_separator_and_first_field_tell(spark):
    day = datetime.date(2022, 11, 7)
    assert values(spark, parse_date, ["2022-11-7", "7/11/2022", "11-07-2022", "07/11/2022"]) == [day] * 4


@pytest.mark.parametrize("text", ["", "soon", "2022/11/07", "7.11.2022", "31-12-2022", "2022-13-01", "30/02/2022", "2022-11-07 ", "7/11/22", "2022-11-07T00:00", "0000-01-01"])
def test_everything_else_is_no_date(spark, text):
    assert values(spark, parse_date, [text]) == [None]


def test_every_status_spelling_counts_in_any_case_and_padding(spark):
    for status, spellings in STATUS_SPELLINGS.items():
        written = [change(text) for text in spellings for change in (str, str.upper, str.title, lambda t: f"\u3000{t}\t")]
        assert values(spark, normalize_status, written) == [status] * len(written)
    assert values(spark, normalize_status, ["", "shipped", "complete d", None]) == [None] * 4


class TestText:
    def test_strip_unicode_white_space(self, spark):
        got = values(spark, strip_outer, ["\t Ana Lima　\n", " a  b ", "\x1cx\x1f"])
        assert got == ["Ana Lima", "a  b", "x"]

    def test_strip_twice_equals_once(self, spark):
        once = values(spark, strip_outer, ["  x  "])
        assert values(spark, strip_outer, once) == once

    def test_missing_tokens(self, spark):
        got = values(spark, null_if_missing, ["", "NA", "N/A", "null", "NULL", "None", "nan", "NaN", "#N/A",
                                              "<NA>", " NA", "n/a", "x"])
        assert got == [None] * 10 + [" NA", "n/a", "x"]

    def test_names_emails_and_regions_have_more_missing_tokens(self, spark):
        tokens = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#N/A", "#N/A N/A", "#NA",
                  "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
        assert values(spark, region_or_unknown, tokens + ["n/A", "#n/a"]) == ["Unknown"] * len(tokens) + ["n/A", "#n/a"]
        assert values(spark, clean_text, tokens + ["Nanna"]) == [None] * len(tokens) + ["Nanna"]
        assert values(spark, normalize_email, tokens + [t.lower() for t in tokens] + [" #Na "]) == [None] * (2 * len(tokens) + 1)

    def test_region_fill(self, spark):
        got = values(spark, region_or_unknown, ["NA", "  ", None, " West ", "west", "nan"])
        assert got == ["Unknown", "Unknown", "Unknown", "West", "west", "Unknown"]

    def test_email_normalisation_is_idempotent(self, spark):
        once = values(spark, normalize_email, [" USER@Example.COM ", "NULL", "Nan ", "  "])
        assert once == ["user@example.com", None, None, None]
        assert values(spark, normalize_email, once) == once


class TestAmount:
    def test_numbers_and_junk(self, spark):
        got = values(spark, parse_amount, ["1e3", "-5", "0", "12.50", ".5", "1,000", "1d", "NaN", "inf",
                                           "0x1p3", " 5", "₹450", "1.5f", "12.5.3"])
        assert got == [1000.0, -5.0, 0.0, 12.5, 0.5] + [None] * 9


class TestCsvLine:
    def test_fields(self, spark):
        df = one_column(spark, ['a,"b, c",,"say ""hi""",  d ', "", "x\r"]).select(
            split_csv_line(strip_carriage_return("value")).alias("f")
        )
        assert [r.f for r in df.collect()] == [["a", "b, c", "", 'say "hi"', "  d "], [""], ["x"]]

    def test_commas_split_behind_an_even_number_of_quotes(self, spark):
        lines = {'a,b"x,y"z,c': ["a", 'b"x,y"z', "c"], '"a,b" "c,d"': ['a,b "c,d"'], 'a,"b,c': ["a", '"b,c'], ',"",': ["", "", ""], '"' + "a,b" * 5000 + '",c': ["a,b" * 5000, "c"]}
        df = one_column(spark, list(lines)).select(split_csv_line("value").alias("f"))
        assert [r.f for r in df.collect()] == list(lines.values())
