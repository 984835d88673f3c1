"""Table-driven tests for the cleansing expressions, with ANSI mode on and off."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starflow import rules
from starflow.functions import cells, dates, keys, tax_ids
from tests.support import make_df

# Inputs are synthetic, and most are deliberately malformed.
CASES = {
    cells.quantity: {
        "10": 10,
        "3.9": 3,
        "-3.9": -3,
        "1e2": 100,
        "1.234": 1,
        " 7. ": 7,
        "+.5": 0,
        "\t8\n": 8,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["1,5", "5d", "0x1A", "inf", "NaN", "1e30", "1e", ".", "", None], 0
        ),
        **dict.fromkeys(
            ["9223372036854775808", "-1e19", "1 2", "\u00a07", "9" * 50_000 + "x"], 0
        ),
    },
    dates.sales_date: {
        "01/10/2025": date(2025, 10, 1),
        "5/1/2025": date(2025, 1, 5),
        "29/02/2024": date(2024, 2, 29),
        "45931": date(2025, 10, 1),
        "45931.75 ": date(2025, 10, 1),
        "0": date(1899, 12, 30),
        "-0.5": date(1899, 12, 29),
        "60": date(1900, 2, 28),
        "132320.9": date(2262, 4, 11),
        "-81182": date(1677, 9, 22),
        "22/9/1677": date(1677, 9, 22),
        **dict.fromkeys(
            ["132321", "-81182.5", "21/9/1677", "12/4/2262", "1e400", "20251001"]
        ),
        **dict.fromkeys(
            ["31/02/2025", "29/02/1900", "0/1/2025", "05/10/25", "2025-10-05"]
        ),
        **dict.fromkeys(
            ["05/10/2025 10:00", " 5/1/2025", "5/1/2025\n", "001/1/2025", "", None]
        ),
    },
    dates.date_form: {
        "1": "serial",
        "1/1/2025": "day_first",
        "1e9": "invalid",
        None: "invalid",
    },
    tax_ids.padded_tax_id: {
        "11.111.111/0001-11": "11111111000111",
        "4444444000144": "04444444000144",
        "123456789012345": "123456789012345",
        "AB-1": "00000000000AB1",
        "é 1": "00000000000é 1",
        **dict.fromkeys(["./-", " .\t", "", None]),
    },
    tax_ids.bare_tax_id: {
        "123.456.789-00": "12345678900",
        "\u00a0": "\u00a0",
        " ": None,
    },
    tax_ids.company_root: {
        "00000007000111": "00000007",
        **dict.fromkeys(["12345678900", "00000000000AB1", "00000007000111\n", None]),
    },
    cells.fold_code: {" \u00a0pn-é\u00a0": "PN-é", "a b": "A B", "\ta": "\tA"},
    cells.fold_name: {" LOJA É ": "loja é", "  ": None},
    keys.invoice_line: {
        "A_1_P_20250101_-3": "A_1_P_20250101",
        "é_": "é",
        "_": "",
        "plain": None,
    },
    keys.key_month: {
        "A_20240101_P_20250203_-3": "202502",
        **dict.fromkeys(
            ["", "20250203", "A_2025020_3", "A_20250203_3_x"], keys.UNDATED
        ),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_expression_returns_expected_values(session, function):
    df = make_df(
        session, [(cell,) for cell in CASES[function]], "cell string"
    ).repartition(2)
    assert dict(df.select("cell", function(F.col("cell"))).collect()) == CASES[function]


def test_null_if_missing_requires_exact_match(spark):
    non_missing = [" ", "na", "NA ", "Null", "0", "#N/A!"]
    df = make_df(
        spark,
        [(cell,) for cell in [*rules.MISSING_SPELLINGS, *non_missing]],
        "cell string",
    )
    rows = df.select(cells.null_if_missing("cell")).collect()
    assert [cell for (cell,) in rows if cell is not None] == non_missing


def test_week_year_follows_iso_calendar(spark):
    expected = {
        date(2024, 12, 29): 2024,
        date(2024, 12, 30): 2025,
        date(2021, 1, 3): 2020,
    }
    df = make_df(spark, [(day,) for day in expected], "day date")
    assert dict(df.select("day", dates.week_year("day")).collect()) == expected
