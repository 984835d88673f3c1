"""End-to-end golden data: twelve synthetic rows in two CSV files and the six expected tables."""

from datetime import date

import pytest

from starflow.cli import main
from starflow.model import DATES, DISTRIBUTORS, FACTS, PRODUCTS, RESELLERS, SALES_TYPES
from starflow.sinks.warehouse import Warehouse
from tests.support import collect_star_rows

SHARED_HEADER = (
    "Tier2_PartnerCode;EndCustomer_Code;SalesDate;Invoice_Number;PN;QTY;SalesType;Type;"
    "Tier2_PartnerState;Tier2_PartnerCity;Branch;Projeto;Week"
)
UNUSED_HEADER = "EndCustomer_State;EndCustomer_City;EndCustomer_Name;EndCustomer_ZipCode;Tier2_PartnerZipCode"
ALFA = "11.111.111/0001-11;ALFA"
BETA = "BETA;3333333000133;4444444000144"

MON = f"""Tier1_PartnerCode;Distributor;{SHARED_HEADER};LFD;{UNUSED_HEADER}
{ALFA};22.222.222/0001-22;;02/10/2025;1001;P2;10;Sellout;MON;SP;Campinas;Loja A;X;W40;N;;;;;
{ALFA};22222222000122;;1/10/2025;1002;P1;3.9;Seltru;LFD;RJ;Niterói;Loja B;;W40;Y;;;;;
{ALFA};;123.456.789-00;02/10/2025;1003;P2;abc;Sellout;MON;;;;;W41;Y;;;;;
{ALFA};#N/A;;02/10/2025;;P2;-2;Sellout;MON;;;;;W40;N;;;;;
{ALFA};22.222.222/0001-22;;02/10/2025;1001;P2;10;Seltru;MON;SP;Campinas;Loja A;Y;W40;N;;;;;
{ALFA};;;31/02/2025;1006;P9;1;Sellout;MON;;;;;W40;N;;;;;
{ALFA};;;02/10/2025;1007;P9;1;sellout;MON;;;;;W40;N;;;;;
99.999.999/0001-99;NAGEM_BRANDSHOP;;;02/10/2025;1008;P9;1;Sellout;MON;;;;;W40;N;;;;;
{ALFA};;;02/10/2025;1009;P9;1;Sellout;TV;;;;;W40;N;;;;;
"""

MOB = f"""Distributor;Tier1_PartnerCode;{SHARED_HEADER};Extra;{UNUSED_HEADER}
{BETA};;45933;2001;P3;5;Sellout;MOBILE;MG;Betim;Loja C;;W40;z;;;;;
{BETA};;45933.75;2002;P4;1e2;Sellout;NOTE PC;MG;Betim;Loja C;;W40;z;;;;;
{BETA};;;2003;P9;1;Sellout;TABLET;MG;Betim;Loja C;;W40;z;;;;;
"""

NATURE = "Venda/Revenda Raiz"
EXPECTED = {
    DATES.name: [
        (1, date(2025, 10, 2), 2, 10, 2025, "W40"),
        (2, date(2025, 10, 1), 1, 10, 2025, "W40"),
        (3, date(2025, 10, 3), 3, 10, 2025, "W40"),
    ],
    SALES_TYPES.name: [(1, "Sellout", None), (2, "Seltru", None)],
    PRODUCTS.name: [
        (1, "P2", "MON", "N"),
        (2, "P1", "LFD", "Y"),
        (3, "P3", "MOBILE", None),
        (4, "P4", "NOTE PC", None),
    ],
    RESELLERS.name: [
        (
            1,
            "22222222000122",
            "ALFA",
            "11111111000111",
            "Loja A",
            "SP",
            "Campinas",
            NATURE,
        ),
        (2, "12345678900", "ALFA", "11111111000111", None, None, None, NATURE),
        (3, "11111111000111", "ALFA", "11111111000111", None, None, None, NATURE),
        (
            4,
            "04444444000144",
            "BETA",
            "03333333000133",
            "Loja C",
            "MG",
            "Betim",
            NATURE,
        ),
    ],
    DISTRIBUTORS.name: [(1, "ALFA", "11111111000111"), (2, "BETA", "03333333000133")],
    FACTS.name: [
        (1, "ALFA_1001_P2_20251002_10", 1, 2, 1, 0, 0, 0, 0, 10, "1001", "Y"),
        (2, "ALFA_1002_P1_20251001_3", 2, 2, 2, 0, 0, 0, 0, 3, "1002", None),
        (3, "ALFA_1003_P2_20251002_0", 1, 1, 1, 0, 0, 0, 0, 0, "1003", None),
        (4, "ALFA_nan_P2_20251002_-2", 1, 1, 1, 0, 0, 0, 0, -2, None, None),
        (5, "BETA_2001_P3_20251003_5", 3, 1, 3, 0, 0, 0, 0, 5, "2001", None),
        (6, "BETA_2002_P4_20251003_100", 3, 1, 4, 0, 0, 0, 0, 100, "2002", None),
    ],
}


@pytest.fixture
def delivery(tmp_path):
    """Write both feed files, one with a BOM and CRLF line endings, and return the CLI options."""
    mon_path = tmp_path / "monitors W40 (1).csv"
    mob_path = tmp_path / "mobile.csv"
    mon_path.write_text(MON, encoding="utf-8-sig", newline="\r\n")
    mob_path.write_text(MOB, encoding="utf-8")
    return [
        f"--mon={mon_path}",
        f"--mob={mob_path}",
        "--day=2025-10-06",
        f"--backups={tmp_path}/backups",
    ]


@pytest.mark.parametrize("absent", [["mob"], ["mon", "mob"]])
def test_missing_feed_file_loads_nothing(spark, delivery, tmp_path, capsys, absent):
    missing_file_args = [f"--{feed}={tmp_path}/absent.csv" for feed in absent]
    assert (
        main(
            [
                "run-files",
                *delivery,
                *missing_file_args,
                f"--warehouse={tmp_path}/warehouse",
            ]
        )
        == 1
    )

    assert "missing_feed" in capsys.readouterr().err
    star = Warehouse(spark, f"{tmp_path}/warehouse").snapshot().star()
    assert collect_star_rows(star) == dict.fromkeys(EXPECTED, [])
