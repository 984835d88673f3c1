"""Generate a small dataset covering the edge cases that the table schemas allow.

All data is synthetic, and much of it is deliberately corrupted. Values are drawn from short lists
to produce duplicate and colliding keys, with one product and one reseller as hot keys.
"""

import csv
import io
import random
from datetime import date, timedelta

from starflow import rules

DELIVERIES = [
    date(2025, 4, 14) + timedelta(weeks=n) for n in (0, 1, 2, 5, 9, 14, 19, 22)
]
DAYS = [date(2024, 12, 23) + timedelta(days=n) for n in range(0, 280, 7)]
PRODUCTS = ["P1"] * 6 + [
    "p1",
    "P1 ",
    "\u00a0P1",
    "P_2",
    "2",
    "É3",
    "E\u03013",
    "😀",
    "\uffff",
    "P4",
]
DISTRIBUTORS = ["ALFA"] * 4 + [
    "alfa",
    "ALFA ",
    "ALFA_1",
    "BETA",
    *rules.EXCLUDED_DISTRIBUTORS,
]
TAX_IDS = ["22.222.222/0001-22"] * 4 + [
    *(
        f"{root:08d}000{branch}11"
        for root in (7, 33333333, 44444444)
        for branch in (1, 2)
    ),
    *("7000111", "123.456.789-00", " ", "./-", "\t", "ISENTO", "1 2"),
]

_TYPICAL_VALUES = {
    "tier1_partnercode": ["11.111.111/0001-11", "11111111000111", "33333333000111"],
    "distributor": DISTRIBUTORS,
    "tier2_partnercode": TAX_IDS,
    "endcustomer_code": [*TAX_IDS, None, None],
    "invoice_number": ["1", "01", "1_1", "2", "3", None],
    "pn": PRODUCTS,
    "qty": ["1", "1", "1.9", " 2 ", "-3", "0"],
    "salestype": ["Sellout", "Seltru"],
    "product_type": rules.PRODUCT_TYPES,
    "tier2_partnerstate": ["SP", "RJ", "😀" * 5, None],
    "tier2_partnercity": ["Campinas", "Niterói", None],
    "branch": ["Loja A", 'Loja "B"; C', "Loja\nD", "Loja\r\n\nE", "Loja \\", " ", None],
    "projeto": ["X", "x", "é" * 50, None, None],
    "fiscal_week": ["W1", "W2", None],
    "lfd": ["Y", "N", None],
}

# Dirty values that the cleaning step handles.
_DIRTY_VALUES = {
    "salesdate": [
        "31/02/2025",
        "2025-10-05",
        "1/1/2025\n",
        "-0.5",
        "132320",
        "132321",
        "1e400",
    ],
    "qty": [
        "1,5",
        "5d",
        "1e2",
        "\x0b7.\f",
        "1e30",
        "9223372036854775807",
        "-2147483648",
        "\u0661",
    ],
    "salestype": ["Stock", "sellout", "Sellout "],
    "product_type": ["TV", "Mon"],
    "distributor": ["GAMA", "DELTA", "EPSILON", "ZETA"],
}

# Values that violate a warehouse constraint.
_UNLOADABLE_VALUES = {
    "qty": ["2147483648", "-9223372036854775808"],
    "pn": ["P" * 101, "P" * 300],
    "distributor": ["D" * 101],
    "invoice_number": ["9" * 51],
    "projeto": ["é" * 50 + " "],
    "tier1_partnercode": ["1" * 19],
    "tier2_partnercode": ["2" * 19],
    "tier2_partnerstate": ["Parana"],
    "tier2_partnercity": ["C" * 101],
    "branch": ["B" * 5000],
    "fiscal_week": ["Semana 40/25"],
    "lfd": ["not applicable"],
}


def make_edge_case_tables(seed=1):
    """Return edge-case rows keyed by table name."""
    rng = random.Random(seed)
    facts = _make_facts(rng)
    return {
        "feed_mon": _make_feed(rng, 700),
        "feed_mob": _make_feed(rng, 1100),
        "feed_lines": _make_file_lines(rng),
        "fsellout": facts,
        "fsellout_staging": _make_staged_facts(rng, facts),
        "dim_data": [
            (90 - 2 * n, day, None, 1, 1, rng.choice(["W1", "W2", None]))
            for n, day in enumerate(DAYS[:20])
        ],
        "dim_tipo_venda": [(-5, "Seltru", "kept"), (-7, "Stock", None)],
        "dim_produto": [
            (2**40, "P1", "MON", None),
            (3, "P1 ", None, "Y"),
            (-1, "😀", "TV", "N"),
            (0, "\uffff", "TV", "N"),
            (8, "UNSOLD", "MON", "N"),
        ],
        "drevenda": [
            (9, "22222222000122", None, None, "Loja A", "SP", "Campinas", None),
            (4, "22222222000203", None, None, " LOJA B", "sp ", "CAMPINAS", None),
            (7, "00000007000111", None, None, "loja b", "SP", "Campinas", None),
            (2, "12345678900", None, None, " ", "SP", "Campinas", None),
        ],
        "ddistribuidor": [
            (5, "ALFA", None),
            (1, "BETA", "1"),
            (2, "alfa", "1"),
            (3, "GONE", "1"),
        ],
        "customer_master": [
            (2**40, "22222222"),
            (9, "33333333"),
            (4, "33333333"),
            (1, None),
        ],
        "sku_master": [
            (1, "P1", 2**35),
            (2, "p1", 5),
            (3, "😀", 7),
            (4, "😀", 7),
            (5, None, 8),
        ],
    }


def _make_cells(rng, dirty_value_pools, missing):
    day = rng.choice(DAYS[14:])
    date_strings = [
        f"{day.day}/{day.month}/{day.year}",
        f"{(day - rules.SERIAL_EPOCH).days}.5",
    ]
    cells = {
        name: rng.choice(values)
        for name, values in {**_TYPICAL_VALUES, "salesdate": date_strings}.items()
    }
    for name in cells:
        if rng.random() < 0.04:
            dirty_values = [
                value for pool in dirty_value_pools for value in pool.get(name, [])
            ]
            cells[name] = rng.choice([*dirty_values, cells[name]])
        if rng.random() < missing:
            cells[name] = rng.choice([None, *rules.MISSING_SPELLINGS])
    return cells


def _make_feed(rng, count):
    row_ids = [
        *range(count // 2),
        *(rng.randrange(-(2**63), 2**63) for _ in range(count // 2)),
    ]
    return [
        {"row_id": row_id, "delivered_on": rng.choice(DELIVERIES)}
        | _make_cells(rng, [_DIRTY_VALUES, _UNLOADABLE_VALUES], missing=0.02)
        for row_id in row_ids
    ]


def _make_facts(rng):
    business_keys = {
        f"ALFA_{rng.choice(['1', 'nan', '1_1'])}_P1"
        f"_{rng.choice(DAYS):%Y%m%d}_{rng.choice([1, 2, -3])}"
        for _ in range(400)
    }
    return [
        (
            3 * n - 50,
            key,
            rng.choice([*range(52, 92, 2), 1]),
            rng.choice([-5, -5, -7, 99]),
            rng.choice([2**40, 2**40, 3, -1, 0, 77]),
            *rng.choices([0, 0, 7, None], k=4),
            rng.choice([1, 1, 1, 2, 2, 3, 0, -4, 500, 2**31 - 1, -(2**31)]),
            rng.choice(["1", "1_1", None]),
            rng.choice(["X", "x", "", None]),
        )
        for n, key in enumerate(
            [*sorted(business_keys), "", "plain", "_", "_1", "a\n_1", "a\n_2"]
        )
    ]


def _make_staged_facts(rng, facts):
    business_keys = [
        *(fact[1] for fact in facts[:40]),
        *(f"NEW_{n}" for n in range(40)),
        "K" * 256,
        "K" * 255,
    ]
    rows = []
    for staged_id in rng.sample(range(-500, 500), 300):
        row = [staged_id, rng.choice(business_keys), *rng.choice(facts[:30])[2:]]
        row[9] = rng.choice([row[9]] * 9 + [2**31, -(2**31) - 1])
        row[10] = rng.choice([row[10]] * 9 + ["😀" * 50, "😀" * 51])
        rows.append(
            (staged_id, *(None if rng.random() < 0.02 else cell for cell in row[1:]))
        )
    return rows


def csv_line(cells):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", lineterminator="\r\n").writerow(cells)
    return buffer.getvalue()[:-2]


def _make_file(rng, num_records=25, without=(), last=None):
    header = [name for name in rules.HEADER_COLUMNS if name not in without]
    rng.shuffle(header)
    rows = [_make_cells(rng, [_DIRTY_VALUES], 0) for _ in range(num_records)]
    if last:
        valid_row = {name: values[0] for name, values in _TYPICAL_VALUES.items()} | {
            "salesdate": "45800"
        }
        rows = [valid_row, *rows, valid_row | last]
    # The second PN column must be ignored.
    body = [
        csv_line([*(r.get(rules.HEADER_COLUMNS[h]) for h in header), "", "Z"])
        for r in rows
    ]
    return ["", "\ufeff" + csv_line([*header, "Obs;1", "PN"]), *body]


def _make_file_lines(rng):
    deliveries = [
        {
            "MON": [_make_file(rng) + ["", ";;", "short"]],
            "MOB": [_make_file(rng, without=["LFD"]), _make_file(rng)],
        },
        {"MON": [_make_file(rng)], "TV": [_make_file(rng)]},
        {"MON": [_make_file(rng) + [";" * 23]], "MOB": [_make_file(rng)]},
        {"MON": [_make_file(rng, 0)], "MOB": [[""]]},
        {feed: [_make_file(rng, without=["Week", "QTY"])] for feed in rules.FEEDS},
        {
            "MON": [_make_file(rng, without=["Projeto"]), [""]],
            "MOB": [_make_file(rng)],
            "TV": [["a", "b;c"]],
        },
        {"MON": [_make_file(rng, last={"pn": "P" * 101})], "MOB": [_make_file(rng)]},
        {
            "MON": [_make_file(rng, last={"tier2_partnerstate": "Parana"})],
            "MOB": [_make_file(rng)],
        },
        {"MON": [_make_file(rng, 0) + [";"]], "MOB": [_make_file(rng, 0)]},
        {"TV": [_make_file(rng)]},
    ]
    lines = [
        (DELIVERIES[0] + timedelta(weeks=week), feed, file_id, text)
        for week, feeds in enumerate(deliveries)
        for feed, files in feeds.items()
        for file_id, file_lines in zip((10, -9), files)
        for text in file_lines
    ]
    numbered_lines = [(7 * n - 100, *line) for n, line in enumerate(lines)]
    return rng.sample(numbered_lines, len(numbered_lines))
