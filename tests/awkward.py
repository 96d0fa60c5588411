"""A small dataset of edge cases. All names and malformed CSV lines are synthetic."""

from __future__ import annotations

import random

from tests.support import HEADER, make_sale

# U+FF5E sorts before an emoji by code point, but after it in UTF-16.
BRANCHES = [
    None,
    "",
    "B1",
    "b1",
    "B1 ",
    "B2",
    "B3",
    "B4",
    "X",
    "B～",
    "B\U0001f697",
    "B\x00",
]
DEALERS = [None, "", "D1", "d1", "D1 ", "D2", "D3", "X", "D'4\\"]
MODELS = [
    None,
    "",
    "-",
    "-M1",
    "AA-M1",
    "AA-M2",
    "aa-m1",
    "AA-M1-X",
    "BB-M3",
    "BB-M4",
    "ZZM5",
    "C.C-M6",
    "É-M7",
]
INVALID_CODES = [
    None,
    "",
    "pending",
    "dt01200",
    "DT417",
    "DT01200 ",
    "DT01200\n",
    "DT012000",
    "DT０１２００",
]
NAMES = [
    *(
        None,
        "",
        " ",
        "\t",
        "North",
        "north",
        " North  Star",
        "North\tStar",
        "Norh",
        "Northh",
        "Nörth",
        "Nörth",
    ),
    *(
        'Acme, "Plus" \\ East',
        "two\nlines",
        "自動車",
        "自動",
        "a",
        "b",
        "\U0001f697",
        "～",
        "x" * 200,
        "x" * 201,
    ),
]
CALENDAR_DATES = [
    *(
        (2020, 2, 29),
        (2021, 2, 29),
        (2021, 12, 31),
        (2022, 1, 1),
        (2022, 1, 29),
        (2022, 1, 30),
        (2023, 6, 15),
    ),
    *(
        (2024, 6, 15),
        (2024, 13, 1),
        (2024, 4, 31),
        (2024, 1, 0),
        (0, 1, 1),
        (1, 1, 1),
        (1582, 10, 10),
    ),
    *((9999, 12, 31), (10000, 1, 1), (None, 1, 1), (2020, None, 1), (2020, 1, None)),
    *((2**31 - 1, 2**31 - 1, 2**31 - 1), (-(2**31), 1, -(2**31))),
]
NUMBER_TEXTS = [
    *(
        None,
        "",
        " ",
        "7",
        " 7 ",
        "\t7\n",
        "+7",
        "-7",
        "007",
        "0" * 30 + "7",
        "-0",
        "7.0",
        "7.",
        "7e2",
        "7,000",
    ),
    *(
        "n/a",
        "７",
        " 7",
        "7\x00",
        "- 7",
        "+-7",
        "0x7",
        "7L",
        "1_0",
        "2147483647",
        "2147483648",
        "-2147483648",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "-9223372036854775809",
        "9" * 50,
    ),
]

LINE = "B1,D1,AA-M1,100,2,DT00001,1,1,2020,North,Acme,Alpha"
EDGE_CASE_LINES = [
    LINE,
    LINE,
    'B2,"D1","",, 3 ,DT00002,x,1.0,2020,"Acme, ""Inc""",Acme,Alpha',
    'B2,"D1","",, 3 ,DT00002,x,1.0,"2020","a \\"b\\", \\\\ \\c",back\\slash,"\\\\"',
    ",,,,,,,,,,,",
    "",
    " ",
    "B1,D1,AA-M1",
    LINE + ",more",
    'B1,D1,AA-M1,100,2,DT00001,1,1,2020,North,Acme,"cut short',
    'B1,D1,AA-M1,100,2,DT00001,1,1,2020,North,Acme,"escaped end\\"',
    'B1,D1,AA-M1,100,2,DT00001,1,1,2020,No"rth,Acme,Alpha',
    'B1,D1,AA-M1,100,2,DT00001,1,1,2020,"North" ,Acme,Alpha',
    f'B3,D2,ZZM5,5,0,pending,1,1,2020,"{"long, " * 3000}",自動車 \U0001f697, spaced ',
    HEADER,
    HEADER,
]
FILES = {
    "plain.csv": [HEADER, *EDGE_CASE_LINES],
    "plain again.csv": [HEADER, *reversed(EDGE_CASE_LINES)],
    "one copy fewer.csv": [HEADER, *EDGE_CASE_LINES[1:]],
    "_50%+ü=é/x.csv": [HEADER.lower(), LINE],
    "": [",".join(f'"{name}"' for name in HEADER.split(",")), LINE],
    "007": [
        "Channel," + ",".join(reversed(HEADER.split(","))),
        "web," + ",".join(reversed(LINE.split(","))),
    ],
    "header only.csv": [HEADER],
    "lacks a field.csv": [
        HEADER.replace(",DealerName", ""),
        LINE.replace(",Acme", ""),
        LINE,
    ],
    "repeats a field.csv": [HEADER + ",DAY", LINE + ",1"],
    "spaced header.csv": [HEADER.replace("Day", " Day"), LINE],
    "broken header.csv": [HEADER + ',"open', LINE],
    "blank header.csv": ["", HEADER, LINE],
}


def build_edge_case_tables() -> dict[str, list]:
    """Build the rows of every input table. In the source and fact tables, a third are duplicates of one row."""
    rng = random.Random(7)
    source_rows = [_make_edge_case_sale(rng) for _ in range(900)]
    source_rows += [
        make_sale(date_id="DT01200", delivery_no=rng.choice([30, 40, 50]))
        for _ in range(500)
    ]
    source_rows += [
        make_sale(date_id="DT00000", delivery_no=-1),
        make_sale(date_id="DT99999", delivery_no=60),
    ]
    # One chain of dealers linked only by name, and one linked only by branch.
    source_rows += [
        make_sale(
            dealer_id=f"C{index + offset}",
            dealer_name=f"chain {index}",
            branch_id=f"CB{index}",
            delivery_no=2,
        )
        for index in range(25)
        for offset in (0, 1)
    ]

    date_codes = [f"DT{day:05d}" for day in range(1095, 1700, 15)]
    dimensions = {
        "date": [
            (key,)
            for key in [
                None,
                "pending",
                "DT01200",
                "DT01200 ",
                *date_codes[::2],
                "DT01200",
            ]
        ],
        "model": [
            (key, rng.choice([None, "old"]))
            for key in [*MODELS[:8], None, "AA-M1", "gone"]
        ],
        "branch": [
            (key, rng.choice(NAMES))
            for key in [*BRANCHES[:7], None, "B1", "B1", "gone"]
        ],
        "dealer": [(key, rng.choice(NAMES)) for key in [*DEALERS[:6], "D2", "gone"]],
    }
    tables, foreign_key_choices = {}, []
    for name, members in dimensions.items():
        surrogate_keys = rng.sample(
            [*range(-5, 40), *range(2**33, 2**33 + 20)], len(members)
        )
        tables[f"stored_{name}"] = [
            (*member, id_) for member, id_ in zip(members, surrogate_keys)
        ]
        foreign_key_choices.append(
            [*surrogate_keys, None, max(surrogate_keys) + 1, 999]
        )
    fact_rows = [
        (
            *map(rng.choice, foreign_key_choices),
            rng.choice([None, 0, 100, 250]),
            rng.choice([None, 0, 1, 2]),
        )
        for _ in range(900)
    ]
    fact_rows += [(None, None, None, None, 5, 1)] * 500

    lines = [
        (name, line_no, text)
        for name, texts in FILES.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    lines += [
        (name, *line)
        for name in ("headless.csv", "also headless")
        for line in ((2, HEADER), (9, LINE))
    ]
    lines += [
        ("far apart.csv", line_no, text)
        for line_no, text in ((1, HEADER), (2, LINE), (10**12, LINE))
    ]
    raw_records = [
        make_sale(product_name=rng.choice(NAMES))
        | dict.fromkeys(
            ["revenue", "units_sold", "sale_day", "sale_month", "sale_year"], text
        )
        | {"sale_month": rng.choice(NUMBER_TEXTS)}
        for text in NUMBER_TEXTS * 2
    ]
    return tables | {
        "source_cars": source_rows,
        "stored_fact": fact_rows,
        "csv_lines": lines,
        "raw_records": raw_records,
        "load_mark": [(None,), ("DT01500",), ("DT00003",)],
    }


def _make_edge_case_sale(rng: random.Random) -> dict:
    delivery_no = rng.choice([1, 24, 25, 36, 37, 40, 48, 49, 60])
    day = 1095 + 15 * max(delivery_no * 2 // 3 - rng.choice([0, 0, 1, 2, 12]), 0)
    year, month, day_of_month = rng.choice(CALENDAR_DATES)
    return {
        "branch_id": rng.choice(BRANCHES),
        "dealer_id": rng.choice(DEALERS),
        "model_id": rng.choice(MODELS),
        "revenue": rng.choice([None, 0, -100, 1, 100, 100, 101, 400, 401, 2**33]),
        "units_sold": rng.choice([None, 0, -1, 1, 1, 2, 3, 300]),
        "date_id": rng.choice(INVALID_CODES) if rng.random() < 0.15 else f"DT{day:05d}",
        "sale_day": day_of_month,
        "sale_month": month,
        "sale_year": year,
        "branch_name": rng.choice(NAMES),
        "model_name": rng.choice(NAMES),
        "dealer_name": rng.choice(NAMES),
        "delivery_no": delivery_no,
    }
