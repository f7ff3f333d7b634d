"""Generate edge-case input tables that still conform to their schemas.

All data, including the malformed CSV text, is synthetic. Values are sampled from short lists of edge cases, so
ties, nulls, duplicates and conflicts are common, and one skewed key holds about a third of each table.
"""

import random
from datetime import UTC, date, datetime, timedelta

from tests.building import (
    CSV_HEADER,
    make_book_row,
    make_csv_rows,
    make_csv_line,
    customer,
    make_history_row,
    make_extract_row,
)

DPDS = [
    0,
    0,
    0,
    1,
    30,
    31,
    60,
    61,
    64,
    65,
    74,
    75,
    84,
    85,
    90,
    91,
    120,
    365,
    366,
    -1,
    2**31 - 1,
    -(2**31),
]
AMOUNTS = [
    0.0,
    0.01,
    0.5,
    2.5,
    100.5,
    999.99,
    1000.0,
    1234.17,
    100_000.0,
    500_000.0,
    500_000.01,
    12_345_678.9,
    -2.5,
]
STATUSES = ["Active", "Active", "Closed", "NPA", "Written-Off", "written-off", ""]
NAMES = [
    "Ana Test",
    "ANA TEST",
    " Ana Test ",
    "Zoë Test",
    "Zoë Test",
    "Ａ",
    "\U0001d400",
    "NA",
    "",
    'a,"b"\n',
]
BRANCH_IDS = (
    ["B1"] * 5 + [f"B{number}" for number in range(2, 10)] + ["b1", "B1 ", "B99"]
)
DAYS = [
    day
    for year in (2022, 2024, 2025)
    for day in (date(year - 1, 12, 31), date(year, 1, 1))
]
INVALID_DAY_IDS = [20230229, 20221301, 20220400, 20250101, 0, -7]
DAY_IDS = [
    20220101,
    20220131,
    20220228,
    20220701,
    20231231,
    20240229,
    20241231,
    *INVALID_DAY_IDS,
]

STAGING_EDGE_CASES = {
    "customer_id": ["", "c1", "C" * 20, "C" * 21],
    "customer_name": [*NAMES, "\U0001d400" * 100, "n" * 101],
    "age": [0, -5, 140],
    "gender": ["female", "g" * 10, "g" * 11],
    "city": ["", "alby ", "c" * 50, "c" * 51],
    "product_type": ["Car", "Roof", "cash", "Cash "],
    "loan_amount": AMOUNTS,
    "interest_rate": [0.0, -1.0, 99.99],
    "tenure_months": [0, 1, 360],
    "disbursement_date": DAYS,
    "due_date": DAYS,
    "payment_date": DAYS,
    "emi_amount": AMOUNTS,
    "amount_paid": AMOUNTS,
    "dpd": DPDS,
    "branch_id": [*BRANCH_IDS, "B" * 11],
    "branch_name": ["", "x" * 200],
    "agent_id": ["A2", "A" * 21],
    "agent_name": [*NAMES, "n" * 101],
    "loan_status": [*STATUSES, "s" * 21],
}
CSV_FIELD_EDGE_CASES = {
    "customer_id": ["", '""', "C2", "C3"],
    "customer_name": [
        '"Test, Ana"',
        '"say ""hi"""',
        '""""',
        '"",""',
        'a"b',
        '"a"b',
        ' "a"',
        '"open',
        "NA",
        " ",
        "Zoë",
    ],
    "age": [
        "",
        '"7"',
        "-0",
        "007",
        "+7",
        "7.0",
        " 7",
        "forty",
        "2147483647",
        "2147483648",
        "٧",
        "7 ",
        "NA",
    ],
    "product_type": ["Car", "Roof", "Other"],
    "loan_amount": [
        "",
        "5",
        "-5.25",
        "5.",
        ".5",
        "1e3",
        "NaN",
        "null",
        "14.5%",
        '"1,000"',
        "900000.01",
    ],
    "due_date": [
        "",
        "2024-02-29",
        "2023-02-29",
        "2022-2-9",
        "2022-02-09 ",
        "0000-01-01",
        "2030-01-01",
        "N/A",
    ],
    "payment_date": ["", "2022-13-01"],
    "dpd": ["-1", "30", "31", "75", "91", "400"],
    "loan_status": ["", '"Closed"', "NPA", "Active,extra"],
}


def _generate_customer_id(rng):
    return "C1" if rng.random() < 1 / 3 else f"C{rng.randrange(40)}"


def _generate_staging_rows(rng):
    rows = []
    for i in range(500):
        loan_id = rng.choice(
            [f"L{i}"] * 8 + [f"L{rng.randrange(500)}", "CONTESTED", None, "L" * 21]
        )
        row = make_extract_row(
            loan_id,
            customer_id=rng.choice(
                [_generate_customer_id(rng), f"C{rng.randrange(200)}"]
            ),
        )
        for column in rng.sample(sorted(STAGING_EDGE_CASES), rng.choice([0, 1, 1, 3])):
            row[column] = rng.choice([None, *STAGING_EDGE_CASES[column]])
        rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    return rows + [make_extract_row("COPIED")] * 350


def _generate_loan_book_rows(rng):
    random_rows = [
        make_book_row(
            f"L{i}",
            customer_id=_generate_customer_id(rng),
            product_id=rng.choice([1, 1, 2, 3, 9]),
            branch_id=rng.choice(BRANCH_IDS),
            due_date_id=rng.choice(DAY_IDS),
            disbursement_date_id=rng.choice(DAY_IDS),
            loan_amount=rng.choice(AMOUNTS),
            emi_amount=rng.choice([0.0, 0.0, 100.5, 201.0]),
            amount_paid=rng.choice([0.0, 0.0, 100.5, 201.0, -0.5]),
            dpd=rng.choice(DPDS),
            loan_status=rng.choice(STATUSES),
            agent_id=rng.choice(
                ["A1", f"A{rng.randrange(12)}", f"a{rng.randrange(3)}"]
            ),
            agent_name=rng.choice(["Bo Test"] * 10 + NAMES),
        )
        for i in range(50, 700)
    ]
    return [make_book_row(f"L{i}") for i in range(50)] + random_rows


def _generate_history_rows(rng):
    def nullable_choice(options):
        return None if rng.random() < 0.08 else rng.choice(options)

    rows = []
    for record_id in rng.sample(range(10**10, 10**10 + 5000), 1300):
        row = make_history_row(
            record_id,
            rng.choice(
                [
                    "HOT",
                    f"L{rng.randrange(50)}",
                    f"L{rng.randrange(50)}",
                    f"l{rng.randrange(150)}",
                ]
            ),
            rng.choice([*range(8), *range(20, 30), 35]),
            nullable_choice(DPDS),
            customer_id=nullable_choice([_generate_customer_id(rng)]),
            product_id=nullable_choice([1, 1, 2, 3, 9]),
            branch_id=nullable_choice(BRANCH_IDS),
            disbursement_date=rng.choice(
                [
                    None,
                    None,
                    None,
                    date(2023, 10, 31),
                    date(2022, 3, 1),
                    rng.choice(DAYS),
                ]
            ),
            loan_amount=nullable_choice(AMOUNTS),
            emi_amount=nullable_choice([0.0, 100.5, 100.5, 201.0, -100.5]),
            amount_paid=nullable_choice([0.0, 100.5, 201.0, -0.5]),
            loan_status=nullable_choice(STATUSES),
            agent_id=nullable_choice([f"A{i}" for i in range(14)]),
        )
        month_start = datetime(
            row["due_date"].year, row["due_date"].month, 1, tzinfo=UTC
        )
        delay = timedelta(
            days=rng.choice([0, 12, 39, 40, 59, 61, 62, 200]),
            microseconds=rng.choice([-1, 0]),
        )
        rows += [row | {"recorded_at": month_start + delay}] * rng.choice([1, 1, 1, 2])
    return rows + [make_history_row(7, "COPIED", 3, 88)] * 600


def _generate_csv_rows(rng):
    def generate_line(loan_number, num_edge_cases):
        overrides = {
            column: rng.choice(CSV_FIELD_EDGE_CASES[column])
            for column in rng.sample(sorted(CSV_FIELD_EDGE_CASES), num_edge_cases)
        }
        return make_csv_line(loan_id=f"L{loan_number}", **overrides)

    malformed_lines = [
        "",
        " ",
        CSV_HEADER,
        "," * 20,
        make_csv_line()[:40],
        make_csv_line().replace(",", ";"),
        '"',
        f'"{"x" * 20_000}',
    ]
    dirty_lines = [
        generate_line(rng.randrange(900), rng.choice([0, 1, 1, 2])) for _ in range(400)
    ]
    return [
        *make_csv_rows(
            "clean.csv", [CSV_HEADER, *(generate_line(i, 0) for i in range(30))]
        ),
        *make_csv_rows(
            "dirty.csv", [CSV_HEADER, *malformed_lines, *dirty_lines, *dirty_lines[:20]]
        ),
        *(
            row
            for i in range(40)
            for row in make_csv_rows(f"tiny {i}.csv", [CSV_HEADER, generate_line(i, 1)])
        ),
        *make_csv_rows("header_only.csv", [CSV_HEADER]),
        *make_csv_rows("empty_header.csv", ["", make_csv_line()]),
        *make_csv_rows("broken_header.csv", ['a"b,c', "1,2"]),
        *make_csv_rows(
            "no_header.csv", [CSV_HEADER, make_csv_line(loan_id="HEADLESS")]
        )[1:],
        *make_csv_rows(
            "narrow.csv",
            ['"a ""b""",,c,c', f"{2**63 - 1},1,NULL,1", f"1,{2**63},,2022-01-01"],
        ),
    ]


def _generate_new_loans(rng):
    return [
        make_extract_row(
            f"N{i}",
            loan_amount=rng.choice([None, *AMOUNTS]),
            interest_rate=rng.choice(
                [None, -1.0, 0.0, 0.01, 6.0, 7.125, 12.3, 24.0, 100.0, 100.01]
            ),
            tenure_months=rng.choice([None, -1, 0, 1, 2, 3, 12, 13, 25, 360, 600, 601]),
            disbursement_date=rng.choice([None, *DAYS]),
        )
        for i in range(400)
    ]


def generate_edge_case_tables(seed=0):
    """Return randomly ordered rows for every input table except products and branches."""
    rng = random.Random(seed)
    customers = [
        customer(
            f"C{i}",
            customer_name=rng.choice(NAMES),
            age=rng.choice([-5, 0, 29, 30]),
            city=rng.choice(NAMES),
        )
        for i in range(10, 35)
    ]
    tables = {
        "loan_staging": _generate_staging_rows(rng),
        "loan_book": _generate_loan_book_rows(rng),
        "loan_history": _generate_history_rows(rng),
        "loan_csv_lines": _generate_csv_rows(rng),
        "new_loans": _generate_new_loans(rng),
        "borrowers": [
            *(customer(f"C{i}") for i in range(10)),
            *customers,
            customer("NO LOANS"),
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
