"""A small snapshot that is mostly edge cases.

All values, including the deliberately corrupted ones, are synthetic test data. They are sampled
from short lists, so key collisions, duplicate rows and ties are common.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from stampbook.feeds import RECEIPT_COLUMNS, REGISTRATION_COLUMNS
from tests.support import november_date, make_line_rows

MAX_BIGINT = 2**63 - 1
MAX_DECIMAL_VALUE = Decimal("9999999999.99")
LOAD_DATES = [
    november_date(9),
    november_date(12),
    november_date(13),
    november_date(13),
    november_date(13),
    november_date(14),
    november_date(16),
]
CARDS = [
    *[f"L{number}" for number in range(24)],
    "l1",
    "L1 ",
    "",
    "ł",
    "😀",
    "～",
    None,
]
CONSUMERS = [*[f"C{number}" for number in range(40)], "c1", "", "😀", "～", None]
INVALID_NUMBERS = [
    "",
    " ",
    "abc",
    "1.0",
    "1e2",
    "１２",
    "- 1",
    "+",
    "\x011",
    "9" * 20,
    "1 ",
    None,
]
PRODUCTS = [
    "a",
    "a",
    "b",
    "b",
    "c",
    "c",
    "d",
    "A",
    " a ",
    "",
    "é",
    "😀",
    "～",
    "\tb",
    "x y",
]
BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 55),
    datetime(2019, 12, 31, 23, 50),
    datetime(2020, 3, 8, 2, 25),
    datetime(2020, 7, 1),
    datetime(2020, 8, 31, 23, 50),
    datetime(2020, 9, 30, 23, 55),
    datetime(2020, 10, 7),
    datetime(2020, 11, 1, 1, 30),
    datetime(2020, 11, 16, 23, 50),
]
OFFSETS = [
    timedelta(minutes=m, microseconds=us) for m in (0, 0, 5, 10, 40) for us in (0, 0, 1)
]
STREETS = ["1 Oak Row", "1 oak row ", "1 Oak Rw", "1 Ok Rw", "1 Oak Road", "2 Oak Row"]
STREETS += ["Öak", "öak"]
PHONES = [
    "+1 234-5678",
    "(1) 2345678",
    "123456",
    "7654321",
    "n/a",
    "",
    "０１２３４５６７",
    None,
]
MALFORMED_JSON = [
    *[
        "",
        " \t",
        "[]",
        "7",
        '"text"',
        "null",
        "{",
        '{"consumer_id": "C',
        "{'consumer_id': 'C1'}",
    ],
    *['{"consumer_id": "C1",}', '{"consumer_id": 01}', "{}"],
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice

    def random_card():
        return "GUEST" if rng.random() < 0.33 else choice(CARDS)

    def random_numeric_string(number):
        edge_cases = [
            f"00{number}",
            f" {number}\t",
            f"+{number}",
            choice(INVALID_NUMBERS),
        ]
        return choice([str(number)] * 6 + edge_cases)

    def random_transaction():
        transaction_id = choice(
            [rng.randrange(-3, 260)] * 12 + [7, MAX_BIGINT, 2**53 + 1, None]
        )
        return (
            transaction_id,
            random_card(),
            choice([5, 5, 20, 100, 0, -30, -200, 2**31 - 1, -(2**31), None]),
            choice(
                [Decimal(rng.randrange(1, 9)) / 4] * 5
                + [MAX_DECIMAL_VALUE, 0, -3, None]
            ),
            choice(["RECEIPT", "RECEIPT", "receipt", "", "@NULL@", None]),
            choice([choice(BASE_TIMESTAMPS) + choice(OFFSETS)] * 9 + [None]),
        )

    def random_product_list():
        return ",".join(rng.choices(PRODUCTS, k=choice([0, 1, 3, 6])))

    def random_receipt():
        return (
            random_numeric_string(choice([rng.randrange(280)] * 9 + [7, MAX_BIGINT])),
            random_card(),
            choice([random_product_list(), "c,a,b", "a,b,c", None]),
            choice(["10", "12.0", "n/a", "a|b", None]),
            choice([f"d{rng.randrange(300)}"] * 30 + ["kiosk", "", None]),
            choice(["ios", "IOS", "web", None]),
            choice(
                ["APPROVED"] * 60
                + ["REJECTED"] * 20
                + ["approved", "PENDING", "FLAGGED", None]
            ),
            random_numeric_string(choice([1000, -1, 9_000_000_000])),
        )

    def random_registration():
        consumer_id = choice(CONSUMERS)
        consumer_rng = Random(str(consumer_id))
        attribute_rng = consumer_rng if rng.random() < 0.85 else rng
        return (
            consumer_id,
            random_numeric_string(attribute_rng.choice([1, 1, 2, 3, 70000, -5])),
            random_numeric_string(attribute_rng.choice([1, 2, 2**31])),
            attribute_rng.choice([*CARDS, "GUEST"]),
            attribute_rng.choice(
                [
                    "2020-03-08",
                    "2019-12-31",
                    "2020-11-13",
                    "2020-11-15",
                    "1969-12-01",
                    "2020-02-30",
                ]
                + [
                    "0000-01-01",
                    "2020-1-5",
                    " 2020-01-05",
                    "2020-01-05x",
                    "05/01/2020",
                    None,
                ]
            ),
            attribute_rng.choice(["app", "App", None]),
            attribute_rng.choice(["F", "M", "f", None]),
            attribute_rng.choice(["Ash", " Ash", "Äsh|Wood", None]),
            choice(["K1", "K2", "", None]),
            choice(["1", None]),
            choice(["F", None]),
        )

    def random_address():
        return (
            choice([*CONSUMERS, "unregistered"]),
            choice(["North"] * 5 + ["north ", "South", "", None]),
            choice(["Ash"] * 5 + ["ASH", " ", None]),
            choice([*STREETS, "", None]),
            choice(PHONES + [None] * 20),
        )

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 8)

    def generate_staged_rows(row_factory, count):
        return add_duplicates(
            [(*row_factory(), choice(LOAD_DATES)) for _ in range(count)]
        )

    def generate_delimited_lines(row_factory, columns, count):
        def random_line():
            quote_all = rng.random() < 0.2
            fields = [
                (
                    f'"{text}"'
                    if text is not None and (quote_all or "|" in text)
                    else text or ""
                )
                for text in row_factory()
            ]
            return "|".join(
                choice([fields] * 8 + [fields[:3], [*fields, ""], [*fields, "x", "y"]])
            )

        header = "|".join(columns)
        lines = add_duplicates([random_line() for _ in range(count)]) + [
            "",
            "  ",
            header,
            "|",
            "#1|L1",
        ]
        lines += ["\t", " \t ", "\x01", "\x0c\x1f "]
        rng.shuffle(lines)
        return [
            *make_line_rows(header, *lines[:20], file_name="007"),
            *make_line_rows(header, *lines[20:], file_name="_b 100%=é+.csv.gz"),
            *make_line_rows(header, file_name="header only"),
            *make_line_rows("\t", "\t\t", "1|L1", file_name=""),
        ]

    def random_json_line():
        consumer_id, state, city, street, phone = random_address()
        address_fields = {"street": street, "city": city, "state": state}
        address_with_zip = {**address_fields, "zip": choice([1, "1", 1.5, [], {}])}
        nested_address = choice(
            [address_fields] * 6 + [address_with_zip, {"city": city}, None]
        )
        document = {
            "consumer_id": consumer_id,
            "address": nested_address,
            "mobile-no": choice([phone, 1234567]),
        }
        opt_in = choice([True, False, "true", '{"a":1}'])
        document |= choice([{}, {}, {"opt in": opt_in}, {'é"\\': None}])
        document.pop(choice(["consumer_id", "address", *"abcdefgh"]), None)
        return json.dumps(document, ensure_ascii=choice([True, False]))

    json_lines = add_duplicates([random_json_line() for _ in range(120)])
    return {
        "staged_transactions": generate_staged_rows(random_transaction, 450),
        "staged_receipts": generate_staged_rows(random_receipt, 400),
        "staged_registrations": generate_staged_rows(random_registration, 400),
        "transaction_sync": add_duplicates([random_transaction() for _ in range(150)]),
        "address_documents": [
            (f"{rng.getrandbits(96):024x}", *random_address()) for _ in range(90)
        ],
        "receipt_file_lines": generate_delimited_lines(
            random_receipt, RECEIPT_COLUMNS, 150
        ),
        "registration_file_lines": generate_delimited_lines(
            random_registration, REGISTRATION_COLUMNS, 80
        ),
        "address_json_lines": make_line_rows(*json_lines)
        + make_line_rows(*MALFORMED_JSON, random_json_line(), file_name="b"),
    }
