"""A small source dataset with edge cases in every column and many duplicate keys and timestamps.

All values, including the addresses and the deliberately corrupted text, are synthetic test data.
"""

import datetime
import random
from decimal import Decimal

from studyloom.sources.schemas import RAW_CAMPAIGNS

MISSING_VALUES = [None, "", "  ", "NULL", "null", " Null "]
EDGE_CASE_STRINGS = [
    "a\tb\t",
    "x\u00a0",
    'say "hi", \\N',
    "two\r\nlines",
    "生物学",
    "\U0001f600",
    "\uffee",
]
LEARNERS = [f"u{number}" for number in range(120)]
COHORTS = [f"C{number}" for number in range(16)]
OPPORTUNITIES = [f"O#{number}" for number in range(24)]


class ValueSampler(random.Random):
    """Seeded random sampler that mixes typical values with edge cases."""

    def value(self, typical_values, edge_cases, edge_case_rate=0.25):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def day(self):
        year = self.choice([2023, 2024, 2024, 2025])
        month = self.choice([1, 1, 2, 6, 12])
        return f"{year}-{month:02}-{self.choice([1, 1, 2, 8, 28]):02}"

    def with_repeats(self, records):
        records = records + self.sample(records, len(records) // 10)
        self.shuffle(records)
        return records


def generate_edge_case_tables(seed=1):
    """Generate records for every input table, keyed by table name."""
    sampler = ValueSampler(seed)
    edge_case_keys = [None, "", "NULL", " u1", "u2 ", "U3"]
    updated_keys = [*LEARNERS[:15], *LEARNERS[100:], *["u7"] * 15, None, ""]
    profile_keys = [f"L#{key}" for key in LEARNERS[4:]] + [
        None,
        "bare",
        "L#u0#x",
        "L#u1 ",
        "L#u9",
    ]
    tables = {
        "raw_accounts": [
            _generate_account(sampler, key) for key in LEARNERS[:110] + edge_case_keys
        ],
        "account_updates": [
            (3 * n, *_generate_account(sampler, sampler.choice(updated_keys)))
            for n in range(150)
        ],
        "raw_profiles": [_generate_profile(sampler, key) for key in profile_keys],
        "raw_applications": [_random_application(sampler) for _ in range(1500)]
        + [("NULL",) * 5, (None,) * 5, (" NULL", None, "NULL", "null", " ")],
        "raw_cohorts": [
            _random_cohort(sampler, code)
            for code in [*COHORTS, "C1", "c2", " C3", "NULL", None]
        ]
        + [(" ", None, None, None, None), ("NULL", "null", None, None, None)],
        "raw_opportunities": [
            _random_opportunity(sampler, key)
            for key in [*OPPORTUNITIES, "O#1", " O#30", "NULL", "", None]
        ],
        "raw_campaigns": [_random_report_row(sampler) for _ in range(700)],
        "campaign_exports": [
            _random_export(sampler, 2 * number) for number in range(30)
        ],
    }
    regions = [
        ("India", "South"),
        (" india ", "South"),
        ("Kenya", "East"),
        ("kenya", "West"),
    ]
    return {
        **{name: sampler.with_repeats(records) for name, records in tables.items()},
        "country_regions": [*regions, ("Atlantis", "Nowhere"), ("Perú", "West")],
    }


def _generate_account(sampler, key):
    def random_timestamp():
        typical_values = [
            f"{sampler.day()}T00:00:00{fraction}Z" for fraction in ("", ".000", ".250")
        ]
        edge_cases = [
            None,
            None,
            None,
            "",
            "NULL",
            "2024-02-30T00:00:00Z",
            "2024-01-01 00:00:00",
        ]
        return sampler.value(typical_values, edge_cases, 0.1)

    email = f" {sampler.choice('abcdefghijkl')}@{sampler.choice('tuvwxyzXYZ')}.example"
    birthdates = [
        "05-01-2000",
        "10-06-1990",
        "31-12-2007",
        "01-01-2008",
        "01-01-1900",
        "01-01-2026",
    ]
    edge_case_birthdates = [
        *MISSING_VALUES,
        "31-02-2001",
        "01-01-0000",
        "7/4/1999",
        " 05-01-2000",
        "05-01-2000\n",
    ]
    return (
        key,
        sampler.value(
            [email], [*MISSING_VALUES, "@x.example", "nobody", "a@b@c.example"]
        ),
        sampler.value(
            ["Female", "female ", "Male", "Don%27t want to specify"],
            MISSING_VALUES,
            0.4,
        ),
        random_timestamp(),
        random_timestamp(),
        sampler.value(birthdates, edge_case_birthdates),
        sampler.value(
            [" Pune", " Pune", "pune", "Léon", "Oslo"],
            MISSING_VALUES + MISSING_VALUES + EDGE_CASE_STRINGS,
            0.5,
        ),
        sampler.value(
            ["00501", " 77 ", "501"],
            [*MISSING_VALUES, *MISSING_VALUES, "AB1", "-5", "١٢", "9" * 22],
            0.5,
        ),
        sampler.value(["MH", "mh", "KA", "Øst"], MISSING_VALUES, 0.5),
    )


def _generate_profile(sampler, key):
    names = [
        "North College",
        "north college",
        "North Colege",
        "Nort Colege",
        "South College",
    ]
    short_names = [
        "Abcdefghi",
        "Abcdefghij",
        "Abcdefghik",
        "Abcdefgh\U0001f600k",
        "NC",
        "n/a",
    ]
    return (
        key,
        sampler.value(["BSc", "bsc", " MSc", "B\u00a0 Sc"], MISSING_VALUES),
        sampler.value(names + short_names, MISSING_VALUES + EDGE_CASE_STRINGS),
        sampler.value(
            ["Math", "Art ", "art"],
            [*MISSING_VALUES, " Nil ", "n a", "n\ta", "N/A", "xyz"],
            0.4,
        ),
        sampler.value(["India", "india", "Kenya", "Perú", "Tonga"], MISSING_VALUES),
    )


def _random_application(sampler):
    learner = sampler.value(LEARNERS, ["u7"], 0.33)
    time_suffixes = [
        "",
        "T00:00:00Z",
        " 00:00:00",
        "T00:00:00.250Z",
        "T02:00:00+05:30",
        "T23:30-0100",
    ]
    edge_case_timestamps = [
        *MISSING_VALUES,
        "soon",
        "2024-13-01",
        "2024",
        "2024-01-01T25:00:00Z",
        "2030-01-01\t",
    ]
    return (
        sampler.value(
            [f"L#{learner}"],
            [*MISSING_VALUES, "u1", "L#U5", "L#u5 ", "L#NULL", "L#gone"],
            0.1,
        ),
        sampler.value(
            [*OPPORTUNITIES, *["O#2"] * 12],
            [*MISSING_VALUES, " O#3 ", "o#4", "O#30", "O#99"],
            0.1,
        ),
        sampler.value([*COHORTS, "C4", "C4"], [*MISSING_VALUES, " C5 ", "c6", "C99"]),
        sampler.value(
            [sampler.day() + suffix for suffix in time_suffixes],
            edge_case_timestamps,
            0.12,
        ),
        sampler.value(
            ["10", "10", " 20 ", "-1", "+30"],
            [*MISSING_VALUES, "2.5", "1\t", "2147483648"],
            0.15,
        ),
    )


def _random_cohort(sampler, code):
    start_times = [
        "1.67E+12",
        "1700000000123",
        " 1704067200000 ",
        "17356896e5",
        "-86400001",
    ]
    end_times = ["1.7E+12", "1709251199999", "1735689600000", "1767225600000"]
    edge_case_timestamps = [None] * 6 + [
        "",
        "NULL",
        "NaN",
        "1e400",
        "253402300800000",
        "5d",
    ]
    return (
        sampler.choice(["Cohort#", None, ""]),
        code,
        sampler.value(start_times, edge_case_timestamps, 0.15),
        sampler.value(end_times, edge_case_timestamps, 0.15),
        sampler.value(["100", " 40 ", "0", "-3", "2147483647"], [None] * 4 + ["1,200"]),
    )


def _random_opportunity(sampler, key):
    return (
        key,
        sampler.value(
            [" Data camp ", "data camp", "Design", "Écriture", "Law", "Maths"],
            MISSING_VALUES,
            0.1,
        ),
        sampler.value(
            ["Course", " course", "Internship", "Event"], MISSING_VALUES, 0.1
        ),
        sampler.value(["x1"], MISSING_VALUES),
        sampler.value(["why?", 'a "b"\n\\c ' * 500, "NULL"], MISSING_VALUES, 0.1),
    )


def _random_report_row(sampler):
    def random_amount():
        typical_values = ["1", "1.005", "2.5", "10", "99", "100", "101"]
        amount = sampler.value(
            typical_values,
            [None, None, "0", "-4.25", "0.0000000001", "1234567.0000004999"],
        )
        return amount and Decimal(amount)

    def random_count():
        return sampler.value(
            [1, 2, 10, 40], [None, None, None, 0, -1, 2_147_483_647], 0.15
        )

    names = ["spring e-mail", "SPRING E-MAIL", "jan.promo 2ND", "ÉTÉ_ набор, l'an"]
    reporting_start = datetime.datetime(2024, 1, 25) + datetime.timedelta(
        hours=12 * sampler.randrange(24)
    )
    return (
        sampler.value(["main", "main", "MAIN"], [None, "", "m" * 151], 0.1),
        sampler.value(
            names,
            [*MISSING_VALUES, None, None, *EDGE_CASE_STRINGS, "é" * 150, "é" * 151],
        ),
        sampler.value(
            ["not_delivering", "NOT_DELIVERING", "active", "completed"], [None]
        ),
        sampler.value(["ad set"], [None, "Ad Set"]),
        sampler.choice([5, None]),
        random_count(),
        random_count(),
        sampler.value(["form_leads", "Form_Leads", "15s plays"], [None, ""]),
        random_count(),
        random_amount(),
        random_amount(),
        random_amount(),
        sampler.value([reporting_start], [None], 0.05),
    )


def _random_export(sampler, export_id):
    def format_csv_field(value):
        if isinstance(value, str):
            quoted = '"' + value.replace('"', '""') + '"'
            return quoted if set(value) & set('",') else sampler.choice([quoted, value])
        if isinstance(value, datetime.datetime):
            return f"{value:%Y-%m-%d}"
        return (
            ""
            if value is None
            else f"{value:f}" if isinstance(value, Decimal) else str(value)
        )

    def random_csv_line():
        fields = [format_csv_field(value) for value in _random_report_row(sampler)]
        if sampler.random() < 0.3:
            edge_case_fields = [
                '"open',
                'a"b',
                '"a"b',
                '""',
                '"7"',
                "n/a",
                '"12,400"',
                "1e3",
                " 5",
                "x,y",
            ]
            fields[sampler.randrange(len(fields))] = sampler.choice(
                [*edge_case_fields, "2024-02-30", "9" * 19]
            )
        edge_case_lines = ["", " ", header, ",".join(fields[:7]), "," * 12]
        return sampler.value([",".join(fields)], edge_case_lines, 0.1)

    header = ",".join(RAW_CAMPAIGNS.names)
    lines = sampler.with_repeats(
        [random_csv_line() for _ in range(sampler.choice([0, 1, 2, 20, 30]))]
    )
    line_ending = sampler.choice(["\n", "\r\n"])
    text = (
        sampler.choice(["", "\ufeff"])
        + line_ending.join([header, *lines])
        + sampler.choice(["", line_ending])
    )
    return export_id, datetime.datetime.fromisoformat(sampler.day()), text
