"""A source dataset small enough to verify by hand. All people and addresses are synthetic."""

import datetime
from decimal import Decimal

SIGNUP_TIMESTAMP = "2024-03-01T10:11:12.123Z"
REPORT_DATE = datetime.datetime(2024, 1, 1)


def account(
    user_id,
    email,
    gender,
    birthdate,
    city,
    zip_code,
    state,
    modified_at=SIGNUP_TIMESTAMP,
):
    return (
        user_id,
        email,
        gender,
        SIGNUP_TIMESTAMP,
        modified_at,
        birthdate,
        city,
        zip_code,
        state,
    )


def report(name, status, clicks, views, cpc):
    return {
        "ad_account_name": "main",
        "campaign_name": name,
        "delivery_status": status,
        "outbound_clicks": clicks,
        "landing_page_views": views,
        "cpc": cpc and Decimal(cpc),
        "reporting_starts": REPORT_DATE,
    }


EXAMPLE_TABLES = {
    "raw_accounts": [
        account(" u1 ", " a@example.org", "Male", "05-01-2000", "Pune", "00501", "MH"),
        account("u2", "", "Male", "10-06-1990", "Pune", "00501", "MH"),
        account(
            "u3", "NULL", "Don%27t want to specify", "20-03-1995", "NULL", "AB1", ""
        ),
        account("u4", None, "null", None, "", None, "KA"),
        account("u5", "e@example.org", "", "NULL", "Lagos", " 77 ", None),
        account("u6", "f@example.org", "NULL", None, None, "", "null"),
    ],
    "raw_profiles": [
        ("L#u1", "BSc", "North", "Math", "India"),
        ("L#u2", "BSc", "North", "Math", "null"),
        ("L#u3#x", "NULL", "", " Nil ", ""),
        ("L#u6", None, "null", None, None),
        ("u5", " msc ", "South", "n/a", "Kenya"),
    ],
    "raw_applications": [
        ("L#u1", "O#1", "C1", "2024-02-01T08:00:00Z", "10"),
        ("L#u2", " O#1 ", "", "null", "NULL"),
        ("L#u3", "O#2", "C2", "2024-02-01T10:00:00+05:30", " 20 "),
        ("L#u6", "O#1", "C1", None, "10"),
        ("L#u1", "O#3", "C1", None, ""),
        ("NULL", "NULL", "NULL", "NULL", "NULL"),
        ("NULL", None, None, "null", None),
        ("L#u1", "O#1", "C1", "2024-02-01T08:00:00Z", "10"),
    ],
    "raw_cohorts": [
        ("H", "C1", "1.67E+12", "1700000000123", "100"),
        ("H", "C2", "1704067200000", None, "40"),
        ("NULL", "null", None, None, None),
        ("", None, None, None, None),
    ],
    "raw_opportunities": [
        ("O#1", " Data camp ", "Course", None, "why?"),
        ("O#2", "null", "Event", "", "NULL"),
        ("O#3", "Design", "Course", "x3", None),
    ],
    "raw_campaigns": [
        report("spring e-mail", "not_delivering", 10, 2, "1.00"),
        report("SPRING E-MAIL", "NOT_DELIVERING", 10, 2, "1.00"),
        report("spring e-mail", "active", 11, 3, "1.01"),
        report("jan.promo 2ND", None, 11, 3, "1.01"),
        report(None, "paused", None, None, None),
    ],
}
