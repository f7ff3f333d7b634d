"""Lender business rules: DPD buckets, early-warning tiers, valid ranges and column length limits."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Bucket:
    """An inclusive range of days past due (DPD), with its risk classification and collection action."""

    rank: int
    name: str
    first_day: int
    last_day: int | None
    risk_level: str
    risk_tier: str
    action: str
    target_pct: float


# Regulatory ageing buckets, best to worst, each with its expected share of the loan book.
CURRENT = Bucket(
    1, "Current", 0, 0, "Standard", "1 - Current", "No action needed", 55.0
)
SMA0 = Bucket(
    2, "SMA-0", 1, 30, "Watch", "2 - SMA-0 Watch", "Soft reminder calls", 20.0
)
SMA1 = Bucket(
    3, "SMA-1", 31, 60, "Stressed", "3 - SMA-1 Stressed", "Field collection visit", 12.0
)
SMA2 = Bucket(
    4,
    "SMA-2",
    61,
    90,
    "Substandard",
    "4 - SMA-2 Critical",
    "URGENT - Legal notice + calls",
    8.0,
)
NPA = Bucket(
    5,
    "NPA",
    91,
    None,
    "Loss Asset",
    "5 - NPA Loss Asset",
    "Legal recovery / write-off",
    5.0,
)
BUCKETS = (CURRENT, SMA0, SMA1, SMA2, NPA)
UNKNOWN_BUCKET = "Unknown"

# Maximum days remaining until a loan becomes non-performing, per early-warning tier.
URGENCY_TIERS = {"CRITICAL": 5, "HIGH": 15, "MEDIUM": 25}
LOWEST_URGENCY = "WATCH"

# Labels of the recovery quartiles, best first.
AGENT_LABELS = (
    "Q1 - Top Performer",
    "Q2 - Above Average",
    "Q3 - Below Average",
    "Q4 - Needs Coaching",
)

# Values of loan_status.
ACTIVE = "Active"
CLOSED = "Closed"
NON_PERFORMING = "NPA"
WRITTEN_OFF = "Written-Off"

# Loss given default: the share of principal expected to be lost when a loan becomes non-performing.
LOSS_RATE = 0.60

DAYS_TO_FIRST_INSTALMENT = 30
DAYS_TO_REPORT = 30
MAX_PLAUSIBLE_DPD = 365

# Inclusive date ranges of the date dimension and the disbursement period.
CALENDAR_SPAN = (date(2022, 1, 1), date(2024, 12, 31))
DISBURSEMENT_SPAN = (date(2022, 1, 1), date(2023, 12, 31))

# Maximum lengths of the warehouse's string columns, in characters.
MAX_LENGTHS = {
    "loan_id": 20,
    "customer_id": 20,
    "customer_name": 100,
    "gender": 10,
    "city": 50,
    "product_type": 50,
    "risk_category": 20,
    "branch_id": 10,
    "branch_name": 100,
    "region": 20,
    "agent_id": 20,
    "agent_name": 100,
    "loan_status": 20,
    "month_name": 20,
}
