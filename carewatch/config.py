"""Programme constants: stage names, field names, code lists, band cuts and rate schedules.

The values here define what the platform's events mean; they are stated once so that every job
reads the same definitions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Event stages of the two programmes.
REGISTRATION = "registration"
CHW_IDENTIFICATION = "chw_identification"
PUBLIC_SUBSCRIPTION = "public_subscription"
OPT_OUT = "opt_out"
SERVICE_RATING = "service_rating"
HELPDESK = "helpdesk"
NURSE_REGISTRATION = "nurse_registration"
NURSE_OPT_OUT = "nurse_opt_out"
BABY_SWITCH = "baby_switch"  # the move from pregnancy to baby messages

REPORTED_STAGES = (
    REGISTRATION,
    CHW_IDENTIFICATION,
    PUBLIC_SUBSCRIPTION,
    OPT_OUT,
    SERVICE_RATING,
    HELPDESK,
    NURSE_REGISTRATION,
    NURSE_OPT_OUT,
)

# Signup stages and the daily series each one feeds.
SIGNUP_METRICS = {
    REGISTRATION: "registrations",
    CHW_IDENTIFICATION: "chw_identifications",
    PUBLIC_SUBSCRIPTION: "public_subscriptions",
}

# Subscription channels that can convert into a registration, with their metric prefixes.
CHANNELS = {CHW_IDENTIFICATION: "chw", PUBLIC_SUBSCRIPTION: "public"}

# Mother opt-out reason codes and labels.
OPT_OUT_REASONS = {
    "1": "Miscarriage",
    "2": "Stillborn",
    "3": "Baby Loss",
    "4": "Not Useful",
    "5": "Other",
    "6": "Unknown",
}

# Nurse opt-out reason codes and labels (the mother reasons plus two of their own).
NURSE_OPT_OUT_REASONS = {
    **OPT_OUT_REASONS,
    "7": "Job Change",
    "8": "Number Change",
}

# Service-rating questions (event fields) and the satisfaction level of each answer code.
RATING_FIELDS = (
    "rating_cleanliness",
    "rating_friendliness",
    "rating_privacy",
    "rating_waiting_feel",
    "rating_waiting_length",
)
RATING_LEVELS = {
    "0": "very_unsatisfied",
    "1": "unsatisfied",
    "2": "satisfied",
    "3": "very_satisfied",
}

# Helpdesk type prefixes (lower-cased, untrimmed) and the series they feed.
# Language names found in place of a person's language code (trimmed, lower case), with the code.
LANGUAGE_NAMES = {"english": "en", "afrikaans": "af", "zulu": "zu", "isizulu": "zu", "xhosa": "xh",
                  "isixhosa": "xh", "sesotho": "st", "sotho": "st", "setswana": "tn", "tswana": "tn"}

HELPDESK_PREFIXES = (("complimen", "compliments"), ("complain", "complaints"))

# Days from the event to the due date: upper bounds of the low and middle bands.
GESTATION_BANDS = (("gestation_low", 146), ("gestation_mid", 244), ("gestation_high", None))

# Mother's age in days at the event: lower bound of each band (a cut belongs to the older band).
AGE_BANDS = (
    ("age_under_18", None),
    ("age_18_19", 6574),
    ("age_20_24", 7305),
    ("age_25_29", 9131),
    ("age_30_34", 10957),
    ("age_35_plus", 12783),
)

# Antenatal-visit inputs that targets are derived from.
ANTENATAL_INPUTS = (
    "prior_year_first_visits",
    "first_visits",
    "visits_before_20w",
    "visits_from_20w",
)

# Target rate schedule: (first period start, last period start, rate), bounds inclusive.
TARGET_RATES = (
    (None, dt.date(2015, 12, 31), "0.6"),
    (dt.date(2016, 1, 1), dt.date(2016, 12, 1), "0.8"),
    (dt.date(2017, 1, 1), None, "1"),
)

MOTHER_START = dt.date(2014, 8, 1)
NURSE_START = dt.date(2016, 1, 1)
REPORT_START = dt.date(2014, 9, 1)
FRESHNESS_FLOOR = dt.date(1994, 1, 1)

DEFAULT_CATEGORY = "default"
DAY = "day"
MONTH = "month"

# Grouped median of the gestation bands: start of the middle band in weeks and its width.
MEDIAN_START_WEEKS = 21.0
MEDIAN_WIDTH_WEEKS = 1.2


@dataclass(frozen=True)
class Params:
    """Run parameters shared by the jobs: the reporting date and the lookback window."""

    as_of: dt.date = dt.date(2020, 7, 15)
    days: int = 2300
    target_lookback_days: int = 90
    stored_by: str = "refresh"
    # Lookback per conversion lag band, as (band, days) pairs; bands not named use ``days``.
    lag_band_days: tuple[tuple[str, int], ...] = ()

    @property
    def window_start(self) -> dt.date:
        """First day of the lookback window (``as_of - days``)."""
        return self.as_of - dt.timedelta(days=self.days)

    def band_window_start(self, band: str) -> dt.date:
        """First day of a conversion lag band's lookback (its own days, else ``days``)."""
        return self.as_of - dt.timedelta(days=dict(self.lag_band_days).get(band, self.days))

    def window_start_from(self, floor: dt.date) -> dt.date:
        """The later of the window start and a programme start."""
        return max(floor, self.window_start)


def series_name(label: str) -> str:
    """Series suffix of a reason label: lower case, spaces as underscores."""
    return label.lower().replace(" ", "_")
