"""Generate a small source dataset of edge cases. All names, IDs and amounts are synthetic.

Values are drawn from short lists, so ties, duplicates and boundary dates are common. Only the declared
key and NOT NULL constraints are guaranteed. The data is skewed: one member and one provider each have
a third of the claims and a very long history.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

from tests.support import write_source

BOUNDARY_DATES = [
    date.fromisoformat(day)
    for day in """2019-12-31 2020-01-01 2022-01-01 2022-01-31 2022-02-01 2023-12-30 2023-12-31 2024-02-29
    2024-07-01 2024-07-05 2024-07-06 2025-02-28 2025-03-01 2025-12-31 2026-01-01 2026-06-28 2026-06-29
    2026-06-30 2026-07-01 2026-07-02 2026-07-06 2026-07-07""".split()
]
EXTREME_DATES = [
    date(1899, 12, 31),
    date(1970, 1, 1),
    date(1970, 1, 2),
    date(2030, 12, 31),
    date(2031, 1, 1),
]
AMOUNTS = [
    "0.00",
    "0.01",
    "-0.05",
    "100.00",
    "105.00",
    "105.01",
    "-100.00",
    "33.33",
    "150000.00",
    "850000.00",
]
STATUSES = ["Paid"] * 9 + ["Denied"] * 3 + ["Pending", "paid", "Paid ", "denied"]
REASONS = [
    None,
    "",
    "  ",
    "Late",
    " late ",
    "LATE",
    "\tlate",
    "Édité",
    "édité",
    "unspecified",
    "x" * 150,
    "😀" * 60,
]

MEMBER_IDS = ["HOT", "N/A", "", "m1", "M1 ", "Ω", "😀", *(f"M{i}" for i in range(50))]
PROVIDER_IDS = ["HOT", "N/A", "", "p1", *(f"P{i}" for i in range(26))]
PLAN_IDS = ["A", "B", "C", "a", "D"]
DIAGNOSES = ["A10.1", "A10.2", "A10.3", "B2", "😀10.1", "C30.9"]
PROCEDURES = [
    "X001",
    "X007",
    "X9",
    "12",
    "15",
    "Y123456",
    "Z",
    "Y1a05",
    "Y1a08",
    "W3\n",
    "V٣",
    "a\nb2",
]


class _RandomDataGenerator(random.Random):
    def maybe(self, value, probability=0.85):
        return value if self.random() < probability else None

    def day(self, first=date(2021, 1, 1), last=date(2026, 9, 1)) -> date:
        draw = self.random()
        if draw < 0.02:
            return self.choice(EXTREME_DATES)
        if draw < 0.25:
            return self.choice(BOUNDARY_DATES)
        return first + timedelta(days=self.randrange((last - first).days))

    def moment(self) -> datetime | None:
        return self.maybe(
            datetime.combine(self.day(), self.choice([time(), time(12), time.max]))
        )

    def amount(self) -> Decimal:
        return (
            Decimal(self.choice(AMOUNTS))
            if self.random() < 0.5
            else Decimal(self.randrange(-999, 99999)) / 100
        )

    def owner(self, ids: list[str]) -> str:
        return (
            "HOT" if self.random() < 1 / 3 else self.choice([*ids, "unknown", "gone"])
        )

    def period(self, entity_id: str) -> dict:
        start = (
            date(2020, 6, 1) + timedelta(self.randrange(0, 1500, 5))
            if entity_id == "HOT"
            else self.day()
        )
        num_days = self.choice([-40, -1, 0, 4, 9, 29, 200, 900])
        end = self.choice(
            [
                None,
                date(9999, 12, 31),
                *[start + timedelta(num_days)] * (30 if entity_id == "HOT" else 2),
            ]
        )
        return {"effective_date": start, "end_date": end, "updated_at": self.moment()}

    def member(self, member_id: str) -> dict:
        return {
            "member_id": member_id,
            "first_name": self.choice(["Ana", " ANA ", "ana", "Ána", "ÁNA", "", None]),
            "last_name": self.choice(
                ["Bo", "BO ", "Cy", "Di", "Ed", "Fu", "11", " ", None]
            ),
            "date_of_birth": self.maybe(
                self.choice([date(1980, 2, 29), date(1990, 1, 1)])
            ),
            "gender": self.choice(["F", "M", None]),
            "state": self.choice(["QA", "qa", None]),
            "zip_code": self.choice(["11", "12", "13", "14", "15", " 11", "", None]),
            "enrollment_date": self.day(),
            "updated_at": self.moment(),
        }

    def claim(self, claim_id: str) -> dict:
        service_date = self.day(first=self.choice([date(2021, 1, 1), date(2026, 1, 1)]))
        return {
            "claim_id": claim_id,
            "member_id": self.owner(MEMBER_IDS),
            "provider_id": self.owner(PROVIDER_IDS),
            "service_date": service_date,
            "processed_date": self.choice(
                [self.day(), service_date + timedelta(self.randrange(70))]
            ),
            "claim_type": self.choice(["Professional"] * 8 + ["Institutional", None]),
            "claim_status": self.choice(STATUSES),
            "denial_reason": self.choice(REASONS),
            **{
                name: self.amount()
                for name in (
                    "total_billed",
                    "total_allowed",
                    "total_paid",
                    "member_liability",
                )
            },
            "line_count": self.choice([-1, 0, 1, 2, 2, 3, 7]),
        }

    def line(self, claim: dict, line_number: int) -> dict:
        def prorate(column: str) -> Decimal:
            return round(claim[column] / max(claim["line_count"], 1), 2)

        return {
            "claim_id": claim["claim_id"],
            "line_number": line_number,
            "service_date": self.choice(
                [claim["service_date"]] * 3 + [self.day(), self.choice(EXTREME_DATES)]
            ),
            "procedure_code": self.choice([*PROCEDURES, None, "", "x001", "OLD"]),
            "diagnosis_code": self.choice([*DIAGNOSES, None, "", "A10.1 ", "OLD"]),
            "place_of_service": self.maybe("OF"),
            "units": self.maybe(Decimal(self.choice(["0", "1", "2.5"]))),
            "billed_amount": prorate("total_billed"),
            "allowed_amount": prorate("total_allowed"),
            "paid_amount": prorate("total_paid"),
            "member_amount": self.maybe(prorate("member_liability")),
        }


def write_edge_case_source(output_dir: Path, seed: int) -> str:
    """Write all twelve tables to ``output_dir``. Each seed produces a different mix of the same edge cases."""
    rng = _RandomDataGenerator(seed)
    claims = _generate_claims(rng)
    return write_source(
        output_dir,
        **_generate_code_tables(rng),
        **_generate_member_tables(rng),
        **_generate_provider_tables(rng),
        claims=claims,
        claim_lines=_generate_claim_lines(rng, [*claims, rng.claim("no header")]),
        claim_feed=_generate_claim_feed(rng, claims),
    )


def _generate_code_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def generate_limits() -> dict:
        return {
            name: rng.maybe(rng.choice([0, 100, 5000]), 0.7)
            for name in ("annual_deductible", "oop_max")
        }

    def generate_code_rows(
        codes: list[str], key_column: str, group_column: str
    ) -> list[dict]:
        return [
            {
                key_column: code,
                "description": f"'{code}'\n",
                group_column: rng.choice(["one", "two", None]),
            }
            for code in codes
        ]

    codes_by_table = {
        "plan_types": PLAN_IDS,
        "diagnosis_codes": DIAGNOSES,
        "procedure_codes": PROCEDURES,
    }
    return {
        "plan_types": [
            {
                "plan_id": plan,
                "plan_name": f"Plan {plan}",
                "plan_type": rng.choice(["HMO", "PPO"]),
                **generate_limits(),
            }
            for plan in [*PLAN_IDS, "N/A"]
        ],
        "diagnosis_codes": generate_code_rows(DIAGNOSES, "diagnosis_code", "chapter"),
        "procedure_codes": generate_code_rows(PROCEDURES, "procedure_code", "category"),
        "reference_prior": [
            {
                "code": code,
                "source_table": table,
                "description": "before",
                "category": category,
                **generate_limits(),
            }
            for table, codes in codes_by_table.items()
            for code, category in [
                *((code, "EPO") for code in codes[2:]),
                ("OLD", None),
            ]
        ],
    }


def _generate_member_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    members = [rng.member(member_id) for member_id in MEMBER_IDS]
    member_ids = ["HOT"] * 120 + [
        rng.choice([*MEMBER_IDS[1:], "unknown"]) for _ in range(90)
    ]
    periods = [
        {"member_id": member_id, **rng.period(member_id)} for member_id in member_ids
    ]
    deduped_periods = {
        (row["member_id"], row["effective_date"]): row for row in periods
    }
    return {
        "members": members,
        "members_prior": [
            rng.member("gone"),
            *(
                rng.choice([member, rng.member(member["member_id"])])
                for member in members[:-8]
            ),
        ],
        "member_plan_history": [
            {"member_plan_id": row_id, "plan_id": rng.choice([*PLAN_IDS, "OLD"]), **row}
            for row_id, row in enumerate(deduped_periods.values())
        ],
    }


def _generate_provider_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    provider_ids = ["HOT"] * 200 + [
        rng.choice([*PROVIDER_IDS[1:], "unknown"]) for _ in range(50)
    ]
    periods = [
        {"provider_id": provider_id, **rng.period(provider_id)}
        for provider_id in provider_ids
    ]
    return {
        "providers": [
            {
                "provider_id": provider_id,
                "provider_name": rng.choice(
                    ["Oak", "oak", "Elm", "Ash", "Fir", "Yew", "Ülm", "😀", "ｚ"]
                ),
                "provider_type": rng.maybe("Group"),
                "specialty": rng.choice(["Heart", "heart", "Skin", None]),
                "state": rng.maybe("QA"),
                "zip_code": rng.maybe("11"),
                "updated_at": rng.moment(),
            }
            for provider_id in PROVIDER_IDS
        ],
        "provider_network_history": [
            {
                "provider_network_id": row_id,
                "network_status": rng.choice(["In-Network", "Out-of-Network"]),
                **row,
            }
            for row_id, row in enumerate(periods + rng.sample(periods, 60), start=-5)
        ],
    }


def _generate_claims(rng: _RandomDataGenerator) -> list[dict]:
    claims = [rng.claim(f"C{i}") for i in range(1200)]
    dedup_columns = ("member_id", "provider_id", "service_date", "total_billed")
    duplicate_claims = [
        rng.claim(f"{rng.choice('A😀ｚ')}{i}")
        | {name: original[name] for name in dedup_columns}
        for i, original in enumerate(rng.choices(claims[:20], k=80))
    ]
    return [*claims, *duplicate_claims, rng.claim("")]


def _generate_claim_lines(rng: _RandomDataGenerator, claims: list[dict]) -> list[dict]:
    lines = [
        rng.line(claim, line_number)
        for claim in claims
        for line_number in rng.choice(
            [range(1, claim["line_count"] + 1)] * 6 + [[], [-32768, 0, 32767]]
        )
    ]
    return [{"claim_line_id": row_id, **line} for row_id, line in enumerate(lines)]


def _generate_claim_feed(rng: _RandomDataGenerator, claims: list[dict]) -> list[dict]:
    claim_ids = (
        [claim["claim_id"] for claim in claims[:60]]
        + [f"N{i}" for i in range(60)]
        + ["L" * 31]
    )
    deliveries = [
        {
            "delivery_id": delivery_id,
            "received_at": datetime(2026, 7, rng.randint(7, 10), rng.choice([0, 23])),
            **{
                name: rng.maybe(value, 0.97)
                for name, value in rng.claim(rng.owner(claim_ids)).items()
            },
        }
        for delivery_id in [-(2**63), *range(-3, 300), 2**63 - 1]
    ]
    feed_rows = deliveries + rng.choices(deliveries[:40], k=100)
    return rng.sample(feed_rows, len(feed_rows))
