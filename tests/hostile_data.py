"""Small, random adversarial tables that respect their key constraints. All data is synthetic.

Values are drawn from small domains to produce ties, duplicates and collisions. Every nullable
column contains nulls, and every foreign key has orphaned references. Each is also skewed so that
one value accounts for a large share of the rows.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta

_USERS = [f"user{number}" for number in range(12)]
_NUMBERS = [f"{number}-1" for number in range(25)] + ["0-1 ", "", "é" * 30, "9" * 31]
_NAMES = ["Ada", " Ada ", "ada", "", "Zoë", "😀", "x" * 130]
_AMOUNTS = [100, -100, 0, 800, 800.01, 0.0001, 55.5, -2500, 123456.789]
_TAGS = ["sun", "Sun", "sea", "", "é", "😀", "～", "cat", "dog", "sky"]
_PREFERENCES = [
    "A/B",
    "A",
    ",B",
    "",
    " a , B/A",
    "😀É/b",
    "/",
    'say "hi"\\\nA,\tB',
    "b,,C",
]
_TIMES = [
    start + timedelta(seconds=seconds)
    for start in (
        datetime(2017, 12, 31, 23, 59),
        datetime(2018, 3, 11, 1, 59, 30),
        datetime(2019, 1, 1, 23, 59),
        datetime(2019, 11, 3, 1, 30),
    )
    for seconds in (0, 60, 120.000001, 86_400)
]


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for every input table, keyed by table name."""
    rng = random.Random(seed)

    def sample_skewed(values: Sequence) -> object:
        return values[0] if rng.random() < 0.3 else rng.choice(values)

    def sample_nullable(values: Sequence) -> object:
        return None if rng.random() < 0.08 else sample_skewed(values)

    def make_records(
        key_column: str, key_values: Sequence, **domains: Sequence
    ) -> list[dict]:
        return [
            {
                key_column: k,
                **{name: sample_nullable(values) for name, values in domains.items()},
            }
            for k in key_values
        ]

    def make_codes(kind: str, ids: Sequence[int], **domains: Sequence) -> list[dict]:
        return [
            {"kind": kind, **code} for code in make_records("code_id", ids, **domains)
        ]

    def add_duplicates(originals: list[dict]) -> list[dict]:
        records = originals + [
            sample_skewed(originals) for _ in range(len(originals) // 3)
        ]
        rng.shuffle(records)
        return records

    offices = [
        "San Francisco",
        "SAN DIEGO ",
        "san diego",
        "Sacramento",
        " Sacramento",
        "Reno",
    ]
    events = make_records(
        "event_id",
        range(-5, 900),
        photo_id=range(22),
        followee_id=range(32),
        series_id=range(16),
        rating=[7.0, 1.0, 9.9, 7.1, 4.5],
    )
    for event in events:
        event["kind"] = rng.choice(
            ["like", "like", "review", "review", "follow", "unfollow"]
        )
        event.update(user_id=sample_skewed(range(32)), created_at=rng.choice(_TIMES))
    tag_lists = [
        [sample_nullable(_TAGS) for _ in range(size)]
        for size in (9, 0, 1, 2, 3, 4, 6, 20, 30)
    ]
    claim_log = make_records(
        "pk",
        [sample_nullable(range(42)) for _ in range(250)],
        field_name=["ExaminerCode", "examinercode ", " ExaminerCode", "Venue"],
        new_value=_USERS[:3],
        entry_date=_TIMES[::-1],
    )
    school_results = make_records(
        "student_id",
        range(120),
        submitted_at=_TIMES,
        entering_grade_level=range(3),
        overall_score=[99, 100, 98],
        school_preferences=_PREFERENCES,
        school_assigned=[None, " NoNe ", "none\t", "", "a", " B"],
    )
    return {
        "claim_codes": [
            *make_codes("office", range(1, 7), description=offices, state=["CA", "NV"]),
            *make_codes(
                "claimant_type",
                range(4),
                description=["Other", "first aid", "Medical Only "],
            ),
            *make_codes("claim_status", range(1, 4), description=["Open", "Reopened"]),
            *make_codes(
                "reserve_type",
                range(1, 14),
                parent_id=[None, *range(1, 15)],
                flag=[1, 0],
            ),
        ],
        "staff": make_records(
            "user_name",
            _USERS,
            title=_NAMES,
            last_first_name=_NAMES,
            supervisor=[*_USERS, "gone"],
            office_id=range(1, 8),
            reserve_limit=_AMOUNTS,
        ),
        "claim": make_records(
            "claim_id",
            range(40),
            claim_number=_NUMBERS,
            examiner_code=[*_USERS, "User0"],
            opened_on=_TIMES,
        ),
        "claimant": make_records(
            "claimant_id",
            range(60),
            claim_id=range(42),
            claimant_type_id=range(5),
            claim_status_id=range(1, 5),
            reopened_date=[None, *_TIMES[:2]],
            reopened_reason_id=range(2, 5),
            patient_id=range(5),
            **dict.fromkeys(["last_name", "first_name", "middle_name"], _NAMES),
        ),
        "reserve": [
            {**change, "loaded_at": rng.choice(_TIMES)}
            for change in make_records(
                "reserve_id",
                rng.sample(range(1000), 500),
                claimant_id=range(63),
                reserve_type_id=range(1, 15),
                reserve_amount=_AMOUNTS,
                entered_by=[*_USERS, "user0 "],
                entered_on=_TIMES,
                note=[None, "two\nlines"],
            )
        ],
        "claim_log": add_duplicates(claim_log),
        "reserving_tool": make_records(
            "reserving_tool_id",
            rng.sample(range(1000), 200),
            claim_number=_NUMBERS,
            entered_on=_TIMES,
            is_published=[True, True, False],
            **{
                f"{category}_amount": _AMOUNTS
                for category in ("medical", "td", "pd", "expense")
            },
        ),
        "school_results": [
            {**row, "school_year": sample_skewed(["2017-18", "2018-19"])}
            for row in school_results
        ],
        "series": make_records(
            "id", range(18), title=_NAMES, genre=["Crime", "crime", "Drama"]
        ),
        "accounts": make_records(
            "id",
            range(-3, 30),
            created_at=_TIMES,
            age=[30, 17, 18, 0, -1, 2000],
            **dict.fromkeys(["username", "first_name", "last_name"], _NAMES),
        ),
        "photos": make_records(
            "id",
            range(20),
            image_url=_NAMES,
            user_id=range(32),
            created_at=_TIMES,
            tags=tag_lists,
        ),
        "activity": add_duplicates(events),
    }
