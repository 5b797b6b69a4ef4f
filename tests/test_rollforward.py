"""Test the monthly reserve rollforward against hand-calculated results."""

from datetime import date, datetime

from tallyhouse.claims import jobs
from tests.support import collect_multiset, records, write_tables


def test_reserves_transfer_in_month_of_claim_reassignment(spark, tmp_path):
    def make_ts(month, day=1):
        return datetime(2018, month, day)

    data_dir = write_tables(
        tmp_path,
        claimant=records("claimant_id claim_id", (1, 1), (2, 2), (3, None)),
        reserve=records(
            "claimant_id reserve_amount entered_on",
            (1, 100, make_ts(1)),
            (1, 10, make_ts(2)),
            (1, 10, make_ts(2)),
            (1, 999, None),
            (2, None, make_ts(1)),
            (3, 999, make_ts(1)),
        ),
        claim_log=records(
            "pk new_value entry_date",
            (1, "amy", make_ts(2, 28)),
            (1, None, make_ts(2, 28)),
            (1, "zoe", make_ts(3, 1)),
            (1, "amy", make_ts(3, 2)),
            (1, None, make_ts(5)),
            (2, "bob", make_ts(1, 31)),
            (2, "Bob", make_ts(4)),
            field_name="examinerCODE ",
        ),
    )
    assert collect_multiset(
        jobs.reserve_rollforward(spark, data_dir)
    ) == collect_multiset(
        [
            (None, date(2018, 1, 1), 0, 100, 0, 0, 100),
            (None, date(2018, 2, 1), 100, 0, 0, 100, 0),
            ("amy", date(2018, 2, 1), 0, 20, 100, 0, 120),
            ("amy", date(2018, 5, 1), 120, 0, 0, 120, 0),
            (None, date(2018, 5, 1), 0, 0, 120, 0, 120),
            ("bob", date(2018, 1, 1), 0, 0, 0, 0, 0),
            ("bob", date(2018, 4, 1), 0, 0, 0, 0, 0),
            ("Bob", date(2018, 4, 1), 0, 0, 0, 0, 0),
        ]
    )
