"""Deposit analytics against reference SQL."""

from datetime import datetime

import pytest

from tripwire.plans import deposit_signals as ds
from tripwire.plans import deposit_signals_sql as dss

NAMES = [
    "deposit_daily_totals", "payment_method_failure_rates", "deposit_velocity_1h",
    "failed_deposit_bursts", "success_after_failures", "unregistered_card_deposits",
    "deposit_currency_mismatch", "unverified_kyc_deposits", "card_first_use_latency",
    "unverified_instrument_deposits", "deposit_login_latency", "new_device_high_value_deposits",
    "card_registration_velocity",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(check, name):
    check(getattr(ds, name), getattr(dss, f"{name.upper()}_SQL"), rel=1e-7)


def test_new_devices_are_found_without_reading_logins_a_third_time(spark):
    t = [datetime(2024, 5, 1, hour) for hour in range(6)]
    rows = [(1, 1, t[0], "a"), (2, 1, t[1], "b"), (2, 1, t[1], "b"), (3, 1, t[2], "a"), (4, 1, t[3], None), (None, 1, t[4], "c"),
            (5, 2, t[0], None), (6, 2, t[1], "a"), (7, None, t[0], "a"), (8, None, t[1], "b")]
    logins = spark.createDataFrame(rows, "login_id bigint, user_id bigint, login_datetime timestamp_ntz, device_id string")
    found = ds.new_device_logins(logins)
    assert sorted((r.login_id, r.login_datetime, r.device_id) for r in found.collect()) == [(2, t[1], "b"), (6, t[1], "a"), (8, t[1], "b")]
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
