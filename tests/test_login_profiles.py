"""Login analytics against reference SQL at sf0.01."""

import pytest

from tripwire.plans import login_profiles as lp
from tripwire.plans import login_profiles_sql as lps

NAMES = [
    "daily_login_activity", "country_device_mix", "dormancy_gap_histogram", "dormant_returns",
    "user_last_login_state", "first_seen_attributes", "new_attribute_logins", "login_sessions",
    "impossible_travel", "shared_device_accounts", "shared_ip_accounts",
    "busiest_accounts_by_month", "alert_volume_by_day", "fingerprint_transition_matrix",
    "inactive_status_logins",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(check, name):
    check(getattr(lp, name), getattr(lps, f"{name.upper()}_SQL"), rel=1e-7)
