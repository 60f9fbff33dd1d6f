"""Case analytics, calibration, draining and link reports against reference SQL."""

import pytest

from tripwire.plans import case_outcomes as co
from tripwire.plans import case_outcomes_sql as cos
from tripwire.plans import case_timeline as ct
from tripwire.plans import case_timeline_sql as cts
from tripwire.plans import draining as dr
from tripwire.plans import draining_sql as drs
from tripwire.plans import links as lk
from tripwire.plans import links_sql as lks
from tripwire.plans import sketches as sk
from tripwire.plans import sketches_sql as sks

CASES = [
    (co, cos, "case_review_backlog"),
    (co, cos, "confirmed_loss_by_month"),
    (co, cos, "threshold_calibration_grid"),
    (co, cos, "reactivation_card_reuse"),
    (ct, cts, "case_evidence_timeline"),
    (dr, drs, "multi_horizon_draining"),
    (dr, drs, "stored_vs_new_card_draining"),
    (lk, lks, "shared_card_accounts"),
    (lk, lks, "shared_email_accounts"),
    (sk, sks, "heavy_hitter_ips"),
    (lk, lks, "attacker_device_reuse"),
]


@pytest.mark.parametrize("mod,sqlmod,name", CASES, ids=[c[2] for c in CASES])
def test_matches_reference(check, mod, sqlmod, name):
    check(getattr(mod, name), getattr(sqlmod, f"{name.upper()}_SQL"), rel=1e-7)
