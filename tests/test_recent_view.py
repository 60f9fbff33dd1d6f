"""Alerts and holds as single events arrive, and what a micro-batch reads of the past."""

import re
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from tripwire.plans import holds
from tripwire.plans.holds import batch_deposit_holds
from tripwire.plans.incremental import daily_fingerprint_alerts
from tripwire.sources.tables import read_table
from tripwire.streaming.jobs_sql import STREAMING_DEPOSIT_HOLDS_SQL

T0 = datetime(2024, 5, 1, 12)


def at(minutes):
    return T0 + timedelta(minutes=minutes)


def login(login_id, minutes, iso2, device, user=1):
    return {"login_id": login_id, "user_id": user, "login_datetime": at(minutes), "iso2": iso2, "device_type": device}


def deposit(deposit_id, minutes, status="pending", user=1, **more):
    return {"deposit_id": deposit_id, "user_id": user, "dep_datetime": at(minutes), "status": status, "amount": Decimal(10), "amount_gbp": Decimal(10)} | more


def test_holds_equal_reference_sql(check):
    check(batch_deposit_holds, STREAMING_DEPOSIT_HOLDS_SQL)
