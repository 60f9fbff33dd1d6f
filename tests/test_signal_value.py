"""How common the takeover signals are, and which alerts have an innocent explanation."""

from tripwire.plans import signal_value, signal_value_sql


def test_signal_population_baseline(check):
    check(signal_value.signal_population_baseline, signal_value_sql.SIGNAL_POPULATION_BASELINE_SQL)


def test_fingerprint_false_alarm_causes(check):
    check(signal_value.fingerprint_false_alarm_causes, signal_value_sql.FINGERPRINT_FALSE_ALARM_CAUSES_SQL)
