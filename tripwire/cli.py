"""Run one job and write its result as parquet.

    python -m tripwire <job> <input folder> <output folder> [--as-of "2025-01-01 00:00:00"]
    spark-submit tripwire/cli.py <job> <input folder> <output folder>

Jobs that judge a time take it from ``--as-of`` (UTC; by default the current
time) and store each run under ``<output>`` so that a later
run for the same time supersedes an earlier one (read them back with
``tripwire.sources.sinks.read_runs``); other jobs write to ``<output>``, which
must not exist yet.  Nothing existing is deleted.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tripwire.plans import (
    audit,
    calibration,
    case_outcomes,
    case_timeline,
    deposit_signals,
    draining,
    fingerprint,
    incremental,
    ingest,
    links,
    login_failures,
    login_profiles,
    reactivation,
    replay,
    review_queue,
    sketches,
    takeover_losses,
    takeover_model,
    upserts,
)
from tripwire.sources.sinks import write_run
from tripwire.streaming import jobs as streaming

MODULES = (
    reactivation, fingerprint, audit, ingest, upserts, incremental, replay, case_outcomes, case_timeline, calibration,
    login_profiles, deposit_signals, draining, links, sketches,
    login_failures, review_queue, takeover_losses, takeover_model, streaming,
)


def jobs() -> dict:
    """Every public function of the job modules that runs from ``(spark, base_dir)``
    alone."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_optional = all(p.default is not inspect.Parameter.empty or p.kind is p.VAR_KEYWORD for p in params[2:])
            if names[:2] == ["spark", "base_dir"] and rest_optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="tripwire", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--as-of", dest="as_of")
    args = parser.parse_args(argv)
    job = registry[args.job]
    params = inspect.signature(job).parameters
    takes_as_of = "as_of" in params or any(p.kind is p.VAR_KEYWORD for p in params.values()) and args.job != "point_in_time_replay"
    if args.as_of and not takes_as_of:
        parser.error(f"{args.job} doesn't depend on a time; leave out --as-of")
    spark = SparkSession.builder.appName(f"tripwire-{args.job}").getOrCreate()
    if takes_as_of:
        as_of = args.as_of or datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")
        write_run(job(spark, args.input, as_of=as_of), args.output, "as_of", as_of)
    else:
        job(spark, args.input).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
