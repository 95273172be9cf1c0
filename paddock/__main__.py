"""Run one job from the command line:

    python -m paddock JOB DATA_DIR [--show N] [--param NAME=VALUE ...]

With ``--param``, the question is asked with those parameters (for example
``--param forename=Ann --param surname=Lee`` for ``driver_points``); whole
numbers are passed as integers, anything else as text.
"""

from __future__ import annotations

import argparse
import inspect

from paddock import jobs
from paddock.plans import analytics, profiles, quality, summaries, timing, warehouse
from paddock.session import build_session
from paddock.sources.raw import RaceData

PLAN_MODULES = (analytics, summaries, timing, quality, profiles, warehouse)


def parse_params(pairs: list[str]) -> dict[str, object]:
    params: dict[str, object] = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep or not name:
            raise ValueError(f"expected NAME=VALUE, got {pair!r}")
        params[name] = int(value) if value.lstrip("+-").isdigit() else value
    return params


def plan_for(job: str):
    """The plan function behind a job, which takes the tables and parameters."""
    for module in PLAN_MODULES:
        plan = getattr(module, job, None)
        if callable(plan) and inspect.isfunction(plan):
            return plan
    return None


def main() -> None:
    parser = argparse.ArgumentParser(description="Run a paddock job and show its result.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--param", action="append", default=[], help="question parameter NAME=VALUE")
    args = parser.parse_args()
    run = getattr(jobs, args.job, None)
    if run is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job}")
    try:
        params = parse_params(args.param)
    except ValueError as error:
        parser.error(str(error))
    plan = plan_for(args.job) if params else None
    if params:
        if plan is None:
            parser.error(f"job {args.job} takes no parameters")
        accepted = set(inspect.signature(plan).parameters) - {"t"}
        unknown = set(params) - accepted
        if unknown:
            parser.error(f"job {args.job} takes {sorted(accepted)}, not {sorted(unknown)}")
    spark = build_session(master=args.master)
    if plan is not None:
        result = plan(RaceData(spark, args.data_dir), **params)
    else:
        result = run(spark, args.data_dir)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
