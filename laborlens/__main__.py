"""Run one named job from the command line.

    python -m laborlens JOB DATA_DIR [--settings FILE] [--folder PATH] [--out PATH] [--show N] [--master URL]

JOB is a function of ``laborlens.plans.jobs``, ``.ingest`` or ``.streams``
(for example ``top_employers`` or ``convert_workbooks``); DATA_DIR holds the
release tables.  ``--settings`` names a JSON file of settings and ``--folder`` the
folder that a job keeps from run to run, for jobs that take them.  ``--out`` writes the result as Parquet to a new path;
otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from laborlens.plans import ingest, jobs, streams
from laborlens.session import build_session
from laborlens.settings import load_settings

MODULES = (jobs, ingest, streams)


def available_jobs() -> dict:
    """Job name -> function taking (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m laborlens", description="Run one named job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir")
    parser.add_argument("--settings", help="JSON file with releases, targets, thresholds or searches")
    parser.add_argument("--folder", help="folder that the job keeps from run to run")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    given = {"settings": args.settings and load_settings(args.settings), "folder": args.folder}
    given = {name: value for name, value in given.items() if value}
    if refused := sorted(set(given) - set(inspect.signature(known[args.job]).parameters)):
        parser.error(f"{args.job} takes no {' or '.join(refused)}")
    spark = build_session(args.master)
    result = known[args.job](spark, args.data_dir, **given)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
