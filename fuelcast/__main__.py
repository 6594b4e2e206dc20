"""Run one job over a data folder and write its result.

    python -m fuelcast JOB DATA_DIR OUTPUT [--format parquet] [--master local[*]]

JOB is the name of a job function in ``fuelcast.plans`` (for example
``next_day_forecast`` or ``archive_file_report``).
"""

from __future__ import annotations

import argparse
import sys

from fuelcast.plans import archive, dashboard, forecast, history, live, market, streams
from fuelcast.session import build_session

JOB_MODULES = (forecast, history, archive, live, dashboard, market, streams)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fuelcast", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"fuelcast-{args.job}", master=args.master)
    find_job(args.job)(spark, args.data_dir).write.format(args.format).mode("overwrite").save(args.output)


if __name__ == "__main__":
    main(sys.argv[1:])
