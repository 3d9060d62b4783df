"""Run one job from the command line and store its result as Parquet.

    python -m peerscope collector.errors_per_peer_hour /data/logs /data/reports/errors_per_hour

The job is ``<module>.<function>`` under ``peerscope.plans``; it is called
with the session and the table folder, and its result is written to the
output folder (which must not exist yet). The session is left running for
the calling process, which ends it on exit.
"""

from __future__ import annotations

import argparse
import importlib

from peerscope.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m peerscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job as <module>.<function>, e.g. collector.errors_per_peer_hour")
    parser.add_argument("root", help="folder holding <table>.parquet for every log table")
    parser.add_argument("out", help="output folder for the result (Parquet)")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("job must be <module>.<function>")
    job = getattr(importlib.import_module(f"peerscope.plans.{module_name}"), function_name)
    spark = build_session(app_name=f"peerscope {args.job}")
    job(spark, args.root).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
