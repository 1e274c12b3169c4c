"""Run one job from the command line.

    python -m tessera <job> <table_root> <output_folder> [--master local[8]]

Reads the tables ``<table_root>/<name>.parquet``, runs the job and writes its
result as Parquet to ``<output_folder>``, which must not exist yet.  ``spark.checkpoint.dir`` must name
shared storage (pass ``--conf`` through ``spark-submit``, or ``--checkpoint``).
"""

from __future__ import annotations

import argparse
import inspect

from tessera import jobs
from tessera.session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main() -> None:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("table_root")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint", default=None, help="shared folder for checkpoints and run outputs")
    args = parser.parse_args()
    conf = {"spark.checkpoint.dir": args.checkpoint} if args.checkpoint else {}
    spark = build_session(args.master, **conf)
    getattr(jobs, args.job)(spark, args.table_root).write.parquet(args.output)


if __name__ == "__main__":
    main()
