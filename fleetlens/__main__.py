"""Command line: ``python -m fleetlens JOB TABLE_FOLDER [OUTPUT]``.

Runs one job over the tables in TABLE_FOLDER and shows the first rows, or
writes the result as Parquet to OUTPUT.
"""

from __future__ import annotations

import sys

from fleetlens.plans.catalog import JOBS
from fleetlens.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in JOBS:
        print("usage: python -m fleetlens JOB TABLE_FOLDER [OUTPUT]\njobs: " + ", ".join(sorted(JOBS)))
        return 2
    spark = build_session()
    df = JOBS[argv[0]](spark, argv[1])
    if len(argv) > 2:
        df.write.mode("overwrite").parquet(argv[2])
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
