"""Run one warehouse job over a folder of extracts and show its result.

    python -m strata list
    python -m strata <job> <folder> [rows]
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from strata.jobs import catalog


def main(argv: list[str]) -> int:
    jobs = catalog()
    if len(argv) < 1 or argv[0] == "list":
        print("\n".join(jobs))
        return 0
    if len(argv) < 2 or argv[0] not in jobs:
        print(__doc__)
        return 2
    rows = int(argv[2]) if len(argv) > 2 else 20
    spark = SparkSession.builder.appName(f"strata-{argv[0]}").getOrCreate()
    jobs[argv[0]](spark, argv[1]).show(rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
