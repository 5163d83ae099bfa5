"""Run one job by name and write its result: ``python -m marketlens JOB TABLES_DIR OUTPUT``.

``JOB`` is ``module.function`` under ``marketlens.plans`` (for example ``models.daily_performance``
or ``daily_run.scheduled_daily_run``). The result is written as Parquet to ``OUTPUT``, replacing it.
The session comes from the environment (``spark-submit`` settings or ``PYSPARK_SUBMIT_ARGS``).
"""

from __future__ import annotations

import importlib
import sys

from pyspark.sql import SparkSession


def main(argv: list[str]) -> int:
    if len(argv) != 3 or "." not in argv[0]:
        print(__doc__, file=sys.stderr)
        return 2
    job, tables_dir, output = argv
    module_name, function_name = job.rsplit(".", 1)
    function = getattr(importlib.import_module(f"marketlens.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"marketlens {job}").getOrCreate()
    function(spark, tables_dir).write.mode("overwrite").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
