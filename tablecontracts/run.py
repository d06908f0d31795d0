"""Run a check from the command line; the exit status tells whether all its rules passed.

    python -m tablecontracts.run validate_provider_table /data/providers /reports/today

The job's result is stored as Parquet first, so the report exists after a
failed run too. Checks that build on earlier runs find them in the folder that
`--state` names:

    python -m tablecontracts.run record_rule_results /data/providers /reports/today --state /data/state
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontracts.operators.reports import ContractViolation, raise_on_failure, verdict
from tablecontracts.plans import jobs, pipeline

#: Jobs whose rows say in `success` whether a rule, a validation or a step passed.
CHECKS = {job.__name__: job for job in (
    jobs.validate_suite, jobs.provider_contract, jobs.validate_many, jobs.validate_provider_table,
    jobs.validate_provider_file, jobs.suite_verdict, jobs.gated_load, jobs.record_rule_results,
    pipeline.provider_run)}


def run_check(spark: SparkSession, job: Callable[..., DataFrame], folder: str, report: str, **settings: str) -> None:
    """Store the job's result in ``report``, then raise ContractViolation if anything in it failed."""
    job(spark, folder, **settings).write.mode("overwrite").parquet(report)
    results = spark.read.parquet(report)
    raise_on_failure(verdict(results.withColumn("validation", F.lit(job.__name__))))


def main(args: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("check", choices=sorted(CHECKS))
    parser.add_argument("folder", help="folder of the tables")
    parser.add_argument("report", help="folder for the result")
    parser.add_argument("--state", help="folder that later runs share")
    given = parser.parse_args(args)
    settings = {"state": given.state} if given.state else {}
    if settings and "state" not in signature(CHECKS[given.check]).parameters:
        parser.error(f"{given.check} keeps nothing for later runs")
    try:
        run_check(SparkSession.builder.getOrCreate(), CHECKS[given.check], given.folder, given.report, **settings)
    except ContractViolation as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
