"""Run one job from the command line and write its result as Parquet.

    python -m docgov.cli --job docgov.plans.monitoring:access_summary \\
        --root s3a://bucket/tables --out s3a://bucket/reports/access_summary

(or ``spark-submit docgov/cli.py ...`` with the package on the Python path).

``--job`` names a function ``module:function`` taking ``(spark, root)``; ``--param k=v``
passes keyword parameters, read as the type of the parameter's default.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable

from docgov.session import build_session


def typed_params(job: Callable, given: list[str]) -> dict:
    """Parameters ``key=value`` converted to the type of the job's defaults; text where there is none."""
    out: dict = {}
    for key, text in (p.split("=", 1) for p in given):
        default = inspect.signature(job).parameters[key].default
        if isinstance(default, bool):
            if text.lower() not in ("true", "false"):
                raise ValueError(f"{key} must be true or false, not {text!r}")
            out[key] = text.lower() == "true"
        else:
            out[key] = type(default)(text) if isinstance(default, (int, float)) else text
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--job", required=True, help="module:function, for instance docgov.plans.alerts:fired_alerts")
    parser.add_argument("--root", required=True, help="folder holding the input tables")
    parser.add_argument("--out", help="where to write the result (Parquet); prints it when omitted")
    parser.add_argument("--param", action="append", default=[], help="keyword parameter as key=value")
    args = parser.parse_args(argv)
    module, _, name = args.job.partition(":")
    job = getattr(importlib.import_module(module), name)
    params = typed_params(job, args.param)
    spark = build_session(app_name=f"docgov-{name}")
    result = job(spark, args.root, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
