"""Run any job from the command line or ``spark-submit``.

    python -m riskloom score_portfolio /data/credit --output /warehouse/scores
    python -m riskloom score_portfolio /data/credit --option clients_csv=/deliveries/clients.csv
    spark-submit --py-files riskloom.zip -m riskloom explain_portfolio /data/credit

``--option name=value`` sets one of the job's own parameters; numbers and
tuples are read as Python literals, anything else as text.  The job's result is written as Parquet to ``--output`` (or a sample is
printed when no output is given).  The session comes from
:func:`riskloom.session.build_session`, so cluster settings passed to
``spark-submit`` apply.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from riskloom.plans import (clean_table, explain, features, ingest, model_quality, portfolio,
                            requests, reversals, scenarios, track_record, training)
from riskloom.streaming import jobs as streaming

MODULES = (portfolio, explain, clean_table, features, model_quality, training, ingest, requests,
           streaming, reversals, scenarios, track_record)


def _is_job(name: str, fn, module) -> bool:
    """A public function of (spark, source, optional...) returning a DataFrame."""
    if not inspect.isfunction(fn) or name.startswith("_") or fn.__module__ != module.__name__:
        return False
    sig = inspect.signature(fn)
    params = list(sig.parameters.values())
    return ([p.name for p in params[:2]] == ["spark", "source"]
            and all(p.default is not inspect.Parameter.empty for p in params[2:])
            and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame"))


def job_names() -> list[str]:
    """Every job the command line can run."""
    return sorted(name for module in MODULES for name, fn in vars(module).items()
                  if _is_job(name, fn, module))


def find_job(name: str):
    if name in job_names():
        for module in MODULES:
            if inspect.isfunction(getattr(module, name, None)):
                return getattr(module, name)
    raise SystemExit(f"unknown job {name!r}; known jobs: {', '.join(job_names())}")


def option(text: str) -> tuple[str, object]:
    """``name=value`` as a parameter and its value."""
    name, found, value = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError(f"{text!r} is not name=value")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. score_portfolio")
    parser.add_argument("source", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--option", type=option, action="append", default=[], metavar="NAME=VALUE",
                        help="set a parameter of the job (repeatable)")
    parser.add_argument("--master", help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)
    from riskloom.session import build_session

    job = find_job(args.job)
    spark = build_session(app_name=f"riskloom-{args.job}", master=args.master)
    result = job(spark, args.source, **dict(args.option))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
