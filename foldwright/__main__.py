"""Run a job: ``python -m foldwright JOB --source FOLDER --output FOLDER``. Without a job, list them all."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from foldwright.catalog import get_jobs
from foldwright.session import build_session
from foldwright.sources.outputs import Outputs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="foldwright", description=__doc__)
    parser.add_argument("job", nargs="?", choices=get_jobs(), metavar="JOB")
    parser.add_argument("--source", help="folder that holds the input tables")
    parser.add_argument(
        "--output",
        help="folder for the job's outputs and for its rows, the table 'result'",
    )
    parser.add_argument(
        "--model", help="folder of a saved model, for the jobs that score with one"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="another argument of the job",
    )
    args = parser.parse_args(argv)
    if args.job is None:
        print(
            "".join(
                f"{name}: {inspect.getdoc(job).splitlines()[0]}\n"
                for name, job in get_jobs().items()
            ),
            end="",
        )
        return

    job = get_jobs()[args.job]
    parameters = dict(list(inspect.signature(job).parameters.items())[1:])
    paths = {
        name: getattr(args, name)
        for name in ("source", "output", "model")
        if name in parameters
    }
    if missing := [
        f"--{name}"
        for name in dict.fromkeys([*paths, "output"])
        if not getattr(args, name)
    ]:
        parser.error(f"{args.job} needs {' and '.join(missing)}")
    job_kwargs = paths | dict(args.set)
    try:
        inspect.Signature(list(parameters.values())).bind(**job_kwargs)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("foldwright").setLevel(logging.INFO)
    spark = build_session()
    Outputs(spark, args.output).table("result", job(spark, **job_kwargs))


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON (e.g. a number or list) and falling back to a string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


if __name__ == "__main__":
    main()
