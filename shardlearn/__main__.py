"""Run a job from the command line: ``python -m shardlearn JOB DATA_DIR [NAME=VALUE ...]``."""

from __future__ import annotations

import argparse
import ast
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from shardlearn.jobs import (
    batches,
    evaluation,
    hopfield,
    images,
    live,
    loading,
    neighbors,
    networks,
    svm,
)
from shardlearn.session import build_session

JOB_MODULES = (
    loading,
    batches,
    images,
    neighbors,
    hopfield,
    networks,
    svm,
    evaluation,
    live,
)


def all_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _parse_value(text: str) -> Any:
    try:
        return ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return text


def _replace_nested_field(obj: Any, path: Sequence[str], value: Any) -> Any:
    return (
        dataclasses.replace(
            obj,
            **{path[0]: _replace_nested_field(getattr(obj, path[0]), path[1:], value)},
        )
        if path
        else value
    )


def parse_parameters(
    job: Callable[..., DataFrame], overrides: Sequence[str]
) -> dict[str, Any]:
    """Parse overrides such as ``k=5`` or ``settings.kernel.name=poly`` into a job's keyword arguments."""
    parameters = dict(job.__kwdefaults__ or {})
    for override in overrides:
        key, separator, raw_value = override.partition("=")
        name, *path = key.split(".")
        if not separator or name not in parameters:
            raise ValueError(
                f"cannot read {override!r}; {job.__name__} takes {', '.join(parameters) or 'nothing'}"
            )
        parameters[name] = _replace_nested_field(
            parameters[name], path, _parse_value(raw_value)
        )
    return parameters


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job, and show or write its result."""
    jobs = all_jobs(modules)
    jobs_help = "\n".join(
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="shardlearn",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument("data_dir", help="the folder of the input tables or files")
    parser.add_argument(
        "parameters",
        nargs="*",
        metavar="NAME=VALUE",
        help="keyword arguments of the job",
    )
    parser.add_argument(
        "--result",
        help="write the result to this new folder instead of showing its first rows",
    )
    parser.add_argument("--cores", type=int, help="run on this many local cores")
    args = parser.parse_intermixed_args(argv)
    job = jobs[args.job]
    try:
        parameters = parse_parameters(job, args.parameters)
    except (AttributeError, TypeError, ValueError) as error:
        parser.error(str(error))

    result = job(build_session(args.cores), args.data_dir, **parameters)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()


if __name__ == "__main__":
    main()
