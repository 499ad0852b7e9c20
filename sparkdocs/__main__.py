"""Run a job from the command line: ``python -m sparkdocs JOB --input DIR --output DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from sparkdocs.jobs import all_jobs
from sparkdocs.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, with one subcommand per job and one flag per job option."""
    parser = argparse.ArgumentParser(
        prog="sparkdocs", description="Search and maintain tables of documents."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "--input",
            dest="input_dir",
            required=True,
            help="folder of the input tables",
        )
        subparser.add_argument(
            "--output", dest="output_dir", required=True, help="folder for the results"
        )
        for option in list(inspect.signature(job).parameters.values())[3:]:
            if isinstance(option.default, bool):
                flag_kwargs = {"action": argparse.BooleanOptionalAction}
            elif isinstance(option.default, tuple):
                flag_kwargs = {"type": _parse_comma_list, "metavar": "A,B"}
            else:
                flag_kwargs = {"type": type(option.default)}
            flag = "--" + option.name.replace("_", "-")
            subparser.add_argument(
                flag, default=option.default, help="default: %(default)s", **flag_kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    all_jobs()[name](build_session(f"sparkdocs {name}"), **options)


def _parse_comma_list(text: str) -> tuple[str, ...]:
    return tuple(filter(None, text.split(",")))


if __name__ == "__main__":
    main()
