"""Run one corpus job over a folder of tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from tickloom.llm.jobs import JOBS
from tickloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tickloom.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder with the corpus tables")
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit names"
    )
    arguments = parser.parse_args(argv)
    JOBS[arguments.job](build_session(arguments.master), arguments.data).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
