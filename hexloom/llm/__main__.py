"""Run one training-data job over a corpus folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from hexloom.cli import find_jobs
from hexloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs(["llm"])
    parser = argparse.ArgumentParser("hexloom.llm", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--data", required=True, help="the corpus folder")
    parser.add_argument("--out", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    jobs[args.job](build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
