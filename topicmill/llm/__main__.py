"""Run a ready-made corpus job: ``python -m topicmill.llm <job> <data_dir> <output>``."""

import argparse
from collections.abc import Sequence

from topicmill.llm.queries import JOBS
from topicmill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="topicmill.llm",
        epilog="\n".join(f"{name:23}{job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job", help="one of those below")
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder for the result")
    args = parser.parse_args(argv)
    jobs[args.job](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
