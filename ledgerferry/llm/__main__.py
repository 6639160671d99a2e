"""Run a corpus job: `python -m ledgerferry.llm JOB ...`."""

import sys

from ledgerferry.cli import discover_jobs, main
from ledgerferry.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
