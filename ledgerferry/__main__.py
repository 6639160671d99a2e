"""Entry point for `python -m ledgerferry` and `spark-submit`."""

import sys

from ledgerferry.cli import main

if __name__ == "__main__":
    sys.exit(main())
