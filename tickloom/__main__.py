"""Run a job with ``python -m tickloom``, or by passing this file to ``spark-submit``."""

import sys

from tickloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
