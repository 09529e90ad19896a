"""Run a corpus job with `python -m tabwright.llm`, or pass this file to spark-submit."""

import sys

from tabwright.llm.jobs import main

if __name__ == "__main__":
    sys.exit(main())
