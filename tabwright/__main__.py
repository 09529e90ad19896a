"""CLI entry point. Run `python -m tabwright`, or pass this file to spark-submit."""

import sys

from tabwright.cli import main

sys.exit(main())
