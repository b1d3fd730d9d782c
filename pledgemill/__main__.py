"""CLI entry point for `python -m pledgemill` and `spark-submit pledgemill/__main__.py`."""

import sys

from pledgemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
