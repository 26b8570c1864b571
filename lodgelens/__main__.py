"""CLI entry point for `python -m lodgelens` and `spark-submit`."""

import sys

from lodgelens.cli import main

if __name__ == "__main__":
    sys.exit(main())
