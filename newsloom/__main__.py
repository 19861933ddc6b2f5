"""CLI entry point for ``python -m newsloom`` and ``spark-submit``."""

import sys

from newsloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
