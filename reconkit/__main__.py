"""CLI entry point for ``python -m reconkit`` and ``spark-submit``."""

import sys

from reconkit.cli import main

if __name__ == "__main__":
    sys.exit(main())
