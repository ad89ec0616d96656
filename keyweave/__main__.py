"""CLI entry point for ``python -m keyweave`` and ``spark-submit keyweave/__main__.py``."""

import sys

from keyweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
