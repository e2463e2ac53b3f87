"""Entry point for ``python -m wardsight`` and for spark-submit."""

import sys

from wardsight.cli import main

if __name__ == "__main__":
    sys.exit(main())
