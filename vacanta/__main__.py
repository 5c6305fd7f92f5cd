"""CLI entry point. Run ``python -m vacanta`` or pass this file to ``spark-submit``."""

import sys

from vacanta.cli import main

if __name__ == "__main__":
    sys.exit(main())
