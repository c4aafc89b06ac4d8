"""CLI entry point for ``python -m townwire`` and ``spark-submit``."""

import sys

from townwire.cli import main

if __name__ == "__main__":
    sys.exit(main())
