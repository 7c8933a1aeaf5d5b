"""CLI entry point for ``python -m threadlens`` and spark-submit."""

import sys

from threadlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
