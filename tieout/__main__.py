"""CLI entry point for ``python -m tieout`` and ``spark-submit tieout/__main__.py``."""

import sys

from tieout.cli import main

if __name__ == "__main__":
    sys.exit(main())
