"""Entry point for ``python -m rulebatch`` and for spark-submit."""

import sys

from rulebatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
