"""Entry point for ``python -m tallygrid`` and for ``spark-submit``."""

import sys

from tallygrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
