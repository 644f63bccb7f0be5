"""Entry point for ``python -m nextbuy JOB ...`` and ``spark-submit``."""

import sys

from nextbuy.cli import main

if __name__ == "__main__":
    sys.exit(main())
