"""Entry point for ``python -m logwright`` and spark-submit."""

import sys

from logwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
