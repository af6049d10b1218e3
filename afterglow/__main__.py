"""Entry point for spark-submit and ``python -m afterglow``."""

import sys

from afterglow.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
