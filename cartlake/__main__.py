"""Entry point for `spark-submit` and `python -m cartlake`."""

import sys

from cartlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
