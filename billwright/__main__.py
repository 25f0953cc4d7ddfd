"""Entry point for ``python -m billwright`` and ``spark-submit``."""

import sys

from billwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
