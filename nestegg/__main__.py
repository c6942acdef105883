"""Entry point for ``python -m nestegg`` and ``spark-submit``."""

import sys

from nestegg.cli import main

if __name__ == "__main__":
    sys.exit(main())
