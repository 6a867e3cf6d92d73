"""Entry point for ``python -m spikesieve`` and ``spark-submit spikesieve/__main__.py``."""

import sys

from spikesieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
