"""Entry point for ``python -m canvass`` and ``spark-submit``."""

import sys

from canvass.cli import main

if __name__ == "__main__":
    sys.exit(main())
