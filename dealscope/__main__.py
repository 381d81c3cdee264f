"""Entry point for ``python -m dealscope`` and ``spark-submit``."""

import sys

from dealscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
