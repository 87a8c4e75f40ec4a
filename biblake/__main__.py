"""CLI entry point. Also serves as the application file for ``spark-submit``."""

import sys

from biblake.cli import main

if __name__ == "__main__":
    sys.exit(main())
