"""Entry point for spark-submit. Takes the same arguments as `python -m shelfline`."""

import sys

from shelfline.cli import main

if __name__ == "__main__":
    sys.exit(main())
