"""Entry point for `python -m shelfline`."""

import sys

from shelfline.cli import main

sys.exit(main())
