"""Entry point for ``python -m linkloom``."""

import sys

from linkloom.cli import main

sys.exit(main())
