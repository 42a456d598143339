"""CLI entry point for ``python -m pitlake`` and ``spark-submit``."""

import sys

from pitlake.cli import main

sys.exit(main())
