"""CLI entry point for ``python -m linetally`` and ``spark-submit``."""

import sys

from linetally.cli import main

sys.exit(main())
