"""CLI entry point for ``python -m wordloom`` and ``spark-submit``."""

import sys

from wordloom.cli import main

sys.exit(main())
