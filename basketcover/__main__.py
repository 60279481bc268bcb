"""CLI entry point for ``python -m basketcover`` and ``spark-submit``."""

import sys

from basketcover.cli import main

sys.exit(main())
