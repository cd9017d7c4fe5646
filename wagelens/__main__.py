"""CLI entry point for ``python -m wagelens`` and ``spark-submit``."""

import sys

from wagelens.cli import main

sys.exit(main())
