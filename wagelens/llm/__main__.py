"""Entry point for running the corpus jobs with ``python -m wagelens.llm``."""

import sys

from wagelens.llm.cli import main

sys.exit(main())
