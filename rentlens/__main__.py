"""Entry point for `python -m rentlens` and spark-submit."""

import sys

from rentlens.cli import main

sys.exit(main())
