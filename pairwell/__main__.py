"""Entry point for ``python -m pairwell`` and for ``spark-submit``."""

import sys

from pairwell.cli import main

sys.exit(main())
