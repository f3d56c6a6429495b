"""Entry point for ``python -m reelmart`` and ``spark-submit``."""

import sys

from reelmart.cli import main

sys.exit(main())
